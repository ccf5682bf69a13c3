WITH RECURSIVE spellings AS (
    SELECT company_name, count(*) AS n_users,
           translate(regexp_replace(company_name, '[^A-Za-z0-9\x{80}-\x{10FFFF}]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM api_users GROUP BY company_name),
-- Two forms are one edit apart if they fit the same pattern with one wildcard.
patterns AS (
    SELECT company_name, form AS pattern FROM spellings WHERE form <> ''
    UNION ALL
    SELECT company_name, unnest([form[:cut] || '?' || form[cut + 1:],
                                 form[:cut] || '?' || form[cut + 2:]])
    FROM (SELECT *, unnest(range(length(form) + 1)) AS cut FROM spellings WHERE length(form) >= 8)),
links AS (
    SELECT DISTINCT a.company_name AS near, b.company_name AS far
    FROM patterns AS a JOIN patterns AS b USING (pattern)),
reach (company_name, n_users, member) AS (
    SELECT company_name, n_users, company_name FROM spellings
    UNION
    SELECT company_name, n_users, far FROM reach JOIN links ON member = near)
SELECT reach.company_name, reach.n_users,
       first(member ORDER BY other.n_users DESC, member) AS canonical_name,
       count(*) AS cluster_names, sum(other.n_users)::BIGINT AS cluster_users
FROM reach JOIN spellings AS other ON other.company_name = member
GROUP BY ALL
