WITH turns AS (
    SELECT *
    FROM (FROM (${tier_changes}) UNION ALL SELECT user_id, NULL, billing_tier FROM api_users)
    QUALIFY billing_tier IS DISTINCT FROM
        lag(billing_tier) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST))
SELECT user_id, (count(billing_tier) OVER timeline)::INT AS version_no, billing_tier,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY billing_tier IS NOT NULL
