SELECT md5(company_name) AS company_key, company_name, industry,
       CASE WHEN length(company_name) >= 25 THEN 'Large'
            WHEN length(company_name) >= 15 THEN 'Medium' ELSE 'Small' END AS company_size_band,
       'US' AS hq_country
FROM api_users
GROUP BY company_name, industry
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, industry) = 1
