SELECT f[1] AS user_id, f[2] AS billing_tier, f[3] AS company_name, f[4] AS industry,
       try_cast(trim(f[5]) AS DATE) AS signup_date, f[6] AS region, file_name, line_no
FROM (${screened_lines})
WHERE target_table = 'api_users' AND is_first
