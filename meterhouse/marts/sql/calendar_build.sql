WITH seen AS (SELECT request_timestamp::DATE AS d FROM api_requests
              UNION ALL SELECT signup_date FROM api_users)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, dayname(d) AS day_of_week,
       isodow(d) > 5 AS is_weekend, week(d)::SMALLINT AS week_of_year, monthname(d) AS month_name,
       'Q' || quarter(d) AS quarter, year(d)::SMALLINT AS year
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM seen)
