SELECT cohort_month, date_trunc('month', request_timestamp)::DATE AS activity_month,
       date_diff('month', cohort_month, activity_month)::INT AS months_since_signup, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM api_requests
JOIN (SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
             count(*) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM api_users) USING (user_id)
WHERE request_timestamp >= cohort_month
GROUP BY cohort_month, activity_month, cohort_size
