SELECT r.*, company_name, industry, signup_date
FROM api_requests AS r
LEFT JOIN api_users USING (user_id)
