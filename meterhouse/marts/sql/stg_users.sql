SELECT * FROM api_users
