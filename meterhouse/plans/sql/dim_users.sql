SELECT md5(user_id) AS user_key, * FROM api_users
