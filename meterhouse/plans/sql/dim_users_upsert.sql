WITH winners AS (
    SELECT * FROM user_changes
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND is_deleted IS NOT NULL
      AND (is_deleted
           OR billing_tier || company_name || industry || signup_date || region IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT md5(user_id) AS user_key, user_id, billing_tier, company_name, industry, signup_date, region,
       changed_at AS last_changed_at
FROM winners WHERE NOT is_deleted
UNION ALL
SELECT md5(user_id), *, NULL FROM api_users ANTI JOIN winners USING (user_id)
