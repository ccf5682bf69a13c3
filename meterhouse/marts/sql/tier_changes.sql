-- The change that counts for each user and instant; a null tier closes the account.
SELECT user_id, changed_at, CASE WHEN NOT is_deleted THEN billing_tier END AS billing_tier
FROM user_changes
WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND is_deleted IS NOT NULL
  AND (is_deleted OR billing_tier IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
