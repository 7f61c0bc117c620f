-- uses: users_staged
-- Email keys held by two or more distinct current users.
SELECT email_key, count(DISTINCT user_id) AS user_count, list_sort(list(DISTINCT user_id)) AS user_ids
FROM (SELECT lower(trim(email)) AS email_key, user_id FROM users_staged
      WHERE valid_to IS NULL AND user_id IS NOT NULL)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
HAVING count(DISTINCT user_id) >= 2
