-- uses: users_staged, orders_staged
-- Current users with lifetime spend and loyalty tier.
SELECT u.*,
       CASE WHEN s.total_amount >= 500 THEN 'GOLD' WHEN s.total_amount >= 200 THEN 'SILVER'
            WHEN s.total_amount > 0 THEN 'BRONZE' ELSE 'NEW MEMBER' END AS tier,
       CAST(s.total_amount AS DECIMAL(20,2)) AS total_amount
FROM users_staged u
LEFT JOIN (SELECT user_id, sum(total_amount) AS total_amount FROM orders_staged
           WHERE user_id IS NOT NULL GROUP BY user_id) s ON u.user_id = s.user_id
WHERE u.valid_to IS NULL
