-- uses: users_dim
-- Users, users with spend, total and average spend per tier.
SELECT tier, count(*) AS users, count(total_amount) AS users_with_spend,
       CAST(sum(total_amount) AS DECIMAL(30,2)) AS total_spend,
       CASE WHEN count(total_amount) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(total_amount) END AS avg_spend
FROM users_dim GROUP BY tier
