-- uses: users_dim
-- Users whose spend lies outside the bounds of their tier.
SELECT tier, total_amount FROM users_dim WHERE tier = 'GOLD' AND total_amount < 500
UNION ALL SELECT tier, total_amount FROM users_dim WHERE tier = 'SILVER' AND (total_amount < 200 OR total_amount > 499.99)
UNION ALL SELECT tier, total_amount FROM users_dim WHERE tier = 'BRONZE' AND (total_amount < 1 OR total_amount > 199.99)
UNION ALL SELECT tier, total_amount FROM users_dim WHERE tier = 'NEW MEMBER' AND (total_amount < 0 OR total_amount > 0)
