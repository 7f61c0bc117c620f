-- uses: products_staged, order_items_fact
-- Neighbouring versions of equal price as one period, with the lines ordered in it.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY valid_from) AS island
  FROM products_staged WHERE product_id IS NOT NULL),
periods AS (
  SELECT product_id, price, min(valid_from) AS period_from,
         lead(min(valid_from)) OVER (PARTITION BY product_id ORDER BY min(valid_from)) AS period_to
  FROM numbered GROUP BY product_id, price, island),
ended AS (SELECT *, coalesce(period_to, (SELECT max(loaded_at) FROM raw_order_items)) AS period_end FROM periods)
SELECT p.product_id, p.period_from, p.period_to, p.price, count(f.product_id) AS lines, coalesce(sum(f.quantity), 0) AS units,
       sum(f.item_total) AS revenue,
       CASE WHEN p.period_end > p.period_from
            THEN coalesce(sum(f.quantity), 0) / ((epoch_us(p.period_end) - epoch_us(p.period_from)) / 86400000000.0) END AS units_per_day
FROM ended p LEFT JOIN order_items_fact f
  ON f.product_id = p.product_id AND p.period_from <= CAST(f.order_date AS TIMESTAMPTZ) AND CAST(f.order_date AS TIMESTAMPTZ) < p.period_end
GROUP BY p.product_id, p.period_from, p.period_to, p.price, p.period_end
