-- Finalised objects of the four feeds with their earliest publish time.
WITH n AS (
  SELECT attributes.object_id AS object_id, publish_time,
         CASE WHEN starts_with(attributes.object_id, 'products/') THEN 'products'
              WHEN starts_with(attributes.object_id, 'users/') THEN 'users'
              WHEN starts_with(attributes.object_id, 'orders/') THEN 'orders'
              WHEN starts_with(attributes.object_id, 'order_items/') THEN 'order_items' END AS feed
  FROM file_notices
  WHERE attributes IS NOT NULL AND attributes.event_type = 'OBJECT_FINALIZE'
    AND attributes.object_id IS NOT NULL AND attributes.object_id <> '')
SELECT feed, object_id, min(publish_time) AS first_published FROM n WHERE feed IS NOT NULL GROUP BY 1, 2
