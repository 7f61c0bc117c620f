-- Finalised notices of the four feeds, each routed to its feed by path prefix.
SELECT feed, object_id, publish_time, message_id FROM (
  SELECT attributes.object_id AS object_id, publish_time, message_id,
         CASE WHEN starts_with(attributes.object_id, 'products/') THEN 'products'
              WHEN starts_with(attributes.object_id, 'users/') THEN 'users'
              WHEN starts_with(attributes.object_id, 'orders/') THEN 'orders'
              WHEN starts_with(attributes.object_id, 'order_items/') THEN 'order_items' END AS feed
  FROM file_notices
  WHERE attributes IS NOT NULL AND attributes.event_type = 'OBJECT_FINALIZE'
    AND attributes.object_id IS NOT NULL AND attributes.object_id <> '')
WHERE feed IS NOT NULL
