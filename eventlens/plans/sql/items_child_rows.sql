-- One row per element of the items array, with its 0-based position.
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       ecommerce.transaction_id AS transaction_id,
       CAST(i - 1 AS INTEGER) AS pos,
       items[i].item_id AS item_id, items[i].item_name AS item_name,
       items[i].item_category AS item_category, items[i].price AS price,
       items[i].quantity AS quantity, items[i].item_revenue AS item_revenue
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM ga_events
      WHERE items IS NOT NULL AND len(items) > 0)
