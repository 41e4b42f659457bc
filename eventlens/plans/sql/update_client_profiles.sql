WITH e AS (
  SELECT false AS resent, * FROM ga_events UNION ALL BY NAME SELECT true AS resent, * FROM ga_resent_events),
v AS (
  SELECT user_pseudo_id, event_timestamp, resent, ecommerce.purchase_revenue AS revenue, ecommerce.transaction_id AS txn
  FROM e WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
    AND event_bundle_sequence_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
    ORDER BY resent DESC, event_date NULLS LAST, traffic_source.source NULLS LAST, traffic_source.medium NULLS LAST,
             ecommerce.purchase_revenue NULLS LAST, ecommerce.transaction_id NULLS LAST) = 1)
SELECT user_pseudo_id, count(*) AS events, make_timestamp(min(try_cast(event_timestamp AS BIGINT))) AS first_event,
       make_timestamp(max(try_cast(event_timestamp AS BIGINT))) AS last_event, count(DISTINCT txn) AS orders,
       sum(revenue) AS revenue, bool_or(resent) AS refreshed
FROM v GROUP BY user_pseudo_id
