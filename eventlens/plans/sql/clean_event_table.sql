SELECT CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_date,
       make_timestamp(try_cast(event_timestamp AS BIGINT)) AS event_time, event_name, user_pseudo_id,
       coalesce(
         list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)[1].value.int_value,
         list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.string_value IS NOT NULL)[1].value.string_value
       ) AS ga_session_id,
       event_bundle_sequence_id,
       nullif(lower(regexp_replace(traffic_source.source, '^\s+|\s+$', '', 'g')), '') AS source,
       nullif(lower(regexp_replace(traffic_source.medium, '^\s+|\s+$', '', 'g')), '') AS medium,
       nullif(lower(regexp_replace(device.category, '^\s+|\s+$', '', 'g')), '') AS device_category,
       ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue
FROM (SELECT DISTINCT * FROM ga_events)
