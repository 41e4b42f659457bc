-- Events left-joined to their parameter elements; events without elements keep one row.
SELECT event_date, event_name, user_pseudo_id, CAST(i - 1 AS INTEGER) AS pos,
       event_params[i].key AS key,
       event_params[i].value.string_value AS value__string_value,
       event_params[i].value.int_value AS value__int_value,
       event_params[i].value.float_value AS value__float_value,
       event_params[i].value.double_value AS value__double_value
FROM (SELECT *, generate_subscripts(event_params, 1) AS i FROM ga_events
      WHERE event_params IS NOT NULL AND len(event_params) > 0)
UNION ALL
SELECT event_date, event_name, user_pseudo_id, NULL, NULL, NULL, NULL, NULL, NULL
FROM ga_events WHERE event_params IS NULL OR len(event_params) = 0
