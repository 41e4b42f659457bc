-- Main parameters of each event as plain columns: first element whose key matches.
WITH p AS (
  SELECT *, list_transform(event_params, lambda x: x.key) AS ks FROM ga_events
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       event_params[list_position(ks, 'ga_session_id')].value.int_value AS ga_session_id,
       event_params[list_position(ks, 'ga_session_number')].value.int_value AS ga_session_number,
       event_params[list_position(ks, 'engagement_time_msec')].value.int_value AS engagement_time_msec,
       event_params[list_position(ks, 'page_location')].value.string_value AS page_location,
       event_params[list_position(ks, 'page_title')].value.string_value AS page_title,
       event_params[list_position(ks, 'page_referrer')].value.string_value AS page_referrer
FROM p
