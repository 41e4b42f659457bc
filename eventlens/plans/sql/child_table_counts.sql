-- Rows of the parent table and of each child table of the normalized layout.
SELECT 'ga_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ga_events
UNION ALL
SELECT 'ga_events__event_params', CAST(coalesce(sum(len(event_params)), 0) AS BIGINT) FROM ga_events
UNION ALL
SELECT 'ga_events__items', CAST(coalesce(sum(len(items)), 0) AS BIGINT) FROM ga_events
UNION ALL
SELECT 'ga_events__user_properties', CAST(coalesce(sum(len(user_properties)), 0) AS BIGINT) FROM ga_events
