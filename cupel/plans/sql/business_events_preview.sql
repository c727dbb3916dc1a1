SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at)
FROM business_events
ORDER BY event_id
LIMIT 10
