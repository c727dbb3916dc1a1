SELECT
    time_bucket(INTERVAL 2 SECOND, created_at AT TIME ZONE 'UTC') AS interval_start,
    count(*) AS new_events,
    (sum(count(*)) OVER (ORDER BY interval_start))::BIGINT AS total_events
FROM gold_events
GROUP BY interval_start
