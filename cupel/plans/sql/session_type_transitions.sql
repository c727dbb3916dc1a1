WITH steps AS (
    SELECT
        lag(event_type) OVER in_session AS from_type,
        event_type AS to_type,
        timestamp_ms - lag(timestamp_ms) OVER in_session AS gap_ms
    FROM gold_events
    WHERE session_id <> '' AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
    WINDOW in_session AS (PARTITION BY company_id, session_id ORDER BY timestamp_ms, event_id)
)
SELECT
    from_type,
    to_type,
    count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
    list_sort(list(gap_ms))[(count(*) + 1) // 2] AS median_gap_ms
FROM steps
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
