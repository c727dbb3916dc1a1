WITH pooled AS (
    SELECT company_id, event_id, 'gold_events' AS source_table, event_type, timestamp_ms, data_quality_score
    FROM gold_events
    UNION ALL
    SELECT company_id, event_id, 'business_events', event_type, timestamp_ms, data_quality_score
    FROM business_events
    WHERE event_id NOT IN (SELECT event_id FROM gold_events)
)
SELECT
    company_id,
    (row_number() OVER (PARTITION BY company_id ORDER BY timestamp_ms DESC, event_id))::INTEGER AS place,
    event_id,
    source_table,
    event_type,
    timestamp_ms,
    data_quality_score
FROM pooled
QUALIFY place <= 5
