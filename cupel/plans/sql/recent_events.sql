SELECT
    event_id,
    (row_number() OVER (ORDER BY timestamp_ms DESC, event_id))::INTEGER AS place,
    event_type,
    company_id,
    CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(timestamp_ms) END AS event_time,
    data_quality_score
FROM gold_events
QUALIFY place <= 5
