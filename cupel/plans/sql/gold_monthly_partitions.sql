SELECT
    date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS created_month,
    company_id,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users,
    min(timestamp_ms) AS min_timestamp_ms,
    max(timestamp_ms) AS max_timestamp_ms,
    coalesce(sum(data_quality_score), 0)::DECIMAL(18, 2) AS score_sum
FROM gold_events
GROUP BY ALL
