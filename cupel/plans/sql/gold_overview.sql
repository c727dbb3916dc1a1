SELECT
    count(*) AS total_events,
    count(DISTINCT company_id) AS companies,
    count(DISTINCT event_type) AS event_types,
    coalesce(avg(data_quality_score), 0)::DOUBLE AS avg_quality
FROM gold_events
