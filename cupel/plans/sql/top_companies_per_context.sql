WITH counts AS (
    SELECT
        date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start,
        coalesce(business_context, 'other') AS business_context,
        company_id,
        count(*) AS event_count
    FROM gold_events
    GROUP BY ALL
)
SELECT
    week_start,
    business_context,
    (row_number() OVER (
        PARTITION BY week_start, business_context ORDER BY event_count DESC, company_id
    ))::INTEGER AS place,
    company_id,
    event_count,
    event_count / sum(event_count) OVER (PARTITION BY week_start, business_context) AS share
FROM counts
QUALIFY place <= 10
