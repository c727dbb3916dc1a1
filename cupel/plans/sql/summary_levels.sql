WITH events AS (
    SELECT
        company_id,
        coalesce(business_context, 'other') AS business_context,
        (created_at AT TIME ZONE 'UTC')::DATE AS event_day,
        nullif(user_id, '') AS user_id,
        (coalesce(data_quality_score, 0) * 100)::BIGINT AS hundredths
    FROM gold_events
)
SELECT
    CASE
        WHEN company_id IS NULL THEN 'total'
        WHEN business_context IS NULL THEN 'company'
        WHEN event_day IS NULL THEN 'context'
        ELSE 'day'
    END AS summary_level,
    company_id,
    business_context,
    event_day,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users,
    -- Half-up in integers, because dividing decimals would go through floating point.
    ((sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(*)) // (2 * count(*))))::INTEGER * 0.01)::DECIMAL(3, 2)
        AS avg_data_quality_score
FROM events
GROUP BY ROLLUP (company_id, business_context, event_day)
HAVING count(*) > 0
