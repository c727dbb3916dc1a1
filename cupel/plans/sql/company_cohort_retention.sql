WITH active_weeks AS (
    SELECT DISTINCT company_id, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS active_week
    FROM gold_events
),
cohorts AS (
    SELECT company_id, min(active_week) AS cohort_week, count(*) OVER (PARTITION BY min(active_week)) AS cohort_size
    FROM active_weeks
    GROUP BY company_id
)
SELECT
    cohort_week,
    ((active_week - cohort_week) // 7)::INTEGER AS weeks_since,
    cohort_size,
    count(*) AS active_companies,
    count(*) / cohort_size AS retention_rate
FROM active_weeks
JOIN cohorts USING (company_id)
GROUP BY cohort_week, active_week, cohort_size
