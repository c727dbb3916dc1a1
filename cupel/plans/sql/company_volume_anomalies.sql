WITH counts AS (
    SELECT company_id, (created_at AT TIME ZONE 'UTC')::DATE AS event_day, count(*) AS events
    FROM gold_events
    GROUP BY ALL
),
calendar AS (
    SELECT
        company_id,
        min(event_day) AS first_day,
        unnest(generate_series(min(event_day), (SELECT max(event_day) FROM counts), INTERVAL 1 DAY))::DATE AS event_day
    FROM counts
    GROUP BY company_id
),
compared AS (
    SELECT
        company_id,
        event_day,
        coalesce(events, 0) AS event_count,
        avg(coalesce(events, 0)) OVER (
            PARTITION BY company_id, dayofweek(event_day) ORDER BY event_day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS baseline_mean
    FROM calendar
    LEFT JOIN counts USING (company_id, event_day)
    QUALIFY event_day >= first_day + 28
)
SELECT *, CASE WHEN event_count > baseline_mean THEN 'spike' ELSE 'drop' END AS direction
FROM compared
WHERE (event_count > 3 * baseline_mean OR 3 * event_count < baseline_mean) AND abs(event_count - baseline_mean) >= 10
