WITH visits AS (
    SELECT DISTINCT (created_at AT TIME ZONE 'UTC')::DATE AS visit_day, nullif(user_id, '') AS user_id, company_id
    FROM gold_events
),
active_days AS (
    SELECT DISTINCT visit_day AS event_day FROM visits
)
SELECT
    event_day,
    count(DISTINCT user_id) FILTER (visit_day = event_day) AS users_1d,
    count(DISTINCT user_id) FILTER (visit_day > event_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT company_id) FILTER (visit_day = event_day) AS companies_1d,
    count(DISTINCT company_id) FILTER (visit_day > event_day - 7) AS companies_7d,
    count(DISTINCT company_id) AS companies_30d
FROM active_days
JOIN visits ON visit_day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
