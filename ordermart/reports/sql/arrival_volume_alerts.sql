WITH $events,
counts AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS arrivals FROM typed
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
),
hours AS (SELECT DISTINCT CAST(hour_start AS DATE) + to_hours(unnest(range(24))) AS hour_start FROM counts),
compared AS (
    SELECT looks.hour_start, max(coalesce(arrivals, 0)) FILTER (days_back = 0) AS events,
        quantile_disc(coalesce(arrivals, 0), 0.5) FILTER (days_back > 0) AS baseline
    FROM (SELECT hour_start, CAST(unnest(range(8)) AS INT) AS days_back FROM hours) looks
    LEFT JOIN counts ON counts.hour_start = looks.hour_start - to_days(days_back)
    GROUP BY looks.hour_start
)
SELECT *, CASE WHEN baseline = 0 THEN 'none' WHEN events < baseline / 2 THEN 'low' WHEN events > baseline * 2
    THEN 'high'
    ELSE 'none' END AS alert
FROM compared
