WITH $current_orders,
paid AS (
    SELECT *, CAST(date_trunc('week', business_date) AS DATE) AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM kept
    WHERE status = 'paid'
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS members FROM paid GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(DISTINCT customer_id) AS customers,
    CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount, customers / members AS retention
FROM paid JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, members
