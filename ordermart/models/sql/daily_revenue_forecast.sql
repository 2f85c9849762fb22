WITH $events, $aged_states,
days AS (
    SELECT step, step % 7 AS weekday, DATE '2026-02-01' + CAST(step AS INT) AS business_date FROM range(56) steps(step)
),
history AS (
    SELECT step, weekday, CAST(round(coalesce(sum(exact_amount), 0), 2) AS DOUBLE) AS revenue
    FROM days LEFT JOIN (SELECT * FROM aged_states WHERE age = 2 AND status = 'paid') USING (business_date)
    WHERE step < 42
    GROUP BY step, weekday
),
levels AS (SELECT weekday, avg(step) AS mean_step, avg(revenue) AS mean_revenue FROM history GROUP BY weekday),
trend AS (SELECT regr_slope(revenue - mean_revenue, step - mean_step) AS slope FROM history JOIN levels USING (weekday))
SELECT business_date, revenue AS actual_amount,
    mean_revenue + (SELECT slope FROM trend) * (step - mean_step) AS forecast_amount
FROM days JOIN levels USING (weekday) LEFT JOIN history USING (step)
