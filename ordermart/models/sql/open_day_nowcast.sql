WITH $events, $aged_states,
totals AS (SELECT business_date, status, age, sum(exact_amount) AS total FROM aged_states GROUP BY ALL),
closed AS (
    SELECT status, age, CAST(sum(total) AS DOUBLE) AS total FROM totals
    WHERE business_date <= DATE '2026-03-14' GROUP BY ALL
)
SELECT known.business_date, known.status, known.age AS age_days, CAST(known.total AS DOUBLE) AS known_amount,
    CASE WHEN same_age.total <> 0 THEN coalesce(frozen.total, 0) / same_age.total ELSE 1 END AS factor,
    known_amount * factor AS predicted_amount
FROM totals known
LEFT JOIN closed same_age ON same_age.status = known.status AND same_age.age = known.age
LEFT JOIN closed frozen ON frozen.status = known.status AND frozen.age = 2
WHERE known.age < 2 AND known.business_date + known.age = DATE '2026-03-16'
