SELECT * FROM stored_summary WHERE business_date NOT BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'
