WITH $events
SELECT event_id, day_text AS business_date, typed.business_date AS day FROM typed
