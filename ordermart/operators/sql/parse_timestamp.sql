WITH $events
SELECT event_id, time_text AS ingested_at, typed.ingested_at AS instant FROM typed
