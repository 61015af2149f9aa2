-- Sessions of a day with any slot.
WITH {turns}
SELECT run_date, sessionid, bool_or(slot_type IS NOT NULL) AS has_slot FROM st GROUP BY ALL
