-- Forward-filled intent and domain per turn.
WITH {turns}
SELECT entry_id, run_date, sessionid, intent_forward, domain_forward FROM ff
