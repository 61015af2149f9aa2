-- Forward then backward filled intent and domain per turn.
WITH {turns}
SELECT entry_id, run_date, sessionid, intent_filled, domain_filled FROM ff
