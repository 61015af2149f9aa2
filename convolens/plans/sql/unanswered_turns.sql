-- Turns without reply text.
WITH {turns}
SELECT entry_id, run_date, sessionid FROM st
WHERE final_response IS NULL OR regexp_full_match(final_response, '[\s\x{{85}}\p{{Z}}]*')
