-- Entries with a session id.
WITH {turns}
SELECT entry_id, sessionid FROM turns WHERE sessionid IS NOT NULL
