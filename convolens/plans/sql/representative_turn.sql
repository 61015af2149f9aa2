-- The chosen turn of each session and day.
WITH {turns}, r AS (
  SELECT run_date, sessionid, entry_id, CAST(length(transcript) AS INTEGER) AS transcript_length,
    row_number() OVER (PARTITION BY run_date, sessionid ORDER BY length(transcript) DESC, "timestamp" DESC, entry_id) AS pick
  FROM st
)
SELECT run_date, sessionid, entry_id, transcript_length FROM r WHERE pick = 1
