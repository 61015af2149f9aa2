-- Transcript text and length per entry.
WITH {turns}
SELECT entry_id, transcript, CAST(length(transcript) AS INTEGER) AS transcript_length FROM turns
