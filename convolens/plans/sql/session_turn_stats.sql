-- Turns, distinct filled intents and characters per session and day.
WITH {turns}
SELECT run_date, sessionid, count(*) AS turns, count(DISTINCT intent_filled) AS distinct_intents,
  CAST(sum(coalesce(length(inputTranscript), 0)) AS BIGINT) AS user_chars,
  CAST(sum(coalesce(length(final_response), 0)) AS BIGINT) AS bot_chars
FROM ff GROUP BY ALL
