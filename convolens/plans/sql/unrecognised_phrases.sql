-- Phrases of turns with the fallback intent, and what the same words led to elsewhere.
WITH {turns}, said AS (
  SELECT sessionid, intent_name, trim(regexp_replace(lower(inputTranscript), '[\s\x0B\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')) AS phrase
  FROM st
), known AS (
  SELECT phrase, intent_name, count(*) AS n FROM said WHERE intent_name NOT IN ('', 'FallbackIntent') GROUP BY ALL
)
SELECT phrase, count(*) AS fallbacks, count(DISTINCT sessionid) AS sessions,
  coalesce((SELECT sum(n) FROM known WHERE known.phrase = said.phrase), 0) AS understood,
  (SELECT intent_name FROM known WHERE known.phrase = said.phrase ORDER BY n DESC, intent_name LIMIT 1) AS suggested_intent
FROM said WHERE intent_name = 'FallbackIntent' AND phrase <> '' GROUP BY phrase
