-- Moves between different filled intents of consecutive turns.
WITH {turns}, p AS (
  SELECT intent_filled AS to_intent,
    lag(intent_filled) OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id) AS from_intent
  FROM ff
)
SELECT from_intent, to_intent, count(*) AS transitions FROM p
WHERE from_intent IS NOT NULL AND to_intent IS NOT NULL AND from_intent <> to_intent GROUP BY ALL
