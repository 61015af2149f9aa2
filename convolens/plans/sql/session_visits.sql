WITH {turns}, gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id) AS gap
  FROM turns WHERE sessionid IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE)
    OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM gaps
)
SELECT sessionid, visit_no, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS turns,
       first(intent_name ORDER BY "timestamp", entry_id) FILTER (WHERE intent_name <> '') AS first_intent,
       coalesce(bool_or(intent_name = 'asesorEnLinea'), false) AS transferred
FROM numbered GROUP BY sessionid, visit_no
