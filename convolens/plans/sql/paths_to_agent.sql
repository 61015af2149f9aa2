WITH {turns}, kept AS (
  SELECT * FROM turns QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY entry_id) = 1
), placed AS (
  SELECT sessionid, intent_name AS intent, row_number() OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id) AS pos
  FROM kept WHERE sessionid IS NOT NULL AND intent_name <> ''
), agents AS (
  SELECT sessionid, min(pos) AS agent FROM placed WHERE intent = 'asesorEnLinea' GROUP BY sessionid
), steps AS (
  SELECT p.*, a.agent IS NOT NULL AS handed_over
  FROM placed p LEFT JOIN agents a USING (sessionid) WHERE a.agent IS NULL OR p.pos < a.agent
), first_two AS (
  SELECT a.sessionid, a.intent AS intent_1, b.intent AS intent_2, min(b.pos) AS pos
  FROM steps a JOIN steps b ON a.sessionid = b.sessionid AND a.pos < b.pos GROUP BY ALL
), paths AS (
  SELECT DISTINCT sessionid, handed_over, intent AS intent_1, CAST(NULL AS VARCHAR) AS intent_2, CAST(NULL AS VARCHAR) AS intent_3 FROM steps
  UNION ALL
  SELECT DISTINCT t.sessionid, handed_over, intent_1, intent_2, NULL FROM first_two t JOIN steps s ON s.sessionid = t.sessionid
  UNION ALL
  SELECT DISTINCT t.sessionid, handed_over, intent_1, intent_2, s.intent
  FROM first_two t JOIN steps s ON s.sessionid = t.sessionid AND s.pos > t.pos
)
SELECT intent_1, intent_2, intent_3, count(*) AS sessions, count(*) FILTER (WHERE handed_over) AS transferred,
       count(*) FILTER (WHERE handed_over) / count(*) AS transfer_rate
FROM paths GROUP BY ALL
