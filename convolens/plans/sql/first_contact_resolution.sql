-- Outcome of every session, by comparing each pair of a customer's sessions.
WITH {turns}, s AS (
  SELECT sessionid, min("timestamp") AS started, max("timestamp") AS ended,
    coalesce(bool_or(intent_name = 'asesorEnLinea'), false) AS transferred
  FROM st GROUP BY sessionid
), j AS (SELECT s.*, journey_id FROM s JOIN ({journeys}) USING (sessionid)),
o AS (
  SELECT motivoinicial, transferred, EXISTS (
    SELECT 1 FROM j AS other WHERE other.journey_id = j.journey_id AND other.sessionid <> j.sessionid
      AND other.started > j.started AND other.started <= j.ended + INTERVAL 168 HOUR) AS returned
  FROM j JOIN (SELECT sessionid, motivoinicial FROM ({span})) USING (sessionid)
)
SELECT motivoinicial, count(*) AS sessions, count(*) FILTER (transferred) AS transferred,
  count(*) FILTER (returned) AS returned, count(*) FILTER (NOT transferred AND NOT returned) AS resolved,
  resolved / sessions AS resolution_rate
FROM o GROUP BY motivoinicial
