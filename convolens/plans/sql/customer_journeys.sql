-- Journeys by brute force: transitive reachability between sessions sharing any contact value.
WITH RECURSIVE {turns}, links AS (
  SELECT DISTINCT sessionid, v AS value FROM (
    SELECT sessionid, unnest([curp, correo, correoElectronico, correo_WA, email, telefono, numeroCelular,
                              phoneNumber, tel1, telefono1_WA, telefonos, tels]) AS v
    FROM st
  ) WHERE v IS NOT NULL AND v <> ''
), edges AS (
  SELECT DISTINCT a.sessionid AS s, b.sessionid AS t FROM links a JOIN links b ON a.value = b.value
), nodes AS (SELECT DISTINCT sessionid FROM st),
reach(s, t) AS (
  SELECT sessionid, sessionid FROM nodes
  UNION
  SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s
)
SELECT s AS sessionid, min(t) AS journey_id, count(*) AS journey_sessions FROM reach GROUP BY s
