-- Latest details of each customer, by a sort of all their turns per column.
WITH {turns}, t AS (
  SELECT st.*, e.jsonPayload.session_attributes AS a, journey_id
  FROM st JOIN log_entries AS e USING (entry_id) JOIN ({journeys}) AS js ON js.sessionid = st.sessionid
), d AS (
  SELECT journey_id, entry_id, "timestamp", sessionid,
    CASE WHEN sessionid LIKE '%whatsapp:%' THEN 'whatsapp' WHEN sessionid LIKE '%us-east-1%' THEN 'text' ELSE 'speech' END AS canal,
    nullif(curp, '') AS curp,
    coalesce(nullif(correo, ''), nullif(correoElectronico, ''), nullif(correo_WA, ''), nullif(email, '')) AS correo,
    coalesce(nullif(telefono, ''), nullif(numeroCelular, ''), nullif(phoneNumber, ''), nullif(tel1, ''),
             nullif(telefono1_WA, ''), nullif(telefonos, ''), nullif(tels, '')) AS telefono,
    nullif(a.clavecliente, '') AS clavecliente, nullif(a.sucursal, '') AS sucursal, nullif(a.estado, '') AS estado,
    CASE WHEN sessionid LIKE 'whatsapp:%' THEN replace(sessionid, 'whatsapp:', '') END AS own_number
  FROM t
)
SELECT journey_id, count(DISTINCT sessionid) AS sessions, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  array_to_string(list_sort(list_distinct(list(canal))), ',') AS canales,
  first(curp ORDER BY "timestamp" DESC, entry_id DESC) FILTER (curp IS NOT NULL) AS curp,
  first(correo ORDER BY "timestamp" DESC, entry_id DESC) FILTER (correo IS NOT NULL) AS correo,
  coalesce(first(telefono ORDER BY "timestamp" DESC, entry_id DESC) FILTER (telefono IS NOT NULL),
           first(own_number ORDER BY "timestamp" DESC, entry_id DESC) FILTER (own_number IS NOT NULL)) AS telefono,
  first(clavecliente ORDER BY "timestamp" DESC, entry_id DESC) FILTER (clavecliente IS NOT NULL) AS clavecliente,
  first(sucursal ORDER BY "timestamp" DESC, entry_id DESC) FILTER (sucursal IS NOT NULL) AS sucursal,
  first(estado ORDER BY "timestamp" DESC, entry_id DESC) FILTER (estado IS NOT NULL) AS estado
FROM d GROUP BY journey_id
