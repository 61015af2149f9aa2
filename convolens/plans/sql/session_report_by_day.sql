-- The daily report of every day by brute force: plain windows over whole sessions.
WITH {turns}, f AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_date, sessionid ORDER BY length(transcript) DESC, "timestamp" DESC, entry_id ASC) AS pick,
    min("timestamp") OVER (PARTITION BY run_date, sessionid) AS s_start,
    max("timestamp") OVER (PARTITION BY run_date, sessionid) AS s_end,
    count(*) OVER (PARTITION BY run_date, sessionid) AS n_turns,
    bool_or(slot_type IS NOT NULL) OVER (PARTITION BY run_date, sessionid) AS has_slot,
    first_value(curp IGNORE NULLS) OVER e AS f_curp,
    first_value(correo IGNORE NULLS) OVER e AS f_correo,
    first_value(correoElectronico IGNORE NULLS) OVER e AS f_correoElectronico,
    first_value(correo_WA IGNORE NULLS) OVER e AS f_correo_WA,
    first_value(email IGNORE NULLS) OVER e AS f_email,
    first_value(telefono IGNORE NULLS) OVER e AS f_telefono,
    first_value(numeroCelular IGNORE NULLS) OVER e AS f_numeroCelular,
    first_value(phoneNumber IGNORE NULLS) OVER e AS f_phoneNumber,
    first_value(tel1 IGNORE NULLS) OVER e AS f_tel1,
    first_value(telefono1_WA IGNORE NULLS) OVER e AS f_telefono1_WA,
    first_value(telefonos IGNORE NULLS) OVER e AS f_telefonos,
    first_value(tels IGNORE NULLS) OVER e AS f_tels
  FROM ff
  WINDOW e AS (PARTITION BY run_date, sessionid ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), c AS (
  SELECT *,
    coalesce(f_telefono, f_numeroCelular, f_phoneNumber, f_tel1, f_telefono1_WA, f_telefonos, f_tels) AS phone,
    date_sub('second', s_start, s_end) AS secs
  FROM f WHERE pick = 1
)
SELECT
  run_date,
  s_start AS "timestamp",
  sessionid,
  configuration_name AS lineanegocio,
  intent_filled AS motivoinicial,
  transcript AS respuesta,
  CASE WHEN has_slot THEN 'transactional' ELSE transactional_or_non_transactional END AS transacciondurantellamada,
  intent_name AS nombretransaccion,
  'No' AS concluyeenvoice,
  CASE WHEN intent_name = 'asesorEnLinea' THEN 'Si' ELSE '' END AS transferenciaasesor,
  CAST(NULL AS VARCHAR) AS datollave,
  CASE WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
       WHEN contains(sessionid, 'us-east-1') THEN 'text' ELSE 'speech' END AS canal,
  CAST(NULL AS VARCHAR) AS tramiteseleccionado,
  CAST(NULL AS VARCHAR) AS tramiteaccion,
  domain_filled AS intentprevio,
  CAST(NULL AS VARCHAR) AS isfallback,
  CASE WHEN intent_filled = 'FallbackIntent' THEN 'Yes' END AS fallbackmessage,
  CAST(NULL AS VARCHAR) AS isderivacion,
  printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duracion,
  printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS tiempo_por_sesion,
  strftime(s_end, '%H:%M:%S') AS horafinal,
  '0' AS __index_level_0__,
  CAST(NULL AS VARCHAR) AS prestamoend,
  CAST(NULL AS VARCHAR) AS flujoterminado,
  f_curp AS curp,
  coalesce(f_correo, f_correoElectronico, f_correo_WA, f_email) AS correo,
  CASE WHEN (phone IS NULL OR phone = '') AND starts_with(sessionid, 'whatsapp:')
       THEN replace(sessionid, 'whatsapp:', '') ELSE phone END AS telefono,
  CAST(year(s_start) AS INTEGER) AS "year",
  CAST(month(s_start) AS INTEGER) AS "month",
  n_turns,
  secs
FROM c
