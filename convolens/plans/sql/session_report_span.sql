-- One row per session over the whole log, by brute force.
WITH {turns}, s AS (
  SELECT *,
    coalesce(
      last_value(intent_value IGNORE NULLS) OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(intent_value IGNORE NULLS) OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS i_filled,
    coalesce(
      last_value(domain_value IGNORE NULLS) OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(domain_value IGNORE NULLS) OVER (PARTITION BY sessionid ORDER BY "timestamp", entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS d_filled,
    row_number() OVER (PARTITION BY sessionid ORDER BY length(transcript) DESC, "timestamp" DESC, entry_id) AS pick,
    min("timestamp") OVER (PARTITION BY sessionid) AS s_start,
    max("timestamp") OVER (PARTITION BY sessionid) AS s_end,
    bool_or(slot_type IS NOT NULL) OVER (PARTITION BY sessionid) AS has_slot,
    first_value(curp IGNORE NULLS) OVER e AS f_curp,
    coalesce(first_value(correo IGNORE NULLS) OVER e, first_value(correoElectronico IGNORE NULLS) OVER e,
             first_value(correo_WA IGNORE NULLS) OVER e, first_value(email IGNORE NULLS) OVER e) AS f_correo,
    coalesce(first_value(telefono IGNORE NULLS) OVER e, first_value(numeroCelular IGNORE NULLS) OVER e,
             first_value(phoneNumber IGNORE NULLS) OVER e, first_value(tel1 IGNORE NULLS) OVER e,
             first_value(telefono1_WA IGNORE NULLS) OVER e, first_value(telefonos IGNORE NULLS) OVER e,
             first_value(tels IGNORE NULLS) OVER e) AS phone
  FROM st
  WINDOW e AS (PARTITION BY sessionid ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), c AS (SELECT *, date_sub('second', s_start, s_end) AS secs FROM s WHERE pick = 1)
SELECT s_start AS "timestamp", sessionid, configuration_name AS lineanegocio, i_filled AS motivoinicial,
  transcript AS respuesta,
  CASE WHEN has_slot THEN 'transactional' ELSE transactional_or_non_transactional END AS transacciondurantellamada,
  intent_name AS nombretransaccion, 'No' AS concluyeenvoice,
  CASE WHEN intent_name = 'asesorEnLinea' THEN 'Si' ELSE '' END AS transferenciaasesor,
  CAST(NULL AS VARCHAR) AS datollave,
  CASE WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
       WHEN contains(sessionid, 'us-east-1') THEN 'text' ELSE 'speech' END AS canal,
  CAST(NULL AS VARCHAR) AS tramiteseleccionado, CAST(NULL AS VARCHAR) AS tramiteaccion,
  d_filled AS intentprevio, CAST(NULL AS VARCHAR) AS isfallback,
  CASE WHEN i_filled = 'FallbackIntent' THEN 'Yes' END AS fallbackmessage, CAST(NULL AS VARCHAR) AS isderivacion,
  printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duracion,
  printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS tiempo_por_sesion,
  strftime(s_end, '%H:%M:%S') AS horafinal, '0' AS __index_level_0__,
  CAST(NULL AS VARCHAR) AS prestamoend, CAST(NULL AS VARCHAR) AS flujoterminado,
  f_curp AS curp, f_correo AS correo,
  CASE WHEN (phone IS NULL OR phone = '') AND starts_with(sessionid, 'whatsapp:')
       THEN replace(sessionid, 'whatsapp:', '') ELSE phone END AS telefono,
  CAST(year(s_start) AS INTEGER) AS "year", CAST(month(s_start) AS INTEGER) AS "month"
FROM c
