-- The reporting table's rows for one day, keeping duration and end time.
SELECT strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", sessionid, lineanegocio, motivoinicial, respuesta,
  transacciondurantellamada, nombretransaccion, concluyeenvoice, transferenciaasesor, datollave, canal,
  tramiteseleccionado, tramiteaccion, intentprevio, isfallback, fallbackmessage, isderivacion,
  duracion, tiempo_por_sesion, horafinal, '1' AS __index_level_0__, prestamoend, flujoterminado,
  CAST("year" AS VARCHAR) AS "year", CAST("month" AS VARCHAR) AS "month"
FROM ({by_day}) WHERE run_date = {run_date}
