-- Rows a backfill appends: every log day without a completed load, shaped for the reporting table.
WITH loaded AS (SELECT DISTINCT run_date FROM load_runs WHERE state = 'SUCCEEDED' OR failed_step = 'drop')
SELECT run_date, strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", sessionid, lineanegocio, motivoinicial,
  respuesta, transacciondurantellamada, nombretransaccion, concluyeenvoice, transferenciaasesor, datollave, canal,
  tramiteseleccionado, tramiteaccion, intentprevio, isfallback, fallbackmessage, isderivacion,
  '' AS duracion, '' AS tiempo_por_sesion, '' AS horafinal, '1' AS __index_level_0__, prestamoend, flujoterminado,
  CAST("year" AS VARCHAR) AS "year", CAST("month" AS VARCHAR) AS "month"
FROM ({by_day}) WHERE run_date NOT IN (SELECT run_date FROM loaded)
