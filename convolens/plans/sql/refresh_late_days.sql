-- Rows of every loaded day that received turns after its last load started, shaped for the reporting table.
WITH loads AS (
  SELECT run_date, max(started_at) AS last_load FROM load_runs WHERE state = 'SUCCEEDED' OR failed_step = 'drop' GROUP BY run_date
), arrivals AS (
  SELECT CAST("timestamp" AS DATE) AS run_date, max(receiveTimestamp) AS last_received
  FROM log_entries WHERE jsonPayload.session_attributes.sessionid IS NOT NULL GROUP BY 1
)
SELECT run_date, strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", sessionid, lineanegocio, motivoinicial,
  respuesta, transacciondurantellamada, nombretransaccion, concluyeenvoice, transferenciaasesor, datollave, canal,
  tramiteseleccionado, tramiteaccion, intentprevio, isfallback, fallbackmessage, isderivacion,
  '' AS duracion, '' AS tiempo_por_sesion, '' AS horafinal, '1' AS __index_level_0__, prestamoend, flujoterminado,
  CAST("year" AS VARCHAR) AS "year", CAST("month" AS VARCHAR) AS "month"
FROM ({by_day}) WHERE run_date IN (SELECT run_date FROM loads JOIN arrivals USING (run_date) WHERE last_received > last_load)
