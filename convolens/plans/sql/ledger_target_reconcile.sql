-- Ledger loads beside what the reporting table holds, per day.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
                 THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS day
  FROM session_reports
), c AS (
  SELECT day, sessionid, count(*) AS n FROM t WHERE day IS NOT NULL
  GROUP BY day, "timestamp", sessionid, lineanegocio, motivoinicial, respuesta, transacciondurantellamada,
    nombretransaccion, concluyeenvoice, transferenciaasesor, datollave, canal, tramiteseleccionado, tramiteaccion,
    intentprevio, isfallback, fallbackmessage, isderivacion, duracion, tiempo_por_sesion, horafinal,
    __index_level_0__, prestamoend, flujoterminado, "year", "month"
), d AS (
  SELECT day, sum(n) AS target_rows, count(DISTINCT sessionid) AS target_sessions, max(n) AS max_copies FROM c GROUP BY day
), l AS (
  SELECT run_date AS day, count(*) FILTER (WHERE state = 'SUCCEEDED' OR failed_step = 'drop') AS loads
  FROM load_runs GROUP BY run_date
)
SELECT coalesce(l.day, d.day) AS day, coalesce(l.loads, 0) AS loads, CAST(coalesce(d.target_rows, 0) AS BIGINT) AS target_rows,
  coalesce(d.target_sessions, 0) AS target_sessions, coalesce(d.max_copies, 0) AS max_copies
FROM l FULL OUTER JOIN d ON l.day = d.day
