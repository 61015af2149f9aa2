-- Rows held more than once: all 25 columns equal (GROUP BY treats nulls as equal).
SELECT sessionid, "timestamp", count(*) AS copies
FROM session_reports
GROUP BY "timestamp", sessionid, lineanegocio, motivoinicial, respuesta, transacciondurantellamada, nombretransaccion,
  concluyeenvoice, transferenciaasesor, datollave, canal, tramiteseleccionado, tramiteaccion, intentprevio, isfallback,
  fallbackmessage, isderivacion, duracion, tiempo_por_sesion, horafinal, __index_level_0__, prestamoend, flujoterminado,
  "year", "month"
HAVING count(*) > 1
