-- Per day: sessions, those a same-day run misses, and those it reports differently.
WITH full_rep AS ({by_day}),
on_time AS ({by_day_on_time}),
j AS (
  SELECT f.run_date, o.sessionid IS NULL AS missing,
    o.sessionid IS NOT NULL AND (
      f."timestamp" IS DISTINCT FROM o."timestamp"
      OR f."lineanegocio" IS DISTINCT FROM o."lineanegocio"
      OR f."motivoinicial" IS DISTINCT FROM o."motivoinicial"
      OR f."respuesta" IS DISTINCT FROM o."respuesta"
      OR f."transacciondurantellamada" IS DISTINCT FROM o."transacciondurantellamada"
      OR f."nombretransaccion" IS DISTINCT FROM o."nombretransaccion"
      OR f."concluyeenvoice" IS DISTINCT FROM o."concluyeenvoice"
      OR f."transferenciaasesor" IS DISTINCT FROM o."transferenciaasesor"
      OR f."datollave" IS DISTINCT FROM o."datollave"
      OR f."canal" IS DISTINCT FROM o."canal"
      OR f."tramiteseleccionado" IS DISTINCT FROM o."tramiteseleccionado"
      OR f."tramiteaccion" IS DISTINCT FROM o."tramiteaccion"
      OR f."intentprevio" IS DISTINCT FROM o."intentprevio"
      OR f."isfallback" IS DISTINCT FROM o."isfallback"
      OR f."fallbackmessage" IS DISTINCT FROM o."fallbackmessage"
      OR f."isderivacion" IS DISTINCT FROM o."isderivacion"
      OR f."duracion" IS DISTINCT FROM o."duracion"
      OR f."tiempo_por_sesion" IS DISTINCT FROM o."tiempo_por_sesion"
      OR f."horafinal" IS DISTINCT FROM o."horafinal"
      OR f."__index_level_0__" IS DISTINCT FROM o."__index_level_0__"
      OR f."prestamoend" IS DISTINCT FROM o."prestamoend"
      OR f."flujoterminado" IS DISTINCT FROM o."flujoterminado"
      OR f."curp" IS DISTINCT FROM o."curp"
      OR f."correo" IS DISTINCT FROM o."correo"
      OR f."telefono" IS DISTINCT FROM o."telefono"
      OR f."year" IS DISTINCT FROM o."year"
      OR f."month" IS DISTINCT FROM o."month") AS changed
  FROM full_rep f LEFT JOIN on_time o ON f.run_date = o.run_date AND f.sessionid = o.sessionid
)
SELECT run_date, count(*) AS sessions_full, count(*) FILTER (WHERE missing) AS missing_at_cutoff,
  count(*) FILTER (WHERE changed) AS changed
FROM j GROUP BY run_date
