-- Nulls, blanks and distinct values of every report column for one day.
WITH r AS (SELECT * FROM ({by_day}) WHERE run_date = {run_date}),
u AS (SELECT unnest([
    struct_pack(c := 'timestamp', v := CAST("timestamp" AS VARCHAR)),
    struct_pack(c := 'sessionid', v := CAST("sessionid" AS VARCHAR)),
    struct_pack(c := 'lineanegocio', v := CAST("lineanegocio" AS VARCHAR)),
    struct_pack(c := 'motivoinicial', v := CAST("motivoinicial" AS VARCHAR)),
    struct_pack(c := 'respuesta', v := CAST("respuesta" AS VARCHAR)),
    struct_pack(c := 'transacciondurantellamada', v := CAST("transacciondurantellamada" AS VARCHAR)),
    struct_pack(c := 'nombretransaccion', v := CAST("nombretransaccion" AS VARCHAR)),
    struct_pack(c := 'concluyeenvoice', v := CAST("concluyeenvoice" AS VARCHAR)),
    struct_pack(c := 'transferenciaasesor', v := CAST("transferenciaasesor" AS VARCHAR)),
    struct_pack(c := 'datollave', v := CAST("datollave" AS VARCHAR)),
    struct_pack(c := 'canal', v := CAST("canal" AS VARCHAR)),
    struct_pack(c := 'tramiteseleccionado', v := CAST("tramiteseleccionado" AS VARCHAR)),
    struct_pack(c := 'tramiteaccion', v := CAST("tramiteaccion" AS VARCHAR)),
    struct_pack(c := 'intentprevio', v := CAST("intentprevio" AS VARCHAR)),
    struct_pack(c := 'isfallback', v := CAST("isfallback" AS VARCHAR)),
    struct_pack(c := 'fallbackmessage', v := CAST("fallbackmessage" AS VARCHAR)),
    struct_pack(c := 'isderivacion', v := CAST("isderivacion" AS VARCHAR)),
    struct_pack(c := 'duracion', v := CAST("duracion" AS VARCHAR)),
    struct_pack(c := 'tiempo_por_sesion', v := CAST("tiempo_por_sesion" AS VARCHAR)),
    struct_pack(c := 'horafinal', v := CAST("horafinal" AS VARCHAR)),
    struct_pack(c := '__index_level_0__', v := CAST("__index_level_0__" AS VARCHAR)),
    struct_pack(c := 'prestamoend', v := CAST("prestamoend" AS VARCHAR)),
    struct_pack(c := 'flujoterminado', v := CAST("flujoterminado" AS VARCHAR)),
    struct_pack(c := 'curp', v := CAST("curp" AS VARCHAR)),
    struct_pack(c := 'correo', v := CAST("correo" AS VARCHAR)),
    struct_pack(c := 'telefono', v := CAST("telefono" AS VARCHAR)),
    struct_pack(c := 'year', v := CAST("year" AS VARCHAR)),
    struct_pack(c := 'month', v := CAST("month" AS VARCHAR))
  ]) AS e FROM r)
SELECT e.c AS column_name, count(*) FILTER (WHERE e.v IS NULL) AS nulls,
  count(*) FILTER (WHERE e.v = '' AND e.c NOT IN ('timestamp', 'year', 'month')) AS blanks,
  count(DISTINCT e.v) AS distinct_values
FROM u GROUP BY e.c
