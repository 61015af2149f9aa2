-- Contact coverage per day.
SELECT run_date, count(*) AS sessions,
  count(*) FILTER (WHERE curp <> '') AS with_curp,
  count(*) FILTER (WHERE correo <> '') AS with_correo,
  count(*) FILTER (WHERE telefono <> '') AS with_telefono,
  count(*) FILTER (WHERE curp <> '' OR correo <> '' OR telefono <> '') AS with_any
FROM ({by_day}) GROUP BY ALL
