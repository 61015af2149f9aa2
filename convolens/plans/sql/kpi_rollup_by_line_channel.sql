-- KPIs with line subtotals and a grand total.
SELECT CASE grouping(lineanegocio, canal) WHEN 0 THEN 'cell' WHEN 1 THEN 'line' ELSE 'all' END AS level,
  lineanegocio, canal, count(*) AS sessions,
  count(*) FILTER (WHERE transferenciaasesor = 'Si') AS transfers,
  count(*) FILTER (WHERE fallbackmessage = 'Yes') AS fallbacks
FROM ({by_day}) GROUP BY ROLLUP (lineanegocio, canal)
