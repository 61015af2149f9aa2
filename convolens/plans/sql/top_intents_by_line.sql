-- Five most frequent reasons per line.
WITH c AS (
  SELECT lineanegocio, motivoinicial, count(*) AS sessions FROM ({by_day})
  WHERE motivoinicial IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lineanegocio ORDER BY sessions DESC, motivoinicial) AS rank FROM c
)
SELECT lineanegocio, CAST(rank AS INTEGER) AS rank, motivoinicial, sessions FROM r WHERE rank <= 5
