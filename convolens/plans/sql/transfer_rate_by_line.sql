-- Transfer share per business line.
SELECT lineanegocio, count(*) AS sessions, count(*) FILTER (WHERE transferenciaasesor = 'Si') AS transfers,
       count(*) FILTER (WHERE transferenciaasesor = 'Si') / count(*) AS transfer_rate
FROM ({by_day}) GROUP BY ALL
