-- Resolved contacts that do not look like an e-mail, phone or personal id.
WITH c AS (SELECT run_date, sessionid, curp, correo, telefono FROM ({by_day}))
SELECT run_date, sessionid, 'correo' AS field, correo AS value FROM c
WHERE correo <> '' AND NOT regexp_full_match(correo, '[^@\s\x{{85}}\p{{Z}}]+@[^@\s\x{{85}}\p{{Z}}]*\.[^@\s\x{{85}}\p{{Z}}]*')
UNION ALL
SELECT run_date, sessionid, 'telefono', telefono FROM c
WHERE telefono <> '' AND NOT regexp_full_match(regexp_replace(telefono, '[+ ()\-]', '', 'g'), '[0-9]{{10,13}}')
UNION ALL
SELECT run_date, sessionid, 'curp', curp FROM c WHERE curp <> '' AND NOT regexp_full_match(curp, '[A-Z0-9]{{18}}')
