-- Contacts of each session and day.
SELECT run_date, sessionid, curp, correo, telefono FROM ({by_day})
