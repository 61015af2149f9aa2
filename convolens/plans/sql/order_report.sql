-- Published position of each report row of one day.
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, sessionid) AS INTEGER) AS position, sessionid, "timestamp"
FROM ({by_day}) WHERE run_date = {run_date}
