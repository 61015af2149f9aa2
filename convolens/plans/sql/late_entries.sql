-- Entries received after their day ended.
WITH {turns}
SELECT entry_id, run_date, CAST(date_sub('second', "timestamp", receiveTimestamp) AS BIGINT) AS delay_seconds
FROM turns WHERE receiveTimestamp >= CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)
