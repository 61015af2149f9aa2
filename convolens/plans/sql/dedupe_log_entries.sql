-- First loaded copy per insert id.
SELECT min(entry_id) AS entry_id, insert_id, count(*) AS copies FROM log_entries GROUP BY insert_id
