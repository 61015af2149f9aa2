-- Sessions whose logged origin channel disagrees with the id's channel.
WITH {turns}, m AS (
  SELECT run_date, sessionid,
    CASE lower(regexp_replace(origin_channel, '^[\s\x{{85}}\p{{Z}}]+|[\s\x{{85}}\p{{Z}}]+$', '', 'g'))
      WHEN 'whatsapp' THEN 'whatsapp' WHEN 'web' THEN 'text' WHEN 'app' THEN 'text' WHEN 'ivr' THEN 'speech' END AS mapped,
    CASE WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
         WHEN contains(sessionid, 'us-east-1') THEN 'text' ELSE 'speech' END AS canal
  FROM st
)
SELECT run_date, sessionid, any_value(canal) AS canal, string_agg(DISTINCT mapped, ',' ORDER BY mapped) AS origins
FROM m WHERE mapped IS NOT NULL GROUP BY ALL HAVING bool_or(mapped <> canal)
