-- Misleading session ids.
WITH {turns}, ids AS (SELECT sessionid, count(*) AS turns FROM st GROUP BY sessionid),
issues AS (
  SELECT sessionid, 'empty' AS issue, turns FROM ids WHERE sessionid = ''
  UNION ALL SELECT sessionid, 'edge_space', turns FROM ids
    WHERE sessionid <> regexp_replace(sessionid, '^[\s\x{{85}}\p{{Z}}]+|[\s\x{{85}}\p{{Z}}]+$', '', 'g')
  UNION ALL SELECT sessionid, 'case', turns FROM ids
    WHERE (NOT contains(sessionid, 'whatsapp:') AND contains(lower(sessionid), 'whatsapp:'))
       OR (NOT contains(sessionid, 'us-east-1') AND contains(lower(sessionid), 'us-east-1'))
  UNION ALL SELECT sessionid, 'repeated_prefix', turns FROM ids WHERE starts_with(sessionid, 'whatsapp:whatsapp:')
)
SELECT sessionid, issue, turns FROM issues
