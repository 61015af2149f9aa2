-- Channel of each distinct session id.
WITH {turns}
SELECT DISTINCT sessionid,
  CASE WHEN contains(sessionid, 'whatsapp:') THEN 'whatsapp'
       WHEN contains(sessionid, 'us-east-1') THEN 'text' ELSE 'speech' END AS canal
FROM st
