turns AS (
  SELECT entry_id, "timestamp", CAST("timestamp" AS DATE) AS run_date, insert_id, receiveTimestamp,
         jsonPayload IS NOT NULL AS has_payload,
         resource.labels.configuration_name AS configuration_name,
         resource.labels.revision_name AS revision_name,
         jsonPayload.slot_type AS slot_type,
         jsonPayload.intent_information.intent_name AS intent_name,
         jsonPayload.intent_information.knowledge_domain AS knowledge_domain,
         jsonPayload.intent_information.origin_channel AS origin_channel,
         jsonPayload.intent_information.transactional_or_non_transactional AS transactional_or_non_transactional,
         jsonPayload.gemini_final_response.final_response AS final_response,
         jsonPayload.session_attributes.botname AS botName,
         jsonPayload.session_attributes.inputmode AS inputMode,
         jsonPayload.session_attributes.sessionid AS sessionid,
         jsonPayload.session_attributes.conversation_log AS conversation_log,
         jsonPayload.session_attributes.inputtranscript AS inputTranscript,
         jsonPayload.session_attributes.curp AS curp,
         jsonPayload.session_attributes.correo AS correo,
         jsonPayload.session_attributes.correoElectronico AS correoElectronico,
         jsonPayload.session_attributes.correo_WA AS correo_WA,
         jsonPayload.session_attributes.email AS email,
         jsonPayload.session_attributes.telefono AS telefono,
         jsonPayload.session_attributes.numeroCelular AS numeroCelular,
         jsonPayload.session_attributes.phoneNumber AS phoneNumber,
         jsonPayload.session_attributes.tel1 AS tel1,
         jsonPayload.session_attributes.telefono1_WA AS telefono1_WA,
         jsonPayload.session_attributes.telefonos AS telefonos,
         jsonPayload.session_attributes.tels AS tels,
         coalesce(jsonPayload.session_attributes.conversation_log, '') || ', user_say: '
           || coalesce(jsonPayload.session_attributes.inputtranscript, '') || ', bot_say: '
           || coalesce(jsonPayload.gemini_final_response.final_response, '') AS transcript
  FROM log_entries
), st AS (
  SELECT *, nullif(intent_name, '') AS intent_value, nullif(knowledge_domain, '') AS domain_value
  FROM turns WHERE sessionid IS NOT NULL
), filled AS (
  SELECT *,
    last_value(intent_value IGNORE NULLS) OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS intent_forward,
    last_value(domain_value IGNORE NULLS) OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS domain_forward,
    first_value(intent_value IGNORE NULLS) OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS intent_first,
    first_value(domain_value IGNORE NULLS) OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS domain_first
  FROM st
), ff AS (
  SELECT *, coalesce(intent_forward, intent_first) AS intent_filled, coalesce(domain_forward, domain_first) AS domain_filled
  FROM filled
)
