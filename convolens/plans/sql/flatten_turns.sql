-- One flat turn per log entry.
WITH {turns}
SELECT entry_id, "timestamp", intent_name, knowledge_domain, origin_channel, transactional_or_non_transactional,
       configuration_name, conversation_log, inputTranscript, final_response, botName, inputMode, sessionid,
       slot_type, curp, correo, correoElectronico, correo_WA, email, telefono, numeroCelular, phoneNumber, tel1,
       telefono1_WA, telefonos, tels
FROM turns
