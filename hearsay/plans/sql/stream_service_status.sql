SELECT process_id, service, status, error_text, last_update, message_count, last_message_ts FROM services
