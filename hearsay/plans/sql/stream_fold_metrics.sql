SELECT process_id, metric_key, num_value, text_value, last_op_seq FROM counters
