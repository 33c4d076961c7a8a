SELECT report_id, total_files, total_bytes FROM report_totals
