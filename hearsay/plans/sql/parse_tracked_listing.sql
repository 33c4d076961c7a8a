SELECT tracked_path, first_line_no, line_count FROM tracked
