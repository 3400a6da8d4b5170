SELECT file_name, line_no, 'TRANSFORMED:' || line AS out_line FROM text_lines
