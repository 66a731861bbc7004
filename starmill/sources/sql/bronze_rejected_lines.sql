-- uses: validated_lines
SELECT file_name, line_no, feed, reason, line_text FROM validated_lines WHERE reason IS NOT NULL
