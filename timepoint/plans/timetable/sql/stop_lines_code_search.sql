-- uses: stop_lines_outer
SELECT * EXCLUDE (has_stop, has_line) FROM stop_lines_outer
WHERE contains(zespol, '1001') AND contains(slupek, '01')
