WITH l AS (SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text FROM energy_lines
           WHERE regexp_matches(member, '(^|/)generacion_energia\.csv$') AND line_no > 1)
SELECT row_number() OVER (ORDER BY archive, member, line_no) AS id, archive, member, line_no
FROM l WHERE trim(text) <> ''
