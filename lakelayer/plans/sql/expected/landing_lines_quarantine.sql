-- Lines that are not one JSON object, with the reason.
WITH l AS (
  SELECT received, file_name, line_no, line, trim(line, E' \t\r\n') AS t FROM reading_lines
)
SELECT received, file_name, line_no, line,
       CASE WHEN t = '' THEN 'empty' WHEN NOT json_valid(t) THEN 'malformed' ELSE 'not_object' END AS reason
FROM l
WHERE t = '' OR NOT json_valid(t) OR json_type(t) <> 'OBJECT'
