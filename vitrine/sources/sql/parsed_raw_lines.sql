-- Every raw line that is not blank with its event fields, and whether its file is finished.
WITH lines AS (SELECT * FROM raw_lines WHERE regexp_matches(line, '[^ \t\r\n]'))
SELECT *, left(file_name, 1) NOT IN ('_', '.') AS finished FROM {{parsed_lines}}
