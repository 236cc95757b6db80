-- Files, lines and bytes per day and state of file.
SELECT
    dt,
    CASE left(file_name, 1) WHEN '_' THEN 'unfinished' WHEN '.' THEN 'hidden' ELSE 'finished' END AS state,
    count(DISTINCT file_name) AS files,
    count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count
FROM raw_lines
GROUP BY ALL
