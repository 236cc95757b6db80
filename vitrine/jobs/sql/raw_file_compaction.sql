-- Each day's finished files, lines and bytes, and the files of 128 MB that hold them.
SELECT
    dt,
    count(DISTINCT file_name) AS files_before,
    count(*) AS line_count,
    sum(strlen(line) + 1)::BIGINT AS byte_count,
    ceil(byte_count / 2 ** 27)::BIGINT AS files_after
FROM raw_lines
WHERE left(file_name, 1) NOT IN ('_', '.')
GROUP BY dt
