-- The non-empty lines of each file, numbered from 1; cells is null where the quoting is broken.
WITH files AS (
    SELECT
        file_id,
        regexp_replace(csv_text, '^\x{FEFF}', '') AS content,
        [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM sellout_files
)
SELECT
    file_id,
    n,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS cells
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files)
