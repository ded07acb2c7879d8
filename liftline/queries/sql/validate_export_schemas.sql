-- Missing and extra columns of each CSV file.
WITH headers AS (
    SELECT file_id, min(line_no) AS header_no, count(*) - 1 AS n_lines,
        [trim(name, ' ') FOR name IN string_split(arg_min(line, line_no), ',')] AS names,
        ['f' || number FOR number IN range(12)] || ['treatment', 'visit', 'conversion'] AS required
    FROM export_lines GROUP BY file_id
)
SELECT file_id, list_has_all(names, required) AS accepted,
    coalesce(array_to_string([name FOR name IN required IF NOT list_contains(names, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(required, name)], ','), '') AS extra_columns,
    n_lines
FROM headers
