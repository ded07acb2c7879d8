-- The well-formed lines of the CSV files that have every required column.
WITH headers AS (
    SELECT file_id, min(line_no) AS header_no, count(*) - 1 AS n_lines,
        [trim(name, ' ') FOR name IN string_split(arg_min(line, line_no), ',')] AS names,
        ['f' || number FOR number IN range(12)] || ['treatment', 'visit', 'conversion'] AS required
    FROM export_lines GROUP BY file_id
),
lines AS (
    SELECT file_id, [trim(fields[list_position(names, name)], ' ') FOR name IN required] AS texts
    FROM (SELECT *, string_split(line, ',') AS fields FROM export_lines) JOIN headers USING (file_id)
    WHERE list_has_all(names, required) AND line_no > header_no AND len(fields) = len(names)
),
loaded AS (
    SELECT file_id, [TRY_CAST(text AS DOUBLE) FOR text IN texts] AS v
    FROM lines
    WHERE list_bool_and([text IN ('0', '1') FOR text IN texts[13:15]])
        AND list_bool_and([
            text = '' OR coalesce(
                regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(text AS DOUBLE)),
                false
            )
            FOR text IN texts[1:12]
        ])
)
SELECT file_id,
    v[1] AS f0, v[2] AS f1, v[3] AS f2, v[4] AS f3, v[5] AS f4, v[6] AS f5,
    v[7] AS f6, v[8] AS f7, v[9] AS f8, v[10] AS f9, v[11] AS f10, v[12] AS f11,
    v[13]::INT AS treatment, v[14]::INT AS visit, v[15]::INT AS conversion
FROM loaded
