-- classify_log_lines: reference result in DuckDB SQL over the table views.
WITH lines AS (
    SELECT file_name, line_no, line, string_split(rtrim(line, ' '), ' ') AS tk FROM position_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS HUGEINT) * 1000 END AS ms,
           TRY_CAST(tk[3] AS DOUBLE) AS lat_d, TRY_CAST(tk[4] AS DOUBLE) AS lon_d
    FROM lines
),
classified AS (
    SELECT file_name, line_no, line, tk,
           CASE WHEN starts_with(line, 'o') THEN 'skipped_header'
                WHEN len(tk) <> 4 THEN 'wrong_arity'
                WHEN ms IS NULL OR ms NOT BETWEEN -9223372036854775808 AND 9223372036854775807
                     OR lat_d IS NULL OR NOT isfinite(lat_d) OR lon_d IS NULL OR NOT isfinite(lon_d)
                     THEN 'malformed'
                ELSE 'valid' END AS status,
           ms, lat_d, lon_d
    FROM typed
)
SELECT file_name, line_no, status FROM classified
