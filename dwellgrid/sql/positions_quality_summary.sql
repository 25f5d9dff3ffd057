-- positions_quality_summary: reference result in DuckDB SQL over the table views.
SELECT reason, count(*)::BIGINT AS n_rows FROM (
    SELECT CASE WHEN object_id IS NULL THEN 'null_object_id'
                WHEN ts IS NULL THEN 'null_ts'
                WHEN lon IS NULL OR lat IS NULL THEN 'missing_coordinate'
                WHEN NOT isfinite(lon) OR NOT isfinite(lat) THEN 'nonfinite_coordinate'
                ELSE 'kept' END AS reason
    FROM positions
) GROUP BY reason
