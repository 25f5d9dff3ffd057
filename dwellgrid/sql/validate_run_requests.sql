-- validate_run_requests: reference result in DuckDB SQL over the table views.
WITH eff AS (
    SELECT request_id,
           coalesce(cell_size, 0.01)::DOUBLE AS cell_size, coalesce(step_days, 1.0)::DOUBLE AS step_days,
           coalesce(radius, 1)::INTEGER AS radius, coalesce(top_k, 500)::INTEGER AS top_k,
           coalesce(decay, 2.0)::DOUBLE AS decay, method
    FROM run_requests
),
checked AS (
    SELECT *,
           CASE WHEN NOT (isfinite(cell_size) AND cell_size > 0) THEN 'cell_size'
                WHEN NOT (isfinite(step_days) AND step_days > 0) THEN 'step_days'
                WHEN radius < 1 THEN 'radius'
                WHEN top_k < 1 THEN 'top_k'
                WHEN NOT (isfinite(decay) AND decay >= 1) THEN 'decay' END AS reason
    FROM eff
)
SELECT a.request_id, a.cell_size, a.step_days, a.radius, a.top_k, a.decay, a.method,
       a.reason IS NULL AS valid, a.reason,
       (SELECT min(b.request_id) FROM checked b
        WHERE a.reason IS NULL AND b.reason IS NULL AND b.request_id < a.request_id
          AND b.cell_size = a.cell_size AND b.step_days = a.step_days AND b.radius = a.radius
          AND b.top_k = a.top_k AND b.decay = a.decay AND b.method = a.method)::BIGINT AS same_as
FROM checked a
