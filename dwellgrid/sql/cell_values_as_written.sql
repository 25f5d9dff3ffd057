-- cell_values_as_written: reference result in DuckDB SQL over the table views.
WITH points AS (
    SELECT object_id, epoch_ms(ts) AS ts_ms, lon, lat
    FROM positions
    WHERE object_id IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND isfinite(lon) AND isfinite(lat)
),
ext AS (
    SELECT least(min(lon), 0.0) AS lon_min, greatest(max(lon), 0.0) AS lon_max,
           least(min(lat), 0.0) AS lat_min, greatest(max(lat), 0.0) AS lat_max,
           least(min(ts_ms), 0)::BIGINT AS ts_min_ms, greatest(max(ts_ms), 0)::BIGINT AS ts_max_ms
    FROM points
),
grid AS (
    SELECT *, nx * ny * nt AS n_cells FROM (
        SELECT lon_min, lon_max, lat_min, lat_max, ts_min_ms, ts_max_ms,
               0.01::DOUBLE AS cell_size, 86400000.0::DOUBLE AS step_ms,
               greatest(1, ceil((lon_max - lon_min) / 0.01::DOUBLE))::BIGINT AS nx,
               greatest(1, ceil((lat_max - lat_min) / 0.01::DOUBLE))::BIGINT AS ny,
               greatest(1, ceil((ts_max_ms::DOUBLE - ts_min_ms::DOUBLE) / 86400000.0::DOUBLE))::BIGINT AS nt
        FROM ext
    )
),
binned0 AS (
    SELECT p.object_id, p.ts_ms, p.lon, p.lat,
           floor((p.lon - g.lon_min) / g.cell_size)::BIGINT AS x,
           floor((p.lat - g.lat_min) / g.cell_size)::BIGINT AS y,
           floor((p.ts_ms::DOUBLE - g.ts_min_ms::DOUBLE) / g.step_ms)::BIGINT AS t
    FROM points p CROSS JOIN grid g
),
binned AS (
    SELECT b.*, b.x + b.y * g.nx + b.t * g.nx * g.ny AS cell_id FROM binned0 b CROSS JOIN grid g
),
spans AS (
    SELECT cell_id, object_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms FROM binned GROUP BY cell_id, object_id
),
cells AS (
    SELECT s.cell_id, sum(s.last_ms - s.first_ms)::BIGINT AS dwell_ms,
           sum(s.last_ms - s.first_ms)::DOUBLE / any_value(g.step_ms) AS value
    FROM spans s CROSS JOIN grid g GROUP BY s.cell_id
)
SELECT * FROM cells
