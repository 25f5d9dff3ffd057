-- assign_cells: reference result in DuckDB SQL over the table views.
WITH points AS (
    SELECT object_id, epoch_ms(ts) AS ts_ms, lon, lat
    FROM positions
    WHERE object_id IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND isfinite(lon) AND isfinite(lat)
),
ext AS (
    SELECT min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max,
           min(ts_ms) AS ts_min_ms, max(ts_ms) AS ts_max_ms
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
           least(floor((p.lon - g.lon_min) / g.cell_size)::BIGINT, g.nx - 1) AS x,
           least(floor((p.lat - g.lat_min) / g.cell_size)::BIGINT, g.ny - 1) AS y,
           least(floor((p.ts_ms::DOUBLE - g.ts_min_ms::DOUBLE) / g.step_ms)::BIGINT, g.nt - 1) AS t
    FROM points p CROSS JOIN grid g
),
binned AS (
    SELECT b.*, b.x + b.y * g.nx + b.t * g.nx * g.ny AS cell_id FROM binned0 b CROSS JOIN grid g
)
SELECT object_id, ts_ms, lon, lat, x, y, t, cell_id FROM binned
