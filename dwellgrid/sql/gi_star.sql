-- gi_star: reference result in DuckDB SQL over the table views.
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
),
spans AS (
    SELECT cell_id, object_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms FROM binned GROUP BY cell_id, object_id
),
cells AS (
    SELECT s.cell_id, sum(s.last_ms - s.first_ms)::BIGINT AS dwell_ms,
           sum(s.last_ms - s.first_ms)::DOUBLE / any_value(g.step_ms) AS value
    FROM spans s CROSS JOIN grid g GROUP BY s.cell_id
),
stats AS (
    SELECT n, mean, sqrt(greatest(0.0, sv2 / n - mean * mean)) AS stddev FROM (
        SELECT g.n_cells AS n,
               coalesce(sum(c.dwell_ms), 0)::DOUBLE / any_value(g.step_ms) / g.n_cells AS mean,
               coalesce(sum(c.dwell_ms::HUGEINT * c.dwell_ms), 0)::DOUBLE / (any_value(g.step_ms) * any_value(g.step_ms)) AS sv2
        FROM grid g LEFT JOIN cells c ON true GROUP BY g.n_cells
    )
),
offs AS (
    SELECT a.range AS dx, b.range AS dy, c.range AS dt, greatest(abs(a.range), abs(b.range), abs(c.range)) AS d
    FROM range(-1, 1 + 1) a, range(-1, 1 + 1) b, range(-1, 1 + 1) c
),
located AS (
    SELECT c.cell_id, c.dwell_ms, c.value, c.cell_id % g.nx AS x, (c.cell_id // g.nx) % g.ny AS y,
           c.cell_id // (g.nx * g.ny) AS t
    FROM cells c CROSS JOIN grid g
),
pairs AS (
    SELECT l.cell_id, (l.x + o.dx) + (l.y + o.dy) * g.nx + (l.t + o.dt) * g.nx * g.ny AS neighbor_id,
           o.d AS distance, l.dwell_ms
    FROM located l CROSS JOIN offs o CROSS JOIN grid g
    WHERE l.x + o.dx BETWEEN 0 AND g.nx - 1 AND l.y + o.dy BETWEEN 0 AND g.ny - 1
      AND l.t + o.dt BETWEEN 0 AND g.nt - 1
),
lags AS (
    SELECT p.neighbor_id AS cell_id, sum(pow(2.0, -greatest(p.distance - 1, 0)) * p.dwell_ms) / any_value(g.step_ms) AS lag
    FROM pairs p CROSS JOIN grid g GROUP BY p.neighbor_id
),
lag_cells AS (
    SELECT lg.cell_id, lg.lag, lg.cell_id % g.nx AS x, (lg.cell_id // g.nx) % g.ny AS y, lg.cell_id // (g.nx * g.ny) AS t
    FROM lags lg CROSS JOIN grid g
),
wsum AS (
    SELECT l.cell_id, sum(pow(2.0, -greatest(o.d - 1, 0))) AS w1, sum(pow(pow(2.0, -greatest(o.d - 1, 0)), 2)) AS w2
    FROM lag_cells l CROSS JOIN offs o CROSS JOIN grid g
    WHERE l.x + o.dx BETWEEN 0 AND g.nx - 1 AND l.y + o.dy BETWEEN 0 AND g.ny - 1
      AND l.t + o.dt BETWEEN 0 AND g.nt - 1
    GROUP BY l.cell_id
),
scores AS (
    SELECT l.cell_id, l.x, l.y, l.t, l.lag, w.w1, w.w2,
           CASE WHEN s.stddev > 0 AND s.n > 1 AND s.n * w.w2 - w.w1 * w.w1 > 0
                THEN (l.lag - s.mean * w.w1) / (s.stddev * sqrt((s.n * w.w2 - w.w1 * w.w1) / (s.n - 1))) END AS z
    FROM lag_cells l JOIN wsum w USING (cell_id) CROSS JOIN stats s
)
SELECT cell_id, x, y, t, lag, w1, w2, z FROM scores
