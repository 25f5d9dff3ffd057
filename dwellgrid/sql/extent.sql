-- extent: reference result in DuckDB SQL over the table views.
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
)
SELECT * FROM ext
