-- extent_with_origin: reference result in DuckDB SQL over the table views.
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
)
SELECT * FROM ext
