WITH training AS (SELECT * FROM listings WHERE isfinite(precio_venta) AND precio_venta > 0),
means AS (SELECT localidad, avg(precio_venta) AS mean FROM training WHERE localidad IS NOT NULL GROUP BY localidad),
sources AS (
    SELECT 'train' AS source, codigo AS row_id, localidad, (SELECT avg(precio_venta) FROM training) AS stand_in
    FROM training
    UNION
    SELECT 'new', capture_id, localidad, (SELECT avg(mean) FROM means) FROM listing_feed
)
SELECT source, row_id, localidad, coalesce(mean, stand_in) AS localidad_encoded, mean IS NULL AS fallback
FROM sources LEFT JOIN means USING (localidad)
