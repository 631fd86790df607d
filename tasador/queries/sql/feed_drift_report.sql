WITH both_sides AS (
    SELECT DISTINCT date_trunc('week', received_at)::DATE AS week_start, * EXCLUDE (latitud, longitud) FROM listing_feed
    UNION ALL BY NAME
    SELECT * FROM listings
),
cells AS (
    SELECT week_start,
           unnest(['precio_venta', 'area', 'administracion', 'habitaciones', 'banos', 'parqueaderos', 'estrato'])
               AS col_name,
           unnest([if(isfinite(own), own, NULL)
                   FOR own IN [precio_venta, area, administracion, habitaciones, banos, parqueaderos, estrato]])
               AS value
    FROM both_sides
    UNION ALL BY NAME
    SELECT week_start, unnest(['localidad', 'barrio', 'antiguedad', 'tipo_propiedad']) AS col_name,
           unnest([localidad, barrio, antiguedad, tipo_propiedad]) AS category
    FROM both_sides
),
total AS (SELECT nullif(count(*), 0) AS n_listings FROM listings),
deciles AS (
    SELECT col_name, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT col_name, list(value ORDER BY value) AS ordered FROM cells
          WHERE week_start IS NULL AND value IS NOT NULL GROUP BY col_name)
),
counted AS (
    SELECT *, count(*) FILTER (week_start IS NULL) OVER (PARTITION BY col_name, value, category) AS listed FROM cells
),
binned AS (
    SELECT week_start, col_name, listed,
           CASE WHEN value IS NOT NULL THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR
                WHEN category IS NULL THEN 'missing'
                WHEN 100 * listed > n_listings THEN '=' || category ELSE 'other' END AS bin
    FROM counted LEFT JOIN deciles USING (col_name), total
),
bins AS (
    SELECT weeks.week_start, col_name, bin, count(*) FILTER (binned.week_start IS NULL) AS of_listings,
           count(*) FILTER (binned.week_start = weeks.week_start) AS n,
           count(*) FILTER (binned.week_start = weeks.week_start AND listed = 0 AND bin != 'missing') AS unseen
    FROM binned, (SELECT DISTINCT week_start FROM cells WHERE week_start IS NOT NULL) weeks
    GROUP BY ALL
),
shares AS (
    SELECT *, if(n_listings > 0, greatest(of_listings / n_listings, 0.0001), NULL) AS p,
           greatest(n / sum(n) OVER (PARTITION BY week_start, col_name), 0.0001) AS q
    FROM bins, total
)
SELECT week_start, col_name, sum(n)::BIGINT AS captures, sum(if(bin = 'missing', n, 0))::BIGINT AS missing_count,
       sum(unseen)::BIGINT AS unseen_count, sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY ALL
