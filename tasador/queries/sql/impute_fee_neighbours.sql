WITH ${clean_listings},
squares AS (
    SELECT gap.codigo, donor.codigo AS donor, donor.administracion AS fee,
           (gap.estrato - donor.estrato) ** 2 AS stratum, (gap.area - donor.area) ** 2 AS size,
           (gap.latitud - donor.latitud) ** 2 AS north, (gap.longitud - donor.longitud) ** 2 AS east,
           (gap.precio_m2 - donor.precio_m2) ** 2 AS unit
    FROM priced gap, priced donor
    WHERE gap.administracion IS NULL AND donor.administracion IS NOT NULL
),
nearest AS (
    SELECT codigo, min_by(fee, (
               (coalesce(stratum, 0) + size + coalesce(north, 0) + coalesce(east, 0) + unit) * 5
               / (5 - (stratum IS NULL)::INT - (north IS NULL)::INT - (east IS NULL)::INT), donor), 5) AS fees
    FROM squares
    GROUP BY codigo
)
SELECT codigo, list_avg(fees) AS administracion, coalesce(len(fees), 0)::INT AS donors
FROM priced LEFT JOIN nearest USING (codigo)
WHERE priced.administracion IS NULL
