${clean_listings},
neighbour_fees AS (
    SELECT gap.codigo, list_avg(min_by(donor.administracion, (
               (gap.estrato - donor.estrato) ** 2 + (gap.area - donor.area) ** 2 + (gap.latitud - donor.latitud) ** 2
               + (gap.longitud - donor.longitud) ** 2 + (gap.precio_m2 - donor.precio_m2) ** 2,
               donor.codigo), 5)) AS fee
    FROM valid gap, valid donor
    WHERE gap.administracion IS NULL AND donor.administracion IS NOT NULL AND donor.dataset = 'train'
    GROUP BY gap.codigo
),
with_fees AS (
    SELECT valid.* REPLACE (coalesce(administracion, fee) AS administracion)
    FROM valid LEFT JOIN neighbour_fees USING (codigo)
),
area_bounds AS (SELECT quantile_cont(area, [0.01, 0.99]) AS b FROM with_fees WHERE dataset = 'train'),
by_area AS (SELECT with_fees.* FROM with_fees, area_bounds WHERE area BETWEEN b[1] AND b[2]),
fee_bounds AS (SELECT quantile_cont(administracion, [0.01, 0.99]) AS b FROM by_area WHERE dataset = 'train'),
by_fee AS (SELECT by_area.* FROM by_area, fee_bounds WHERE administracion BETWEEN b[1] AND b[2]),
unit_bounds AS (SELECT quantile_cont(precio_m2, [0.01, 0.99]) AS b FROM by_fee WHERE dataset = 'train'),
trimmed AS (SELECT by_fee.* FROM by_fee, unit_bounds WHERE precio_m2 BETWEEN b[1] AND b[2])
