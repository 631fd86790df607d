WITH ${clean_listings},
${captures},
medians AS (
    SELECT median(COLUMNS(['area', 'administracion', 'habitaciones', 'banos', 'parqueaderos', 'estrato'])::DOUBLE)
    FROM clean
),
modes AS (
    SELECT map(list(col_name), list(category)) AS mode_of
    FROM (
        SELECT col_name, category
        FROM clean UNPIVOT (category FOR col_name IN (localidad, sector, antiguedad, tipo_propiedad))
        GROUP BY col_name, category
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, category) = 1
    )
)
SELECT capture_id, coalesce(c.area, m.area, 0) AS area,
       coalesce(c.administracion, m.administracion, 0) AS administracion,
       coalesce(c.habitaciones, m.habitaciones, 0) AS habitaciones, coalesce(c.banos, m.banos, 0) AS banos,
       coalesce(c.parqueaderos, m.parqueaderos, 0) AS parqueaderos, coalesce(c.estrato, m.estrato, 0) AS estrato,
       coalesce(c.localidad, mode_of['localidad'], 'DESCONOCIDO') AS localidad,
       coalesce(c.sector, mode_of['sector'], 'DESCONOCIDO') AS sector,
       coalesce(c.antiguedad, mode_of['antiguedad'], 'DESCONOCIDO') AS antiguedad,
       coalesce(c.tipo_propiedad, mode_of['tipo_propiedad'], 'DESCONOCIDO') AS tipo_propiedad,
       coalesce(c.barrio, 'Desconocido') AS barrio,
       (11 - list_count([c.area, c.administracion, c.habitaciones, c.banos, c.parqueaderos, c.estrato])
           - list_count([c.localidad, c.sector, c.antiguedad, c.tipo_propiedad, c.barrio]))::INT AS filled
FROM captures c, medians m, modes
