${clean_listings},
number_cells AS (
    SELECT * FROM (
        SELECT codigo, precio_venta, area, habitaciones, banos, estrato::DOUBLE AS estrato, parqueaderos,
               administracion, latitud, longitud, precio_arriendo
        FROM clean
    ) UNPIVOT INCLUDE NULLS (x FOR col_name IN (COLUMNS(* EXCLUDE (codigo))))
),
text_cells AS (
    SELECT * FROM (SELECT precio_venta, localidad, barrio, antiguedad, tipo_propiedad FROM clean)
    UNPIVOT INCLUDE NULLS (category FOR col_name IN (localidad, barrio, antiguedad, tipo_propiedad))
)
