WITH RECURSIVE ${appraised_rows},
shown AS (
    SELECT model, codigo, map(list(feature), list(coalesce(x, fill_value, 0))) AS x
    FROM (SELECT * FROM chosen, feature_cells) LEFT JOIN model_terms USING (model, feature)
    GROUP BY model, codigo
)
SELECT model, codigo, fecha, actual, predicted, (predicted - actual) / nullif(actual, 0) AS gap_fraction,
       0.05::DOUBLE AS threshold,
       CASE WHEN gap_fraction > 0.05 THEN 'COMPRA' WHEN gap_fraction < -0.05 THEN 'VENTA' ELSE 'MANTENER' END AS signal,
       CASE WHEN signal = 'MANTENER' THEN 'BAJA' WHEN abs(gap_fraction) > 0.1 THEN 'ALTA'
            ELSE 'MEDIA' END AS confidence,
       x['area'] AS feature_area, x['habitaciones'] AS feature_habitaciones, x['banos'] AS feature_banos,
       x['parqueaderos'] AS feature_parqueaderos, x['estrato'] AS feature_estrato,
       x['administracion'] AS feature_administracion, x['latitud'] AS feature_latitud,
       x['longitud'] AS feature_longitud, x['ascensor'] AS feature_ascensor, x['chimenea'] AS feature_chimenea
FROM appraised JOIN shown USING (model, codigo) LEFT JOIN listings USING (codigo)
