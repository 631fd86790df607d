CASE WHEN gap_pct > 5 THEN 'COMPRA' WHEN gap_pct < -5 THEN 'VENTA' ELSE 'MANTENER' END AS signal,
CASE WHEN abs(gap_pct) > 10 THEN 'ALTA' WHEN abs(gap_pct) > 5 THEN 'MEDIA' ELSE 'BAJA' END AS confidence
