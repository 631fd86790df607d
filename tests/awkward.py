"""Builds a copy of the test tables with synthetic edge cases that jobs must handle: skew, ties and corrupt data."""

from __future__ import annotations

from pathlib import Path

from tests.compare import open_tables

# Deliberately corrupted CSV files, as (file_id, line_no, line_text).
_EDGE_CASE_LINES = [
    (-1, 5, '\N{ZERO WIDTH NO-BREAK SPACE}area,"codigo",precio_venta,area,direccion'),
    (-1, 6, '"61,5", 7 ,+100.,9,"a ""b"", c "'),
    (-1, 7, 'area,"codigo",precio_venta,area,direccion'),
    (-1, 8, "1e3,9223372036854775808,1,1,x"),
    (-1, 9, '1e3,-9223372036854775808,.5,1,""'),
    (-1, 10, '1,2,3,4,"open'),
    (-1, 11, '1,2,3,4,in"side'),
    (-1, 12, '1,2,3,4,"closed" early'),
    (-1, 13, " "),
    (-1, 14, "1,2,3,4," + '"' + 'long"",' * 20_000 + '"'),
    (-2, 1, ""),
    (-2, 2, "codigo,precio_venta,area"),
    (-3, 1, "codigo,precio_venta,area"),
]

_EDGE_CASE_SQL = {
    "listings": """
        SELECT * REPLACE (
            CASE WHEN lot % 3 = 0 THEN 300000000 WHEN lot % 97 = 1 THEN 'inf' ELSE precio_venta END AS precio_venta,
            CASE WHEN lot % 3 = 0 THEN 60 WHEN lot % 89 = 1 THEN '-inf' ELSE area END AS area,
            CASE WHEN lot % 6 = 0 THEN 4.65 WHEN lot % 17 = 0 THEN NULL ELSE latitud END AS latitud,
            CASE WHEN lot % 6 = 0 THEN -74.1 WHEN lot % 19 = 0 THEN 'nan' ELSE longitud END AS longitud,
            CASE WHEN lot % 23 = 0 THEN NULL ELSE estrato END AS estrato,
            CASE WHEN lot % 5 < 3 THEN NULL ELSE 1 END::DOUBLE AS parqueaderos,
            NULL::DOUBLE AS precio_arriendo,
            NULL::VARCHAR AS sector,
            CASE WHEN lot % 7 < 3 THEN 'Otros' WHEN lot % 31 = 0 THEN '🏠 ｚona' ELSE barrio END AS barrio,
            CASE WHEN lot % 11 < 4 THEN 'CENTRO' WHEN lot % 37 = 0 THEN '' ELSE localidad END AS localidad,
            CASE WHEN lot % 41 = 0 THEN 'a.b `c` ''d''' ELSE tipo_propiedad END AS tipo_propiedad)
        FROM (SELECT *, hash(codigo) AS lot FROM listings)""",
    "listing_feed": """
        SELECT * REPLACE (
            CASE WHEN lot % 3 = 0 THEN (SELECT min(codigo) FROM listings) ELSE codigo END AS codigo,
            CASE WHEN lot % 5 = 0 THEN NULL ELSE date_trunc('week', fecha) END AS fecha,
            CASE WHEN lot % 13 = 0 THEN ' 4,7 ' WHEN lot % 17 = 0 THEN '4e0' ELSE latitud END AS latitud,
            CASE WHEN lot % 29 = 0 THEN 'NUEVA' ELSE localidad END AS localidad,
            CASE WHEN lot % 101 = 0 THEN 'ZONA 1,5' ELSE sector END AS sector)
        FROM (SELECT *, hash(capture_id) AS lot
              FROM (FROM listing_feed UNION ALL FROM listing_feed WHERE capture_id % 4 = 0))""",
    "listing_lines": "FROM listing_lines UNION ALL FROM corrupted_lines",
    "feature_rows": """
        SELECT * REPLACE (
            CASE WHEN lot % 10 = 0 THEN 'holdout' ELSE dataset END AS dataset,
            CASE WHEN dataset = 'train' THEN NULL ELSE 2 END::DOUBLE AS chimenea,
            CASE WHEN lot % 3 = 0 THEN 60 ELSE area END AS area,
            CASE WHEN lot % 53 = 0 THEN 0 WHEN lot % 59 = 0 THEN 'inf' ELSE log_precio_venta END AS log_precio_venta)
        FROM (SELECT *, hash(codigo) AS lot FROM feature_rows)""",
    "predictions": """
        SELECT * REPLACE (
            CASE WHEN lot % 3 = 0 THEN (SELECT min(codigo) FROM listings) ELSE codigo END AS codigo,
            CASE WHEN lot % 7 = 0 THEN NULL ELSE date_trunc('month', fecha) END AS fecha,
            CASE WHEN score_id = 1 THEN 'lonely' ELSE model END AS model,
            CASE WHEN model LIKE 'm02%' THEN 19.5 ELSE label END AS label,
            CASE WHEN model LIKE 'm03%' THEN label ELSE prediction END AS prediction)
        FROM (SELECT *, hash(score_id) AS lot FROM predictions)""",
    "fold_predictions": "SELECT * REPLACE (if(fold = 0, 19.5, label) AS label) FROM fold_predictions",
    "saved_models": """
        SELECT * REPLACE (deployed OR NOT log_target AS deployed) FROM saved_models
        UNION ALL VALUES ('bare', 'forest', true, true, 19.0, TIMESTAMP '2024-01-01'),
                         ('endless', 'linear', true, true, 'inf'::DOUBLE, TIMESTAMP '2024-01-01')""",
    "model_terms": """
        SELECT * FROM model_terms WHERE feature != 'banos' OR weight != 0
        UNION ALL SELECT model, 'piso', 3, 0.01 FROM saved_models
        UNION ALL VALUES ('retired', 'area', 1, 1)""",
    "model_nodes": """
        SELECT * REPLACE (
            CASE lot % 40 WHEN 0 THEN 'piso' WHEN 1 THEN 'AREA' WHEN 2 THEN NULL ELSE feature END AS feature,
            CASE lot % 43 WHEN 0 THEN 'nan' WHEN 1 THEN NULL ELSE threshold END AS threshold)
        FROM (SELECT *, hash(model, tree, node) AS lot FROM model_nodes)
        WHERE lot % 47 != 0""",
    "landmarks": """
        SELECT * REPLACE (if(landmark_id = (SELECT min(landmark_id) FROM landmarks), 'faro', kind) AS kind,
                          if(landmark_id % 3 = 0, 4.66, latitud) AS latitud,
                          if(landmark_id % 3 = 0, -74.1, longitud) AS longitud)
        FROM landmarks""",
}


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    connection = open_tables(source_dir)
    connection.execute(
        "CREATE TABLE corrupted_lines (file_id BIGINT, line_no BIGINT, line_text VARCHAR)"
    )
    connection.executemany(
        "INSERT INTO corrupted_lines VALUES (?, ?, ?)", _EDGE_CASE_LINES
    )
    for table_name, query in _EDGE_CASE_SQL.items():
        source_table = connection.table(table_name)
        select_list = ", ".join(
            f'"{column}"::{dtype} AS "{column}"'
            for column, dtype in zip(source_table.columns, source_table.types)
        )
        connection.sql(f"SELECT {select_list} FROM ({query})").write_parquet(
            str(target_dir / f"{table_name}.parquet")
        )
