"""Schema definitions for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from tasador.market import AREA, LISTING_KEY, PRICE

MINIMUM_COLUMNS = (LISTING_KEY, PRICE, AREA)

LISTING_TYPES = {
    "codigo": "bigint",
    "tipo_propiedad": "string",
    "precio_venta": "double",
    "precio_arriendo": "double",
    "administracion": "double",
    "area": "double",
    "habitaciones": "double",
    "banos": "double",
    "parqueaderos": "double",
    "estrato": "int",
    "latitud": "double",
    "longitud": "double",
    "distancia_estacion_tm_m": "string",
    "distancia_parque_m": "string",
    "localidad": "string",
    "barrio": "string",
    "sector": "string",
    "antiguedad": "string",
    "direccion": "string",
    "jacuzzi": "string",
    "gimnasio": "int",
    "ascensor": "int",
    "conjunto_cerrado": "int",
    "piscina": "int",
    "salon_comunal": "int",
    "terraza": "int",
    "vigilancia": "int",
    "chimenea": "int",
    "permite_mascotas": "string",
    "fecha": "timestamp_ntz",
}

# Ingested exports have their distance columns parsed to doubles. The feed sends distances and coordinates as strings.
EXPORT_TYPES = LISTING_TYPES | {
    "distancia_estacion_tm_m": "double",
    "distancia_parque_m": "double",
}
FEED_TYPES = (
    {"capture_id": "bigint"}
    | LISTING_TYPES
    | {"latitud": "string", "longitud": "string", "received_at": "timestamp_ntz"}
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


FEED = to_ddl(FEED_TYPES)
PREDICTIONS = "score_id bigint, codigo bigint, model string, dataset string, label double, prediction double, fecha timestamp_ntz"
FOLD_PREDICTIONS = (
    "codigo bigint, model string, fold int, label double, prediction double"
)
SAVED_MODELS = "model string, family string, deployed boolean, log_target boolean, intercept double, saved_at timestamp_ntz"
MODEL_TERMS = "model string, feature string, fill_value double, weight double"
MODEL_NODES = "model string, tree bigint, node bigint, feature string, threshold double, node_value double, gain double"
