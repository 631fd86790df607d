"""Constants for the listings data: column names, column groups and label values.

Input columns and label values keep their Spanish spelling; report columns are in English.
"""

LISTING_KEY = "codigo"
CAPTURE_ID = "capture_id"
PRICE = "precio_venta"
RENT = "precio_arriendo"
ADMIN_FEE = "administracion"
AREA = "area"
UNIT_PRICE = "precio_m2"
STRATUM = "estrato"
DISTRICT = "localidad"
BARRIO = "barrio"
AGE_BAND = "antiguedad"
PROPERTY_TYPE = "tipo_propiedad"
ADDRESS = "direccion"
SEEN_AT = "fecha"
LABEL = "log_precio_venta"

DATASET = "dataset"
TRAIN = "train"
TEST = "test"
SEED = 42
TEST_FRACTION = 0.2

ROOM_COLUMNS = ("habitaciones", "banos", "parqueaderos")
COORDINATES = ("latitud", "longitud")
DISTANCE_COLUMNS = ("distancia_estacion_tm_m", "distancia_parque_m")
CATEGORICAL_COLUMNS = (DISTRICT, BARRIO, "sector", AGE_BAND, PROPERTY_TYPE)

# Feature matrix columns, in the order that models expect them.
FEATURES = (
    AREA,
    *ROOM_COLUMNS,
    STRATUM,
    ADMIN_FEE,
    *COORDINATES,
    "ascensor",
    "chimenea",
)

# Columns used for data profiling: the core subset and the full set.
CORE_NUMERIC_COLUMNS = (
    PRICE,
    AREA,
    "habitaciones",
    "banos",
    STRATUM,
    "parqueaderos",
    ADMIN_FEE,
)
CORE_CATEGORICAL_COLUMNS = (DISTRICT, BARRIO, AGE_BAND)
PROFILED_NUMERIC_COLUMNS = (*CORE_NUMERIC_COLUMNS, *COORDINATES, RENT)
PROFILED_CATEGORICAL_COLUMNS = (*CORE_CATEGORICAL_COLUMNS, PROPERTY_TYPE)

# Listing columns reported with each signal.
DETAIL_COLUMNS = (ADDRESS, BARRIO, DISTRICT, AREA, STRATUM, *ROOM_COLUMNS, ADMIN_FEE)

# A column is treated as an amenity if its name contains one of these keywords.
AMENITY_KEYWORDS = (
    "ascensor",
    "chimenea",
    "conjunto_cerrado",
    "gimnasio",
    "jacuzzi",
    "mascotas",
    "piscina",
    "salon_comunal",
    "terraza",
    "vigilancia",
)

# Age band labels mapped to years: the five basic labels, then all known labels.
BASIC_AGE_YEARS = {
    "MENOS DE 1 ANO": 0.5,
    "ENTRE 0 Y 5 ANOS": 2.5,
    "ENTRE 5 Y 10 ANOS": 7.5,
    "ENTRE 10 Y 20 ANOS": 15.0,
    "MAS DE 20 ANOS": 25.0,
}
AGE_YEARS = {
    **BASIC_AGE_YEARS,
    "EN CONSTRUCCION": 0.0,
    "ESTRENAR": 0.0,
    "ENTRE 1 Y 5 ANOS": 3.0,
}

# Placeholders for missing and rare categorical values.
UNKNOWN_PLACE = "Desconocido"
UNKNOWN_TEXT = "DESCONOCIDO"
OTHER_BARRIOS = "Otros"
OTHER_DISTRICTS = "OTROS"

# Signal labels, and confidence levels from lowest to highest.
BUY, SELL, HOLD = "COMPRA", "VENTA", "MANTENER"
LOW, MEDIUM, HIGH = CONFIDENCE_LEVELS = ("BAJA", "MEDIA", "ALTA")
