"""The feature specification: every label, bin, rule and message as data.

Training and scoring both build their expressions from this module, so a
listing and a request with the same values always get the same features.
The strings are observable output of the service and are kept exactly,
accents included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Room-count labels: code -> label; codes above ROOMS_MANY_FROM take the "many" label.
ROOM_LABELS = {
    -1: "apartamento",
    1: "una habitación",
    2: "dos habitaciones",
    3: "tres habitaciones",
    4: "cuatro habitaciones",
    5: "cinco habitaciones",
    6: "seis habitaciones",
}
ROOMS_MANY_FROM = 6
ROOMS_MANY_LABEL = "más de 6 habitaciones"
UNKNOWN_LABEL = "desconocido"

# Floor bins, shared by the flat's floor and the building's height:
# (low, high, label) with both ends included; anything else is "planta <value>".
GROUND_FLOOR_LABEL = "planta baja"
FLOOR_BINS = [
    (6, 7, "de 6 a 8 plantas"),
    (8, 9, "de 8 a 10 plantas"),
    (10, 14, "de 10 a 15 plantas"),
    (15, 19, "de 15 a 20 plantas"),
    (20, 30, "de 20 a 30 plantas"),
]
SKYSCRAPER_FROM = 30
SKYSCRAPER_LABEL = "rascacielos"
FLOOR_FALLBACK_PREFIX = "planta "

# Market recode: 0 is resale, anything else (null included) new build.
MARKET_LABELS = {0: "mercado_secundario"}
MARKET_DEFAULT = "nueva_construccion"

# Material recode of the building code, with the default for unknown codes.
MATERIAL_LABELS = {
    0: "desconocido",
    1: "otro",
    2: "panel",
    3: "monolítico",
    4: "ladrillo",
    5: "bloques",
    6: "madera",
}
MATERIAL_DEFAULT = "desconocido"
# The as_trained profile capitalises the unknown-material label, a label apart from code 0.
MATERIAL_DEFAULT_AS_TRAINED = "Desconocido"

OPEN_KITCHEN_YES = "yes"
OPEN_KITCHEN_NO = "no"

# Consistency rules and the accepted price band (price per square metre, both ends in).
MIN_AREA = 10
PRICE_M2_BAND = (80000, 450000)

# The six categorical model inputs in model order, then the one numeric input.
CATEGORICAL_FEATURES = [
    "building_type",
    "object_type",
    "rooms_label",
    "level_group",
    "levels_group",
    "open_kitchen",
]
NUMERIC_FEATURE = "kitchen_area"
INTERCEPT_FEATURE = "(intercept)"

# Keys every valuation request must carry, in the order the error message lists them.
REQUIRED_KEYS = ["area", "kitchen_area", "building_type", "object_type", "rooms", "level", "levels"]
# Request fields that must be JSON numbers; the two codes may be anything.
NUMERIC_KEYS = ["area", "kitchen_area", "rooms", "level", "levels"]

# Service messages, exactly as the service returns them.
MISSING_KEYS_PREFIX = "Faltan las siguientes keys en el input: "
MSG_AREA = "El área total de la casa debe ser mayor a 10"
MSG_KITCHEN = "El área de la cocina debe ser positiva y menor al área total"
MSG_FLOOR = "El piso no puede ser mayor que el número de plantas del inmueble"
# Our own messages for inputs the service never handled.
MSG_MALFORMED = "La petición no es un objeto JSON válido"
MSG_BAD_TYPE = "Los campos area, kitchen_area, rooms, level y levels deben ser números"

# Error kinds in the order the checks run.
ERROR_KINDS = ["malformed", "missing_keys", "bad_type", "area", "kitchen", "floor"]

# Cleaning rules in report order.
LISTING_RULES = [
    "missing_value",
    "min_area",
    "kitchen_fits",
    "floor_in_building",
    "kitchen_non_negative",
    "positive_price",
    "unit_price_band",
]

# Fields of an incoming listing file, in the standard header order.
FEED_FIELDS = [
    "listing_id",
    "date",
    "time",
    "geo_lat",
    "geo_lon",
    "region",
    "building_type",
    "level",
    "levels",
    "rooms",
    "area",
    "kitchen_area",
    "object_type",
    "price",
]
# Cell values that mean "no value" in incoming files.
FEED_NULL_TOKENS = ["", "n/a", "NULL", "-", "?"]


@dataclass(frozen=True)
class Profile:
    """How the two code columns are recoded.

    ``consistent`` gives ``building_type`` its material label and
    ``object_type`` its market label, as the scoring service does.
    ``as_trained`` swaps them (market label on ``building_type``, material
    label on ``object_type``), as models trained on such tables expect.
    """

    name: str
    building_type: str  # "material" or "market"
    object_type: str
    material_default: str = MATERIAL_DEFAULT


CONSISTENT = Profile("consistent", building_type="material", object_type="market")
AS_TRAINED = Profile(
    "as_trained",
    building_type="market",
    object_type="material",
    material_default=MATERIAL_DEFAULT_AS_TRAINED,
)
PROFILES = {p.name: p for p in (CONSISTENT, AS_TRAINED)}


@dataclass(frozen=True)
class ModelParams:
    """Elastic-net settings of the valuation model."""

    reg_param: float = 0.07
    elastic_net_param: float = 0.25
    max_iter: int = 100
    tol: float = 1e-6
    solver: str = "normal"
    train_fraction: float = 0.7
    split_seed: int = 42
    features: list = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
