"""Request jobs: key checks, value checks, model inputs, responses and request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import requests as rq
from valora.operators import score, versions
from valora.plans.listing_sql import coefficient_ctes, scored_sql
from valora.session import salted_join
from valora.sources import tables

DEFAULT_MODEL = "flat_value_a"


def check_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """For every request: well formed or not, the absent required keys and the service message."""
    return rq.check_keys(tables.requests(spark, folder))


def validate_request_values(spark: SparkSession, folder: str) -> DataFrame:
    """For complete numeric requests: valid, or the message of the first value rule broken."""
    return rq.validate_values(tables.requests(spark, folder))


def request_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model inputs of every valid request, with the training label definitions."""
    return rq.model_inputs(tables.requests(spark, folder))


def score_request_table(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """One response per request row: prices or the first failing check."""
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    return rq.score_requests(tables.requests(spark, folder), model)


def score_request_files(
    spark: SparkSession, requests_path: str, model_path: str, out_path: str, model_name: str = DEFAULT_MODEL
) -> None:
    """Batch scoring job: read requests and a coefficient table, write the responses as a table."""
    model = score.load_model(spark.read.schema(tables.COEFFICIENTS_DDL).parquet(model_path), model_name)
    reqs = spark.read.schema(tables.REQUESTS_DDL).parquet(requests_path)
    rq.score_requests(reqs, model).write.mode("overwrite").parquet(out_path)


def response_envelope_json(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Each response as the service's four-field JSON document, nulls kept."""
    return rq.envelope(score_request_table(spark, folder, model_name))


def _responses_with(spark, folder, cols, model_name=DEFAULT_MODEL):
    model = score.load_model(tables.coefficients(spark, folder), model_name)
    return rq.score_requests(tables.requests(spark, folder), model, keep=cols)


def request_error_summary(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Responses per day and outcome, with distinct request ids."""
    r = _responses_with(spark, folder, ("request_id", "received_at"), model_name)
    return (
        r.select(
            F.to_date("received_at").alias("day"),
            F.coalesce("error_kind", F.lit("ok")).alias("outcome"),
            "request_id",
        )
        .groupBy("day", "outcome")
        .agg(F.count("*").alias("responses"), F.count_distinct("request_id").alias("distinct_requests"))
    )


def requests_by_channel_month(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Request volume, success share and mean estimated price per m² by channel and month."""
    r = _responses_with(spark, folder, ("channel", "received_at"), model_name)
    priced = ~F.col("error")
    return (
        r.withColumn("month", F.date_format("received_at", "yyyy-MM"))
        .groupBy("channel", "month")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(priced).alias("priced"),
            F.avg(F.when(priced, F.col("model_prediccion"))).alias("mean_unit_price"),
        )
        .select(
            "channel",
            "month",
            "requests",
            "priced",
            (F.col("priced") / F.col("requests")).alias("success_share"),
            "mean_unit_price",
        )
    )


def request_retry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id: its first arrival, last arrival, copies and distinct payloads."""
    df = tables.requests(spark, folder)
    # distinct payloads are counted after a first grouping on (id, payload), so a
    # much-retried id is combined on the map side instead of gathered in one task
    per_payload = df.groupBy("request_id", "payload").agg(
        F.count("*").alias("n"),
        F.min_by(F.struct("received_at", "channel", "listing_id", "payload"), "received_at").alias("first"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return (
        per_payload.groupBy("request_id")
        .agg(
            F.min_by("first", "first_at").alias("first"),
            F.max("last_at").alias("last_received_at"),
            F.sum("n").alias("copies"),
            F.count("*").alias("distinct_payloads"),
        )
        .select(
            "request_id",
            F.col("first.received_at").alias("first_received_at"),
            "last_received_at",
            F.col("first.channel").alias("channel"),
            F.col("first.listing_id").alias("listing_id"),
            F.col("first.payload").alias("payload"),
            "copies",
            "distinct_payloads",
        )
    )


def _current_listings(spark, folder, cols):
    return versions.latest_versions(tables.listings(spark, folder).select(*cols))


def asking_vs_estimate(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Priced requests naming a known listing: the listing's current asking price against the estimate."""
    r = _responses_with(spark, folder, ("request_id", "received_at", "listing_id"), model_name).filter(
        ~F.col("error") & F.col("listing_id").isNotNull()
    )
    current = _current_listings(spark, folder, ["listing_id", "ingested_at", "price"]).select(
        "listing_id", F.col("price").alias("asking_price")
    )
    named = tables.requests(spark, folder).select("listing_id").filter(F.col("listing_id").isNotNull())
    return salted_join(r, current, ["listing_id"], key_source=named).select(
        "request_id",
        "received_at",
        "listing_id",
        "asking_price",
        F.col("price").alias("estimated_price"),
        (F.col("asking_price") / F.col("price")).alias("ratio"),
    )


def request_listing_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Requests naming a known listing, with the fields that differ from its current values."""
    parsed = rq.parse_requests(tables.requests(spark, folder).filter(F.col("listing_id").isNotNull()))
    kind = rq.error_kind()
    passed = parsed.filter(kind.isNull() | kind.isin("area", "kitchen", "floor"))
    current = _current_listings(
        spark, folder, ["listing_id", "ingested_at", "area", "kitchen_area", "rooms", "level", "levels"]
    ).select("listing_id", *[F.col(c).alias(f"_cur_{c}") for c in ["area", "kitchen_area", "rooms", "level", "levels"]])
    named = tables.requests(spark, folder).select("listing_id").filter(F.col("listing_id").isNotNull())
    joined = salted_join(passed, current, ["listing_id"], key_source=named)

    def differs(name, tol):
        cur, req = F.col(f"_cur_{name}"), F.col(f"_rq_{name}")
        return F.when(cur.isNull() | (F.abs(cur - req) > tol), F.lit(name))

    fields = [differs("area", 0.5), differs("kitchen_area", 0.5), differs("rooms", 0), differs("level", 0), differs("levels", 0)]
    return joined.select(
        "request_id", "received_at", "listing_id", F.filter(F.array(*fields), lambda x: x.isNotNull()).alias("differing")
    )


# --- SQL statements of the results -------------------------------------------------

_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _num(key: str) -> str:
    return (
        f"CASE WHEN well_formed AND json_type(payload, '$.{key}') IN {_NUMBER} "
        f"THEN CAST(json_extract(payload, '$.{key}') AS DOUBLE) END AS {key},\n"
        f"    CASE WHEN well_formed THEN coalesce(json_type(payload, '$.{key}') IN {_NUMBER}, false) END AS isnum_{key}"
    )


PARSED_REQUESTS_CTE = f"""
wf AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN
      CASE WHEN json_type(payload) = 'OBJECT'
           THEN len(json_keys(payload)) = len(list_distinct(json_keys(payload))) ELSE false END
    ELSE false END AS well_formed
  FROM price_requests
),
parsed AS (
  SELECT *,
    CASE WHEN well_formed THEN json_keys(payload) END AS keys,
    {_num('area')},
    {_num('kitchen_area')},
    {_num('building_type')},
    {_num('object_type')},
    {_num('rooms')},
    {_num('level')},
    {_num('levels')}
  FROM wf
),
checked AS (
  SELECT *,
    CASE WHEN well_formed THEN list_filter(
      ['area', 'kitchen_area', 'building_type', 'object_type', 'rooms', 'level', 'levels'],
      lambda k: NOT list_contains(keys, k)) END AS missing_keys
  FROM parsed
),
kinds AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN len(missing_keys) > 0 THEN 'missing_keys'
         WHEN NOT (isnum_area AND isnum_kitchen_area AND isnum_rooms AND isnum_level AND isnum_levels)
           THEN 'bad_type'
         WHEN NOT (area > 10) THEN 'area'
         WHEN NOT (kitchen_area >= 0 AND kitchen_area < area) THEN 'kitchen'
         WHEN NOT (level <= levels) THEN 'floor'
    END AS error_kind
  FROM checked
)"""


def _floor_sql(x: str) -> str:
    return f"""CASE WHEN {x} = 0 THEN 'planta baja' WHEN {x} > 30 THEN 'rascacielos'
      WHEN {x} BETWEEN 20 AND 30 THEN 'de 20 a 30 plantas'
      WHEN {x} BETWEEN 15 AND 19 THEN 'de 15 a 20 plantas'
      WHEN {x} BETWEEN 10 AND 14 THEN 'de 10 a 15 plantas'
      WHEN {x} BETWEEN 8 AND 9 THEN 'de 8 a 10 plantas'
      WHEN {x} BETWEEN 6 AND 7 THEN 'de 6 a 8 plantas'
      WHEN {x} = floor({x}) THEN 'planta ' || CAST(CAST({x} AS BIGINT) AS VARCHAR)
      ELSE 'planta ' || CAST({x} AS VARCHAR) END"""


REQUEST_INPUTS_CTE = (
    PARSED_REQUESTS_CTE
    + f""",
inputs AS (
  SELECT request_id, received_at, channel, listing_id, payload, area, error_kind, missing_keys,
    CASE building_type WHEN 0 THEN 'desconocido' WHEN 1 THEN 'otro' WHEN 2 THEN 'panel'
      WHEN 3 THEN 'monolítico' WHEN 4 THEN 'ladrillo' WHEN 5 THEN 'bloques'
      WHEN 6 THEN 'madera' ELSE 'desconocido' END AS building_type,
    CASE WHEN object_type = 0 THEN 'mercado_secundario' ELSE 'nueva_construccion' END AS object_type,
    CASE WHEN rooms <> floor(rooms) THEN 'desconocido'
      WHEN rooms = -1 THEN 'apartamento' WHEN rooms > 6 THEN 'más de 6 habitaciones'
      WHEN rooms = 1 THEN 'una habitación' WHEN rooms = 2 THEN 'dos habitaciones'
      WHEN rooms = 3 THEN 'tres habitaciones' WHEN rooms = 4 THEN 'cuatro habitaciones'
      WHEN rooms = 5 THEN 'cinco habitaciones' WHEN rooms = 6 THEN 'seis habitaciones'
      ELSE 'desconocido' END AS rooms_label,
    {_floor_sql('level')} AS level_group,
    {_floor_sql('levels')} AS levels_group,
    CASE WHEN kitchen_area = 0 THEN 'yes' ELSE 'no' END AS open_kitchen,
    kitchen_area
  FROM kinds
)"""
)

RESPONSES_CTE = (
    REQUEST_INPUTS_CTE
    + f""",
{coefficient_ctes(DEFAULT_MODEL)},
scored AS ({scored_sql("inputs", "s.*")}),
responses AS (
  SELECT request_id, received_at, channel, listing_id,
    CASE WHEN error_kind IS NULL THEN exp(log_prediction) END AS model_prediccion,
    CASE WHEN error_kind IS NULL THEN exp(log_prediction) * area END AS price,
    error_kind IS NOT NULL AS error, error_kind,
    CASE error_kind
      WHEN 'malformed' THEN 'La petición no es un objeto JSON válido'
      WHEN 'missing_keys' THEN 'Faltan las siguientes keys en el input: '
           || array_to_string(missing_keys, ', ')
      WHEN 'bad_type' THEN 'Los campos area, kitchen_area, rooms, level y levels deben ser números'
      WHEN 'area' THEN 'El área total de la casa debe ser mayor a 10'
      WHEN 'kitchen' THEN 'El área de la cocina debe ser positiva y menor al área total'
      WHEN 'floor' THEN 'El piso no puede ser mayor que el número de plantas del inmueble'
    END AS error_msg
  FROM scored
)"""
)

CHECK_REQUIRED_KEYS_SQL = f"""
WITH {PARSED_REQUESTS_CTE.split(",\nchecked AS")[0]},
checked AS (
  SELECT *,
    CASE WHEN well_formed THEN list_filter(
      ['area', 'kitchen_area', 'building_type', 'object_type', 'rooms', 'level', 'levels'],
      lambda k: NOT list_contains(keys, k)) END AS missing_keys
  FROM parsed
)
SELECT request_id, received_at, well_formed, missing_keys,
       CASE WHEN len(missing_keys) > 0
            THEN 'Faltan las siguientes keys en el input: ' || array_to_string(missing_keys, ', ') END AS message
FROM checked
"""

VALIDATE_REQUEST_VALUES_SQL = f"""
WITH {PARSED_REQUESTS_CTE}
SELECT request_id, received_at, error_kind IS NULL AS valid,
  CASE error_kind
    WHEN 'area' THEN 'El área total de la casa debe ser mayor a 10'
    WHEN 'kitchen' THEN 'El área de la cocina debe ser positiva y menor al área total'
    WHEN 'floor' THEN 'El piso no puede ser mayor que el número de plantas del inmueble'
  END AS error_msg
FROM kinds
WHERE error_kind IS NULL OR error_kind IN ('area', 'kitchen', 'floor')
"""

REQUEST_MODEL_INPUTS_SQL = f"""
WITH {REQUEST_INPUTS_CTE}
SELECT request_id, received_at, building_type, object_type, rooms_label, level_group, levels_group,
       open_kitchen, kitchen_area
FROM inputs WHERE error_kind IS NULL
"""

SCORE_REQUEST_TABLE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT request_id, received_at, model_prediccion, price, error, error_kind, error_msg FROM responses
"""

REQUEST_ERROR_SUMMARY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT CAST(received_at AS DATE) AS day, coalesce(error_kind, 'ok') AS outcome,
       count(*) AS responses, count(DISTINCT request_id) AS distinct_requests
FROM responses GROUP BY 1, 2
"""

REQUESTS_BY_CHANNEL_MONTH_SQL = f"""
WITH {RESPONSES_CTE}
SELECT channel, strftime(received_at, '%Y-%m') AS month, count(*) AS requests,
       count(*) FILTER (WHERE NOT error) AS priced,
       (count(*) FILTER (WHERE NOT error)) / count(*) AS success_share,
       avg(model_prediccion) FILTER (WHERE NOT error) AS mean_unit_price
FROM responses GROUP BY 1, 2
"""

REQUEST_RETRY_DEDUPE_SQL = """
WITH firsts AS (
  SELECT request_id, received_at AS first_received_at, channel, listing_id, payload
  FROM price_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
stats AS (
  SELECT request_id, max(received_at) AS last_received_at, count(*) AS copies,
         count(DISTINCT coalesce(payload, chr(0) || 'null')) AS distinct_payloads
  FROM price_requests GROUP BY request_id
)
SELECT f.request_id, f.first_received_at, s.last_received_at, f.channel, f.listing_id, f.payload,
       s.copies, s.distinct_payloads
FROM firsts f JOIN stats s USING (request_id)
"""

_CURRENT = """
current_listings AS (
  SELECT * FROM flat_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC) = 1
)"""

ASKING_VS_ESTIMATE_SQL = f"""
WITH {RESPONSES_CTE}, {_CURRENT}
SELECT r.request_id, r.received_at, r.listing_id, c.price AS asking_price, r.price AS estimated_price,
       c.price / r.price AS ratio
FROM responses r JOIN current_listings c ON c.listing_id = r.listing_id
WHERE NOT r.error
"""

REQUEST_LISTING_CONSISTENCY_SQL = f"""
WITH {PARSED_REQUESTS_CTE}, {_CURRENT}
SELECT k.request_id, k.received_at, k.listing_id, list_filter([
    CASE WHEN c.area IS NULL OR abs(c.area - k.area) > 0.5 THEN 'area' END,
    CASE WHEN c.kitchen_area IS NULL OR abs(c.kitchen_area - k.kitchen_area) > 0.5 THEN 'kitchen_area' END,
    CASE WHEN c.rooms IS NULL OR c.rooms <> k.rooms THEN 'rooms' END,
    CASE WHEN c.level IS NULL OR c.level <> k.level THEN 'level' END,
    CASE WHEN c.levels IS NULL OR c.levels <> k.levels THEN 'levels' END
  ], lambda x: x IS NOT NULL) AS differing
FROM kinds k JOIN current_listings c ON c.listing_id = k.listing_id
WHERE k.error_kind IS NULL OR k.error_kind IN ('area', 'kitchen', 'floor')
"""
