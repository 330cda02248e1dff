"""SQL fragments for listing preparation, shared by the SQL statements of the jobs.

The CTEs read a view ``flat_listings`` and build, step by step: rows passing
the consistency rules, their labels under both profiles, and the priced rows
of the training table.  They are written for DuckDB and standard SQL.
"""

# Consistent rows and their labels.  material/market follow the service;
# bt_market/ot_material are the swapped recodes of the as_trained profile.
LABELLED_LISTINGS_CTE = """
consistent_listings AS (
  SELECT * FROM flat_listings
  WHERE area IS NOT NULL AND isfinite(area)
    AND kitchen_area IS NOT NULL AND isfinite(kitchen_area)
    AND level IS NOT NULL AND levels IS NOT NULL
    AND area > 10 AND kitchen_area >= 0 AND kitchen_area < area AND level <= levels
),
labelled_listings AS (
  SELECT *,
    CASE building_type WHEN 0 THEN 'desconocido' WHEN 1 THEN 'otro' WHEN 2 THEN 'panel'
      WHEN 3 THEN 'monolítico' WHEN 4 THEN 'ladrillo' WHEN 5 THEN 'bloques'
      WHEN 6 THEN 'madera' ELSE 'desconocido' END AS material,
    CASE WHEN object_type = 0 THEN 'mercado_secundario' ELSE 'nueva_construccion' END AS market,
    CASE WHEN building_type = 0 THEN 'mercado_secundario' ELSE 'nueva_construccion' END AS bt_market,
    CASE object_type WHEN 0 THEN 'desconocido' WHEN 1 THEN 'otro' WHEN 2 THEN 'panel'
      WHEN 3 THEN 'monolítico' WHEN 4 THEN 'ladrillo' WHEN 5 THEN 'bloques'
      WHEN 6 THEN 'madera' ELSE 'Desconocido' END AS ot_material,
    CASE WHEN rooms = -1 THEN 'apartamento' WHEN rooms > 6 THEN 'más de 6 habitaciones'
      WHEN rooms = 1 THEN 'una habitación' WHEN rooms = 2 THEN 'dos habitaciones'
      WHEN rooms = 3 THEN 'tres habitaciones' WHEN rooms = 4 THEN 'cuatro habitaciones'
      WHEN rooms = 5 THEN 'cinco habitaciones' WHEN rooms = 6 THEN 'seis habitaciones'
      ELSE 'desconocido' END AS rooms_label,
    CASE WHEN level = 0 THEN 'planta baja' WHEN level > 30 THEN 'rascacielos'
      WHEN level BETWEEN 20 AND 30 THEN 'de 20 a 30 plantas'
      WHEN level BETWEEN 15 AND 19 THEN 'de 15 a 20 plantas'
      WHEN level BETWEEN 10 AND 14 THEN 'de 10 a 15 plantas'
      WHEN level BETWEEN 8 AND 9 THEN 'de 8 a 10 plantas'
      WHEN level BETWEEN 6 AND 7 THEN 'de 6 a 8 plantas'
      ELSE 'planta ' || CAST(level AS VARCHAR) END AS level_group,
    CASE WHEN levels = 0 THEN 'planta baja' WHEN levels > 30 THEN 'rascacielos'
      WHEN levels BETWEEN 20 AND 30 THEN 'de 20 a 30 plantas'
      WHEN levels BETWEEN 15 AND 19 THEN 'de 15 a 20 plantas'
      WHEN levels BETWEEN 10 AND 14 THEN 'de 10 a 15 plantas'
      WHEN levels BETWEEN 8 AND 9 THEN 'de 8 a 10 plantas'
      WHEN levels BETWEEN 6 AND 7 THEN 'de 6 a 8 plantas'
      ELSE 'planta ' || CAST(levels AS VARCHAR) END AS levels_group,
    CASE WHEN kitchen_area = 0 THEN 'yes' ELSE 'no' END AS open_kitchen
  FROM consistent_listings
)"""

# Rows of the training table: labelled rows with a positive price inside the band.
PRICED_LISTINGS_CTE = (
    LABELLED_LISTINGS_CTE
    + """,
priced_listings AS (
  SELECT *, price / area AS price_m2, ln(price / area) AS target
  FROM labelled_listings
  WHERE price > 0 AND price / area BETWEEN 80000 AND 450000
)"""
)

# The training table (consistent profile) with every listing column kept.
TRAINING_ROWS_CTE = (
    PRICED_LISTINGS_CTE
    + """,
training_rows AS (
  SELECT listing_id, ingested_at, posted_at, region_code, kitchen_area,
         material AS building_type, market AS object_type, area, price, rooms_label,
         level_group, levels_group, open_kitchen, price_m2, target
  FROM priced_listings
)"""
)

# Train/test assignment by listing: md5 of '42:<listing_id>', first 8 hex digits, mod 10000.
SAMPLED_TRAINING_ROWS_CTE = (
    TRAINING_ROWS_CTE
    + """,
sampled_rows AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT
                      % 10000 < 7000 THEN 'train' ELSE 'test' END AS sample
  FROM training_rows
)"""
)



def coefficient_ctes(model_name: str, alias: str = "coef") -> str:
    """CTEs ``<alias>`` (labels), ``<alias>_intercept`` and ``<alias>_kitchen`` of one model."""
    return f"""
{alias} AS (
  SELECT DISTINCT feature, category, coefficient FROM model_coefficients
  WHERE model_name = '{model_name}' AND category IS NOT NULL
    AND feature NOT IN ('(intercept)', 'kitchen_area')
),
{alias}_intercept AS (
  SELECT coalesce(max(coefficient), 0) AS b FROM model_coefficients
  WHERE model_name = '{model_name}' AND feature = '(intercept)'
),
{alias}_kitchen AS (
  SELECT coalesce(max(coefficient), 0) AS w FROM model_coefficients
  WHERE model_name = '{model_name}' AND feature = 'kitchen_area'
)"""


def scored_sql(source: str, cols: str = "*", alias: str = "coef") -> str:
    """SELECT scoring ``source`` (with the six label columns and kitchen_area) using the coef CTEs."""
    feats = ["building_type", "object_type", "rooms_label", "level_group", "levels_group", "open_kitchen"]
    joins = "\n".join(
        f"  LEFT JOIN {alias} c{i} ON c{i}.feature = '{f}' AND c{i}.category = s.{f}"
        for i, f in enumerate(feats)
    )
    terms = " + ".join(f"coalesce(c{i}.coefficient, 0)" for i in range(len(feats)))
    return f"""
  SELECT {cols}, (SELECT b FROM {alias}_intercept) + {terms}
         + (SELECT w FROM {alias}_kitchen) * s.kitchen_area AS log_prediction
  FROM {source} s
{joins}"""
