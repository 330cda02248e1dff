"""Preparation jobs against their SQL statements, plus boundary rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from tests.conftest import compare_with_sql, table_dir
from valora import spec
from valora.operators import prepare
from valora.plans import preparation as P
from valora.sources.tables import LISTINGS_DDL

CASES = [
    ("prepare_training_table", P.prepare_training_table, P.PREPARE_TRAINING_TABLE_SQL),
    ("prepare_training_table_as_trained", P.prepare_training_table_as_trained, P.PREPARE_TRAINING_TABLE_AS_TRAINED_SQL),
    ("prepare_unlabelled_listings", P.prepare_unlabelled_listings, P.PREPARE_UNLABELLED_LISTINGS_SQL),
    ("listing_rule_failures", P.listing_rule_failures, P.LISTING_RULE_FAILURES_SQL),
    ("quarantine_invalid_listings", P.quarantine_invalid_listings, P.QUARANTINE_INVALID_LISTINGS_SQL),
    ("unit_price_by_rooms", P.unit_price_by_rooms, P.UNIT_PRICE_BY_ROOMS_SQL),
    ("rule_failures_by_region", P.rule_failures_by_region, P.RULE_FAILURES_BY_REGION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


# a made-up listing: the worked example flat, priced at 100,000 per m²
BASE = dict(
    listing_id=1, posted_at=None, ingested_at=None, region_code=1, house_id=None, address=None,
    geo_lat=None, geo_lon=None, building_type=4, object_type=0, level=5, levels=10, rooms=3,
    area=42.5, kitchen_area=6.5, price=4250000,
)


def _rows(spark, changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, listing_id=i, **ch)
        rows.append(Row(**r))
    return spark.createDataFrame(rows, LISTINGS_DDL)


def test_boundary_rows(spark):
    changes = [
        {},  # kept, target ln(100000)
        {"area": 10.0, "price": 1000000},  # dropped: area
        {"area": 10.5, "price": 1050000},  # kept
        {"kitchen_area": 42.5},  # dropped: kitchen too large
        {"level": 10}, {"level": -1}, {"level": 0, "levels": 0},  # kept
        {"level": 11},  # dropped: floor
        {"kitchen_area": -0.5},  # dropped: negative kitchen
        {"kitchen_area": 0.0},  # kept, open kitchen
        {"price": 0}, {"price": None},  # dropped by price
        {"price": 3400000}, {"price": 19125000},  # kept: band edges
        {"price": 3399999}, {"price": 19125001},  # dropped: outside band
        {"area": None}, {"kitchen_area": None}, {"level": None}, {"levels": None},  # dropped
        {"rooms": None, "building_type": None, "object_type": None},  # kept with defaults
        {"area": float("nan")}, {"area": float("inf")},  # dropped
    ]
    df = _rows(spark, changes)
    out = {r["listing_id"]: r for r in prepare.prepare_labelled(df).collect()}
    assert sorted(out) == [0, 2, 4, 5, 6, 9, 12, 13, 20]
    assert math.isclose(out[0]["target"], 11.512925, abs_tol=1e-6)
    assert out[9]["open_kitchen"] == "yes"
    assert out[20]["rooms_label"] == "desconocido"
    assert out[20]["building_type"] == "desconocido" and out[20]["object_type"] == "nueva_construccion"
    unl = {r["listing_id"] for r in prepare.prepare_unlabelled(df).collect()}
    assert unl == {0, 2, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 20}
    # the quarantine is exactly the complement of the training table
    q = {r["listing_id"] for r in prepare.quarantine(df).collect()}
    assert q == set(range(len(changes))) - set(out)


def test_profiles(spark):
    df = _rows(spark, [
        {"building_type": 4, "object_type": 0},
        {"building_type": 0, "object_type": 2},
        {"building_type": 7, "object_type": 7},
        {"building_type": None, "object_type": None},
    ])
    got = {
        p: [(r["building_type"], r["object_type"]) for r in prepare.prepare_labelled(df, spec.PROFILES[p]).orderBy("listing_id").collect()]
        for p in ("consistent", "as_trained")
    }
    assert got["consistent"] == [
        ("ladrillo", "mercado_secundario"), ("desconocido", "nueva_construccion"),
        ("desconocido", "nueva_construccion"), ("desconocido", "nueva_construccion"),
    ]
    assert got["as_trained"] == [
        ("nueva_construccion", "desconocido"), ("mercado_secundario", "panel"),
        ("nueva_construccion", "Desconocido"), ("nueva_construccion", "Desconocido"),
    ]


def test_labels(spark):
    from pyspark.sql import functions as F
    from valora.functions import labels
    rooms = [-2, -1, 0, 1, 2, 3, 4, 5, 6, 7, None]
    df = spark.createDataFrame([(r,) for r in rooms], "r INT")
    got = [x[0] for x in df.select(labels.rooms_label(F.col("r"))).collect()]
    assert got == ["desconocido", "apartamento", "desconocido", "una habitación", "dos habitaciones",
                   "tres habitaciones", "cuatro habitaciones", "cinco habitaciones", "seis habitaciones",
                   "más de 6 habitaciones", "desconocido"]
    floors = [-1.0, 0.0, 1.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 14.0, 15.0, 19.0, 20.0, 30.0, 31.0, 7.5]
    df = spark.createDataFrame([(f,) for f in floors], "f DOUBLE")
    got = [x[0] for x in df.select(labels.floor_group(F.col("f"))).collect()]
    assert got == ["planta -1", "planta baja", "planta 1", "planta 5", "de 6 a 8 plantas",
                   "de 6 a 8 plantas", "de 8 a 10 plantas", "de 8 a 10 plantas", "de 10 a 15 plantas",
                   "de 10 a 15 plantas", "de 15 a 20 plantas", "de 15 a 20 plantas",
                   "de 20 a 30 plantas", "de 20 a 30 plantas", "rascacielos", "planta 7.5"]
