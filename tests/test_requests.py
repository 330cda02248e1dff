"""Request jobs against their SQL statements, and the service's cases built here."""

from __future__ import annotations

import json
import math

import pytest

from tests.conftest import compare_with_sql, table_dir
from valora.functions import requests as jr
from valora import spec
from valora.operators import requests as rq
from valora.operators import score
from valora.plans import requests as R

CASES = [
    ("check_required_keys", R.check_required_keys, R.CHECK_REQUIRED_KEYS_SQL),
    ("validate_request_values", R.validate_request_values, R.VALIDATE_REQUEST_VALUES_SQL),
    ("request_model_inputs", R.request_model_inputs, R.REQUEST_MODEL_INPUTS_SQL),
    ("score_request_table", R.score_request_table, R.SCORE_REQUEST_TABLE_SQL),
    ("request_error_summary", R.request_error_summary, R.REQUEST_ERROR_SUMMARY_SQL),
    ("requests_by_channel_month", R.requests_by_channel_month, R.REQUESTS_BY_CHANNEL_MONTH_SQL),
    ("request_retry_dedupe", R.request_retry_dedupe, R.REQUEST_RETRY_DEDUPE_SQL),
    ("asking_vs_estimate", R.asking_vs_estimate, R.ASKING_VS_ESTIMATE_SQL),
    ("request_listing_consistency", R.request_listing_consistency, R.REQUEST_LISTING_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


BASE = {"area": 42.5, "kitchen_area": 6.5, "building_type": 4, "object_type": 0, "rooms": 3, "level": 5, "levels": 10}


def _req(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

# Requests made up for the test, each with the answer the service gives.
SERVICE_CASES = [
    (_req(), None, None),
    (_req(comment="extra key"), None, None),
    (_req(kitchen_area=0), None, None),
    (_req(building_type=None), None, None),
    (_req(rooms=_DROP, area=_DROP), "missing_keys", spec.MISSING_KEYS_PREFIX + "area, rooms"),
    ("{}", "missing_keys", spec.MISSING_KEYS_PREFIX + ", ".join(spec.REQUIRED_KEYS)),
    (_req(rooms=_DROP, area=5), "missing_keys", spec.MISSING_KEYS_PREFIX + "rooms"),
    (_req(area=10, level=11), "area", spec.MSG_AREA),
    (_req(kitchen_area=42.5), "kitchen", spec.MSG_KITCHEN),
    (_req(kitchen_area=-1), "kitchen", spec.MSG_KITCHEN),
    (_req(level=11), "floor", spec.MSG_FLOOR),
    (_req(area=None), "bad_type", spec.MSG_BAD_TYPE),
    (_req(area="big"), "bad_type", spec.MSG_BAD_TYPE),
    ("{broken", "malformed", spec.MSG_MALFORMED),
    ("[1]", "malformed", spec.MSG_MALFORMED),
    ('{"area": 1, "area": 2}', "malformed", spec.MSG_MALFORMED),
    (None, "malformed", spec.MSG_MALFORMED),
]


def _fixed_model(spark):
    coefs = spark.createDataFrame(
        [
            ("m", "(intercept)", None, 11.5),
            ("m", "building_type", "ladrillo", 0.10),
            ("m", "object_type", "mercado_secundario", -0.05),
            ("m", "rooms_label", "tres habitaciones", -0.02),
            ("m", "level_group", "planta 5", 0.01),
            ("m", "levels_group", "de 10 a 15 plantas", 0.04),
            ("m", "open_kitchen", "yes", -0.03),
            ("m", "kitchen_area", None, 0.008),
        ],
        "model_name string, feature string, category string, coefficient double",
    )
    return score.load_model(coefs, "m")


def test_service_cases(spark):
    df = spark.createDataFrame(
        [(i, None, p) for i, (p, _, _) in enumerate(SERVICE_CASES)],
        "request_id long, received_at timestamp_ntz, payload string",
    )
    out = {r["request_id"]: r for r in rq.score_requests(df, _fixed_model(spark)).collect()}
    assert len(out) == len(SERVICE_CASES)
    for i, (_, kind, msg) in enumerate(SERVICE_CASES):
        r = out[i]
        assert r["error_kind"] == kind, (i, r)
        assert r["error_msg"] == msg, (i, r)
        assert r["error"] == (kind is not None)
        assert (r["price"] is None) == (kind is not None)
    assert round(out[0]["model_prediccion"], 2) == 112645.39
    assert round(out[0]["price"], 2) == 4787428.97


def test_whole_numbers_act_as_integers(spark):
    df = spark.createDataFrame(
        [(1, None, _req(level=5.0, levels=10.0, rooms=3.0, building_type=4.0)), (2, None, _req()),
         (3, None, _req(level=7.5, levels=10, rooms=1.5, building_type="4"))],
        "request_id long, received_at timestamp_ntz, payload string",
    )
    rows = {r["request_id"]: r for r in rq.model_inputs(df).collect()}
    a, b, c = rows[1].asDict(), rows[2].asDict(), rows[3].asDict()
    a.pop("request_id"), b.pop("request_id")
    assert a == b
    assert c["level_group"] == "planta 7.5" and c["rooms_label"] == "desconocido"
    assert c["building_type"] == "desconocido"


def test_envelope_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, _req()), (2, None, "{broken")], "request_id long, received_at timestamp_ntz, payload string"
    )
    env = {r["request_id"]: json.loads(r["response"]) for r in rq.envelope(rq.score_requests(df, _fixed_model(spark))).collect()}
    assert set(env[1]) == set(env[2]) == {"model_prediccion", "price", "error", "error_msg"}
    assert env[2]["price"] is None and env[2]["error"] is True
    assert env[1]["error_msg"] is None and math.isclose(env[1]["model_prediccion"], 112645.39, abs_tol=0.01)


def test_envelope_matches_responses(spark):
    folder = table_dir("sf0.01")
    env = R.response_envelope_json(spark, folder).toPandas().sort_values(["request_id", "received_at"])
    resp = R.score_request_table(spark, folder).toPandas().sort_values(["request_id", "received_at"])
    assert len(env) == len(resp)
    for doc, (_, row) in zip(env["response"], resp.iterrows()):
        d = json.loads(doc)
        assert d["error"] == bool(row["error"])
        assert (d["error_msg"] is None) == (row["error_msg"] is None)


def test_text_after_the_object_is_malformed(spark):
    # Payloads made up for the test; only the first is a single JSON object.
    payloads = ['{"area": 40}', '{"area": 40} x', '{"area": 40}{"area": 41}', '{"area": 40},{"area": 41}', '{"area": 40}] x', None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i INT, payload STRING")
    rows = df.select("i", jr.is_object(jr.parse(df.payload)).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False]
