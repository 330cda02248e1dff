"""Answers to missed requests and price ranges, against plain Python over the same rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import DataFrameWriter

from tests.conftest import table_dir
from valora.operators import prepare, score
from valora.plans import answers, requests
from valora.sources import tables

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def model(spark):
    return score.load_model(tables.coefficients(spark, table_dir(FOLDER)), "flat_value_a")


def test_missed_requests_get_the_answer_of_the_scoring_job(spark):
    folder = table_dir("sf0.01")
    found = answers.answer_missed_requests(spark, folder).toPandas()
    asked, log = tables.requests(spark, folder).toPandas(), tables.response_log(spark, folder).toPandas()
    missed = asked[~asked.request_id.isin(log.request_id)]
    assert len(missed) and sorted(found.request_id) == sorted(missed.request_id.unique())
    scored = requests.score_request_table(spark, folder).toPandas().set_index("request_id")
    for row in found.itertuples():
        same = scored.loc[[row.request_id]]
        first = same[same.received_at == same.received_at.min()]
        assert row.received_at == first.received_at.iloc[0]
        assert row.error_kind in set(first.error_kind) and (row.error or row.price in set(first.price))


# Made up for the test: a retried request, equal times, a null id and one that was answered.
AT = dt.datetime(2021, 5, 1, 12)
ASKED = [(1, AT, "api", None, "b"), (1, AT, "api", None, None), (1, AT - dt.timedelta(hours=1), "api", None, "{}"), (2, AT, "api", None, "b"),
         (2, AT, "web_form", None, None), (3, AT, "api", None, "{}"), (4, None, None, None, "{}"), (4, AT, "api", None, "["), (None, AT, "api", None, "{}")]
LOG = [(7, 3, None, None, None, None), (7, 3, None, None, None, None), (None, 99, "api", AT, AT, "batch")]


def _tables(spark):
    return spark.createDataFrame(ASKED, tables.REQUESTS_DDL), spark.createDataFrame(LOG, tables.RESPONSES_DDL)


def test_a_second_run_finds_nothing(spark, scratch_dir, model):
    asked, log = _tables(spark)
    store = f"{scratch_dir}/store"
    answers.start_answers(spark, store)
    found = {r.request_id: (r.received_at, r.error_kind) for r in answers.answer_missed_job(spark, asked, log, store, model).collect()}
    assert found == {1: (AT - dt.timedelta(hours=1), "missing_keys"), 2: (AT, "malformed"), 4: (AT, "malformed"), None: (AT, "missing_keys")}
    added = spark.read.parquet(f"{store}/response_log").collect()
    assert len({r.response_id for r in added}) == len(added) == 4 and min(r.response_id for r in added) > 7
    assert {(r.request_id, r.channel) for r in added} == {(1, "api"), (2, "web_form"), (4, "api"), (None, "api")}
    assert {r.answered_by for r in added} == {"batch"}
    assert answers.answer_missed_job(spark, asked, log, store, model).count() == 0
    assert spark.read.parquet(f"{store}/response_log").count() == 4


def test_a_run_that_failed_before_logging_is_completed(spark, scratch_dir, model, monkeypatch):
    asked, log = _tables(spark)
    store = f"{scratch_dir}/store"
    answers.start_answers(spark, store)
    write, done = DataFrameWriter.parquet, []

    def lose_power(self, path, *args, **kwargs):
        if path.endswith("response_log") and done:
            raise OSError("made up for the test")
        done.append(path)
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", lose_power)
        with pytest.raises(OSError):
            answers.answer_missed_job(spark, asked, log, store, model)
    assert (spark.read.parquet(f"{store}/answers").count(), spark.read.parquet(f"{store}/response_log").count()) == (4, 0)
    assert answers.answer_missed_job(spark, asked, log, store, model).count() == 0
    assert (spark.read.parquet(f"{store}/answers").count(), spark.read.parquet(f"{store}/response_log").count()) == (4, 4)


def ends(residuals):
    k = (len(residuals) + 1) // 20
    ordered = sorted(residuals)
    return (ordered[k - 1], ordered[-k]) if k else None


def test_ranges_equal_sorted_residuals(spark, model):
    folder = table_dir("sf0.01")
    rows = prepare.prepare_labelled(tables.listings(spark, folder), keep=("region_code",))
    rows = rows.select("region_code", (rows.target - model.log_score(score.feature_cols(rows))).alias("r")).collect()
    own: dict = {}
    for row in rows:
        own.setdefault(row.region_code, []).append(row.r)
    anywhere = ends([row.r for row in rows])
    own.pop(None)
    latest: dict = {}
    for row in tables.listings(spark, folder).select("listing_id", "ingested_at", "region_code").collect():
        code = -math.inf if row.region_code is None else row.region_code
        latest[row.listing_id] = max(latest.get(row.listing_id, (dt.datetime.min, 0)), (row.ingested_at, code))
    listing = {}
    for row in tables.requests(spark, folder).collect():
        listing.setdefault((row.request_id, row.received_at), row.listing_id)
    found = answers.answer_requests_with_range(spark, folder).collect()
    assert len(found) == tables.requests(spark, folder).count()
    used = set()
    for row in found:
        if row.error:
            assert row.price is row.price_low is row.price_high is None
            continue
        region = latest.get(listing[row.request_id, row.received_at], (None, None))[1]
        low, high = region in own and ends(own[region]) or anywhere
        used.add((low, high) == anywhere)
        assert row.price_low == pytest.approx(row.price * math.exp(low)) and row.price_high == pytest.approx(row.price * math.exp(high))
        assert row.price_low <= row.price_high
    assert used == {True, False}


def test_without_priced_listings_there_is_no_range(spark, model):
    folder = table_dir(FOLDER)
    found = answers.answer_with_range(tables.requests(spark, folder), tables.listings(spark, folder).limit(5), model)
    assert found.filter("price is not null").count() and found.filter("price_low is not null or price_high is not null").count() == 0
