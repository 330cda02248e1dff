"""Waiting times and missing answers, against SQL and a few rows worked out by hand."""

import datetime as dt

import pytest

from tests.conftest import compare_with_sql, table_dir
from valora.plans import service_log
from valora.sources import tables


def test_latency_profile_equals_sql(spark, duck_sf001):
    compare_with_sql(service_log.request_latency_profile(spark, table_dir()), duck_sf001, service_log.REQUEST_LATENCY_PROFILE_SQL, rel=1e-7)


def test_reconciliation_equals_sql_and_adds_up(spark, duck_sf001):
    found = compare_with_sql(service_log.reconcile_responses(spark, table_dir()), duck_sf001, service_log.RECONCILE_RESPONSES_SQL)
    gap = tables.response_log(spark, table_dir()).select("response_id").distinct().count() - tables.requests(spark, table_dir()).count()
    assert (found.responses - found.requests).sum() == gap


def test_rows_worked_out_by_hand(spark, monkeypatch):
    # Made up for the test: a repeated row, a negative and a missing wait, no channel.
    at = dt.datetime(2021, 3, 28, 2, 30)
    waits = [(1, 1, "api", 2.0, "stream"), (1, 1, "api", 2.0, "stream"), (2, 2, "api", -1.0, "batch"), (3, 2, "api", None, None),
             (4, 3, "api", 4.0, "stream"), (5, 9, None, None, "stream")]
    log = [(i, request, channel, at, None if wait is None else at + dt.timedelta(seconds=wait), by) for i, request, channel, wait, by in waits]
    monkeypatch.setattr(tables, "response_log", lambda spark, folder: spark.createDataFrame(log, tables.RESPONSES_DDL))
    found = {r.channel: tuple(r)[1:] for r in service_log.request_latency_profile(spark, "").collect()}
    hour = at.replace(minute=0)
    assert found["api"] == (hour, 4, 0.5, 0.25, 2.0, pytest.approx(3.8)) and found[None] == (hour, 1, 1.0, 0.0, None, None)
    requests = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "request_id BIGINT")
    monkeypatch.setattr(tables, "requests", lambda spark, folder: requests)
    assert sorted(map(tuple, service_log.reconcile_responses(spark, "").collect())) == [
        (2, 1, 2, "extra"), (3, 2, 1, "unanswered"), (4, 1, 0, "unanswered"), (9, 0, 1, "unknown_request")]
