"""How the valuation service answered: waiting times, and answers missing or too many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.times import seconds_between
from valora.operators.stats import with_group_percentiles
from valora.session import checkpoint
from valora.sources import tables

HOUR = ["channel", "hour_start"]


def request_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and clock hour: responses, the shares answered by stream and batch, median and 95th percentile of the wait.

    Percentiles are exact and interpolated.  Repeated log rows count once;
    responses without a time have no wait.
    """
    log = tables.response_log(spark, folder).distinct()
    start = F.expr("received_at - make_dt_interval(0, 0, minute(received_at), extract(SECOND FROM received_at))")
    wait = seconds_between(F.col("answered_at"), F.col("received_at"))
    rows = checkpoint(log.select("channel", start.alias("hour_start"), "answered_by", wait.alias("wait")))

    def share(name: str):
        return F.count_if(F.col("answered_by") == name) / F.count("*")

    summary = rows.groupBy(*HOUR).agg(F.count("*").alias("responses"), share("stream").alias("stream_share"), share("batch").alias("batch_share"))
    return with_group_percentiles(rows, summary, HOUR, "wait", {"median_latency_s": 0.5, "p95_latency_s": 0.95})


REQUEST_LATENCY_PROFILE_SQL = """
WITH log AS (SELECT DISTINCT * FROM response_log),
rows AS (
  SELECT channel, date_trunc('hour', received_at) AS hour_start, answered_by,
         (epoch_us(answered_at) - epoch_us(received_at)) / 1e6 AS wait
  FROM log
)
SELECT channel, hour_start, count(*) AS responses,
       count(*) FILTER (WHERE answered_by = 'stream') / count(*) AS stream_share,
       count(*) FILTER (WHERE answered_by = 'batch') / count(*) AS batch_share,
       quantile_cont(wait, 0.5) AS median_latency_s, quantile_cont(wait, 0.95) AS p95_latency_s
FROM rows GROUP BY channel, hour_start
"""


def reconcile_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose number of responses differs from their number of rows, unknown ones included."""
    owed = tables.requests(spark, folder).groupBy("request_id").agg(F.count("*").alias("requests"))
    given = tables.response_log(spark, folder).select("request_id", "response_id").distinct() \
        .groupBy("request_id").agg(F.count("*").alias("responses"))
    both = owed.join(given, "request_id", "full").fillna(0, ["requests", "responses"])
    problem = F.when(F.col("requests") == 0, "unknown_request").when(F.col("responses") < F.col("requests"), "unanswered").otherwise("extra")
    return both.filter("requests != responses").withColumn("problem", problem)


RECONCILE_RESPONSES_SQL = """
WITH owed AS (SELECT request_id, count(*) AS requests FROM price_requests GROUP BY request_id),
given AS (SELECT request_id, count(DISTINCT response_id) AS responses FROM response_log GROUP BY request_id),
both_sides AS (
  SELECT request_id, coalesce(requests, 0) AS requests, coalesce(responses, 0) AS responses
  FROM owed FULL JOIN given USING (request_id)
)
SELECT *, CASE WHEN requests = 0 THEN 'unknown_request' WHEN responses < requests THEN 'unanswered' ELSE 'extra' END AS problem
FROM both_sides WHERE requests <> responses
"""
