"""Time differences and samples that must not depend on the session or on each other."""

from pyspark.sql import functions as F

from valora.functions.times import seconds_between
from valora.operators.split import is_train, keep_fraction


def test_differences_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 01:30:00' a, TIMESTAMP_NTZ'2021-03-14 03:30:00.5' b")
        got = row.select(seconds_between(F.col("b"), F.col("a")), seconds_between(F.col("a"), F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (7200.5, -7200.5)


def test_sample_holds_training_and_test_listings(spark):
    ids = spark.range(20000).withColumnRenamed("id", "listing_id")
    kept = ids.filter(keep_fraction(F.col("listing_id"), 0.1, 42))
    share = kept.agg(F.avg(is_train(F.col("listing_id")).cast("int"))).first()[0]
    assert 0.65 < share < 0.75
