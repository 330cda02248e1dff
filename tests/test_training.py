"""Training jobs: SQL statements where the result is exact, optimality and laws where it is not."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, table_dir
from valora import spec
from valora.operators import encode, fit, prepare, score, split
from valora.plans import training as T
from valora.sources import tables

CASES = [
    ("train_test_split", T.train_test_split, T.TRAIN_TEST_SPLIT_SQL),
    ("category_vocabulary", T.category_vocabulary, T.CATEGORY_VOCABULARY_SQL),
    ("one_hot_feature_vectors", T.one_hot_feature_vectors, T.ONE_HOT_FEATURE_VECTORS_SQL),
    ("request_category_drift", T.request_category_drift, T.REQUEST_CATEGORY_DRIFT_SQL),
    ("population_stability_index", T.population_stability_index, T.POPULATION_STABILITY_INDEX_SQL),
    ("validation_parity_check", T.validation_parity_check, T.VALIDATION_PARITY_CHECK_SQL),
    ("feature_parity_check", T.feature_parity_check, T.FEATURE_PARITY_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_sf001, name, job, sql):
    compare_with_sql(job(spark, table_dir("sf0.01")), duck_sf001, sql)


def _elastic_net_exact(X, y, lam, alpha, iters=20000):
    """Brute-force minimiser of the standardised elastic-net objective by coordinate descent."""
    n, p = X.shape
    sx = X.std(axis=0)
    sy = y.std()
    keep = sx > 0
    Z = np.zeros_like(X)
    Z[:, keep] = (X[:, keep] - X[:, keep].mean(axis=0)) / sx[keep]
    yc = y - y.mean()
    # in standardised units v_j = sigma_j * w_j: (1/2n)|yc - Z v|^2 + lam*alpha*|v|_1 + lam(1-alpha)/(2 sy) |v|^2
    G = Z.T @ Z / n
    c = Z.T @ yc / n
    v = np.zeros(p)
    l1, l2 = lam * alpha, lam * (1 - alpha) / sy
    for _ in range(iters):
        old = v.copy()
        for j in range(p):
            if not keep[j]:
                continue
            r = c[j] - G[j] @ v + G[j, j] * v[j]
            v[j] = np.sign(r) * max(abs(r) - l1, 0.0) / (G[j, j] + l2)
        if np.max(np.abs(v - old)) < 1e-13:
            break
    w = np.zeros(p)
    w[keep] = v[keep] / sx[keep]
    b = y.mean() - X.mean(axis=0) @ w
    return b, w


def test_elastic_net_matches_exact_minimiser(spark):
    folder = table_dir("sf0.01")
    got = {r["position"]: r["coefficient"] for r in T.elastic_net_coefficients(spark, folder).collect()}
    tr = T._train_rows(spark, folder).toPandas()
    # the vector layout, rebuilt in Python: per feature, labels by count desc then label, plus an unseen slot
    layout, pos = {}, 0
    for f in spec.CATEGORICAL_FEATURES:
        counts = tr[f].value_counts()
        labels = sorted(counts.index, key=lambda lab: (-counts[lab], lab.encode("utf-8")))
        layout[f] = {lab: pos + i for i, lab in enumerate(labels)}
        pos += len(labels) + 1
    size = pos + 1
    assert size == T.one_hot_feature_vectors(spark, folder).select("size").first()[0]
    X = np.zeros((len(tr), size))
    for f in spec.CATEGORICAL_FEATURES:
        X[np.arange(len(tr)), tr[f].map(layout[f]).to_numpy(dtype=int)] = 1.0
    X[:, size - 1] = tr["kitchen_area"].to_numpy()
    y = tr["target"].to_numpy()
    b, w = _elastic_net_exact(X, y, 0.07, 0.25)
    assert math.isclose(got[-1], b, rel_tol=1e-4, abs_tol=1e-4)
    for j in range(size):
        assert math.isclose(got[j], w[j], rel_tol=1e-4, abs_tol=1e-4), (j, got[j], w[j])


def test_coefficient_table_reproduces_pipeline(spark, scratch_dir):
    folder = table_dir("sf0.01")
    rows = prepare.prepare_labelled(tables.listings(spark, folder))
    train = split.with_sample(rows).filter(F.col("sample") == "train")
    model = fit.fit(train)
    path = os.path.join(scratch_dir, "model")
    fit.save_model(spark, model, path, "m")
    fit.save_model(spark, model, path, "m")  # replacing an earlier one
    reloaded = fit.load_pipeline(path)
    coefs = spark.read.parquet(os.path.join(path, "coefficients"))
    linear = score.load_model(coefs, "m")
    assert fit.load_signature(spark, path) == fit.DEFAULT_SIGNATURE
    both = reloaded.transform(rows).select(
        "prediction", linear.log_score(score.feature_cols(rows)).alias("table")
    ).toPandas()
    assert np.allclose(both["prediction"], both["table"], rtol=1e-9, atol=0)
    labels = coefs.filter(~F.col("feature").isin("(intercept)", "kitchen_area")).count()
    vocab = encode.vocabulary(train).count()
    assert labels == vocab


def test_feature_parity(spark):
    folder = table_dir("sf0.01")
    res = {(r["profile"], r["feature"]): r for r in T.feature_parity_check(spark, folder).collect()}
    assert len(res) == 12
    for f in spec.CATEGORICAL_FEATURES:
        assert res[("consistent", f)]["mismatches"] == 0
    assert res[("as_trained", "building_type")]["mismatches"] == res[("as_trained", "building_type")]["rows"]


def test_training_job_writes_metrics_and_model(spark, scratch_dir):
    import json
    folder = table_dir("sf0.001")
    metrics_path = os.path.join(scratch_dir, "metrics")
    model_path = os.path.join(scratch_dir, "model")
    out = {r["sample"]: r for r in T.training_job(spark, os.path.join(folder, "flat_listings.parquet"), metrics_path, model_path).collect()}
    part = [f for f in os.listdir(metrics_path) if f.endswith(".json")][0]
    with open(os.path.join(metrics_path, part), encoding="utf-8") as fh:
        doc = json.loads(fh.read())
    assert set(doc["rmse"]) == set(out)
    for k in out:
        assert math.isclose(doc["rmse"][k], out[k]["rmse"], rel_tol=1e-12)
    assert fit.load_signature(spark, model_path) == fit.DEFAULT_SIGNATURE
    assert fit.load_pipeline(model_path) is not None


def test_split_share_and_stability(spark):
    folder = table_dir("sf0.1")
    s = T.train_test_split(spark, folder)
    per_listing = s.groupBy("listing_id").agg(F.count_distinct("sample").alias("n"), F.first("sample").alias("sample"))
    assert per_listing.filter("n > 1").count() == 0
    n = per_listing.count()
    share = per_listing.filter("sample = 'train'").count() / n
    assert (abs(share - 0.7) <= 0.01) if n >= 10000 else (abs(share - 0.7) <= 0.05)
    again = T.train_test_split(spark, folder).repartition(7)
    assert again.exceptAll(s).count() == 0
