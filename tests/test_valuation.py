"""Stored-model jobs against their SQL statements, and scoring of the worked example."""

from __future__ import annotations

import json
import math
import os

import pytest


def test_fixed_model_example(spark):
    """The example request under a small made-up model gives 11.632 on the log scale."""
    from valora.operators import score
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
    model = score.load_model(coefs, "m")
    row = spark.createDataFrame(
        [("ladrillo", "mercado_secundario", "tres habitaciones", "planta 5", "de 10 a 15 plantas", "no", 6.5)],
        "building_type string, object_type string, rooms_label string, level_group string, "
        "levels_group string, open_kitchen string, kitchen_area double",
    )
    s = row.select(model.log_score(score.feature_cols(row))).first()[0]
    assert math.isclose(s, 11.632, abs_tol=1e-12)
    assert round(math.exp(s), 2) == 112645.39
    assert round(math.exp(s) * 42.5, 2) == 4787428.97
