"""Fitting the valuation model from second moments.

Sums of products of all model inputs say everything about a set of rows that a
least-squares fit needs, and sums of disjoint sets add up.  One pass over the
rows therefore serves many fits: cross-validation, or a model for every year.
Rows are first added up per combination of the model's labels and per pair with
any other, such as months; the driver gets one number per pair of labels and group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora import spec

ONE, TARGET = "(one)", "(target)"


@dataclass
class Moments:
    """Sums of products of the named inputs over some rows."""

    names: list[str]
    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.sums + other.sums)

    @property
    def rows(self) -> int:
        return round(self.sums[self.names.index(ONE), self.names.index(ONE)])

    def fit(self, reg_param: float, elastic_net_param: float) -> np.ndarray:
        """Weights of all inputs that minimise the elastic-net objective; that of ONE is the intercept, that of TARGET 0.

        Inputs that don't vary get weight 0; equal targets are predicted as they are.
        """
        one, target = self.names.index(ONE), self.names.index(TARGET)
        means = self.sums[one] / self.sums[one, one]
        spread = self.sums / self.sums[one, one] - np.outer(means, means)
        deviation = np.sqrt(np.clip(np.diag(spread), 0, None))
        weights = np.zeros(len(means))
        if deviation[target] > 1e-9 * max(1.0, abs(means[target])):
            used = np.array([i for i in range(len(means)) if i not in (one, target) and deviation[i] > 1e-9 * max(1.0, abs(means[i]))], int)
            alike = spread[np.ix_(used, used)] / np.outer(deviation[used], deviation[used])
            pull = spread[used, target] / deviation[used]
            ridge = reg_param * (1 - elastic_net_param) / deviation[target]
            weights[used] = _elastic_net(alike, pull, reg_param * elastic_net_param, ridge) / deviation[used]
        weights[one] = means[target] - weights @ means
        return weights

    def coefficient_rows(self, weights: np.ndarray, model_name: str) -> list[tuple[str, str, str | None, float]]:
        """A model fitted on these rows in the form of a coefficient table, with the labels that occur in them."""
        rows = []
        for name, weight, count in zip(self.names, weights.tolist(), self.sums[self.names.index(ONE)]):
            feature, _, label = name.partition("=")
            if name == ONE:
                rows.append((model_name, spec.INTERCEPT_FEATURE, None, weight))
            elif name == spec.NUMERIC_FEATURE:
                rows.append((model_name, name, None, weight))
            elif name != TARGET and count:
                rows.append((model_name, feature, label, weight))
        return rows

    def differences(self, first: str, others: Sequence[str]) -> list[float | None]:
        """How much higher the effect of each of ``others`` is than that of ``first`` in a least-squares fit without penalty.

        None where fits that are equally good disagree.  ONE is no input of this
        fit, so every row must hold a label of some feature.
        """
        one, target, number = (self.names.index(name) for name in (ONE, TARGET, spec.NUMERIC_FEATURE))
        # Numbers far from zero would look almost like a constant.
        centre = np.eye(len(self.names))
        centre[[target, number], one] = -self.sums[one, [target, number]] / self.sums[one, one]
        sums = centre @ self.sums @ centre.T
        used = [i for i in range(len(sums)) if i not in (one, target) and sums[i, i] > 1e-12 * self.sums[i, i]]
        length = np.sqrt(np.diag(sums)[used])
        strength, directions = np.linalg.eigh(sums[np.ix_(used, used)] / np.outer(length, length))
        known = strength > 1e-11 * strength[-1]
        effects = directions[:, known] @ (directions[:, known].T @ (sums[used, target] / length) / strength[known])
        found: list[float | None] = []
        for other in others:
            ask = np.zeros(len(used))
            ask[used.index(self.names.index(first))] -= 1
            ask[used.index(self.names.index(other))] += 1
            ask /= length
            settled = np.linalg.norm(directions[:, ~known].T @ ask) <= 1e-6 * np.linalg.norm(ask)
            found.append(float(ask @ effects) if settled else None)
        return found

    def rmse(self, weights: np.ndarray) -> float:
        """Error on these rows of a model fitted elsewhere."""
        error = weights - (np.array(self.names) == TARGET)
        return float(np.sqrt(max(0.0, error @ self.sums @ error) / self.rows))


def _elastic_net(alike: np.ndarray, pull: np.ndarray, lasso: float, ridge: float) -> np.ndarray:
    """Minimum of ``u·alike·u/2 - pull·u + lasso·|u| + ridge·u²/2``, weight by weight until nothing moves."""
    if lasso == 0:
        return np.linalg.lstsq(alike + ridge * np.eye(len(pull)), pull, rcond=None)[0]
    u, scale = np.zeros(len(pull)), np.diag(alike) + ridge
    for _ in range(50_000):
        moved = 0.0
        for j in range(len(u)):
            free = pull[j] - alike[j] @ u + alike[j, j] * u[j]
            new = np.sign(free) * max(abs(free) - lasso, 0.0) / scale[j]
            moved = max(moved, abs(new - u[j]))
            u[j] = new
        if moved < 1e-9:
            break
    return u


def sums_by_labels(rows: DataFrame, by: str, groups: Sequence[Sequence[str]], features: Sequence[str]) -> DataFrame:
    """Sums over prepared ``rows`` per value of ``by`` and combination of labels, once for each group of features.

    ``group`` is the place of a row's group in ``groups``; features outside it are null.
    """
    x, y = F.col(spec.NUMERIC_FEATURE), F.col("target")
    sums = {"n": F.count("*").cast("double"), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "xy": F.sum(x * y), "yy": F.sum(y * y)}
    # Spark names a group by a number with a bit set for every feature left out.
    left_out = [sum(1 << place for place, f in enumerate(reversed(features)) if f not in group) for group in groups]
    place = F.array_position(F.array(*[F.lit(bits).cast("long") for bits in left_out]), F.grouping_id()) - 1
    return rows.groupingSets([[by, *group] for group in groups], by, *features).agg(
        place.alias("group"), *[value.alias(name) for name, value in sums.items()])


def groups_of(features: Sequence[str]) -> list[tuple[str, ...]]:
    """Groups of features that hold every pair of them once.

    The model's own labels have few combinations.  With months or regions there
    are almost as many as rows, so each of those stands alone and in pairs.
    """
    few = tuple(f for f in features if f in spec.CATEGORICAL_FEATURES)
    many = [f for f in features if f not in few]
    return [few, *[(f,) for f in many], *[(f, g) for i, f in enumerate(many) for g in (*many[i + 1:], *few)]]


def moments(rows: DataFrame, by: str, features: Sequence[str] = tuple(spec.CATEGORICAL_FEATURES)) -> dict[object, Moments]:
    """Moments of prepared ``rows`` for every value of the column ``by``, all over the same inputs.

    The inputs are the labels in ``features``, named ``feature=label``, and the kitchen area.
    """
    number = spec.NUMERIC_FEATURE
    slots = {f: F.concat(F.lit(f"{f}="), F.col(f)) for f in features}
    groups = groups_of(features)
    entries = [[(slots[a], slots[b], "n") for a, b in combinations(group, 2)] for group in groups]
    entries[0] += [(F.lit(a), F.lit(b), value) for a, b, value in (
        (ONE, ONE, "n"), (number, ONE, "x"), (TARGET, ONE, "y"), (number, number, "xx"), (number, TARGET, "xy"), (TARGET, TARGET, "yy"))]
    for f, slot in slots.items():
        entries[0 if f in groups[0] else groups.index((f,))] += [
            (slot, slot, "n"), (slot, F.lit(ONE), "n"), (slot, F.lit(number), "x"), (slot, F.lit(TARGET), "y")]
    told = [F.when(F.col("group") == place, F.array(*[F.struct(a.alias("a"), b.alias("b"), F.col(value).alias("value")) for a, b, value in of]))
            for place, of in enumerate(entries)]
    combined = sums_by_labels(rows, by, groups, features)
    found = combined.select(by, F.explode(F.coalesce(*told)).alias("_")).groupBy(by, "_.a", "_.b").agg(F.sum("_.value").alias("value")).collect()
    names = sorted({row[side] for row in found for side in ("a", "b")})
    place = {name: i for i, name in enumerate(names)}
    groups: dict[object, Moments] = {}
    for row in found:
        of = groups.setdefault(row[by], Moments(names, np.zeros((len(names), len(names)))))
        a, b = place[row["a"]], place[row["b"]]
        of.sums[a, b] = of.sums[b, a] = row["value"]
    return groups
