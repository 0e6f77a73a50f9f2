"""Exact quantiles of uneven values, and mutual information within rows."""

import numpy as np
import pytest

from courtline.operators.statistics import exact_quantile_edges
from courtline.plans import selection
from courtline.plans.selection import feature_mi_scores


def test_quantiles_of_uneven_values(spark):
    rng = np.random.default_rng(3)
    values = {"far": [*rng.normal(size=500), 1e12], "same": [2.0] * 40, "endless": [float("-inf"), *range(30), float("inf")], "one": [7.0]}
    rows = [(name, float(v)) for name, own in values.items() for v in own]
    edges = exact_quantile_edges(spark.createDataFrame([*rows, ("same", None)], "feature string, value double")).collect()
    assert {(r.feature, r.k): r.edge for r in edges} == {
        (name, k): sorted(own)[(len(own) - 1) * k // 10] for name, own in values.items() for k in range(1, 10)}


def test_each_row_counts_with_its_own_target(spark):
    # no keys to match rows by: a feature that equals the label tells all about it
    rows = spark.createDataFrame([(float(k % 2), 5.0, k % 2) for k in range(40)], "told double, flat double, over int")
    found = {r.feature: r.mi for r in feature_mi_scores(rows, "over", ["told", "flat"], target_bins=False).collect()}
    assert found == {"told": pytest.approx(np.log(2)), "flat": 0}


def test_quotes_are_labelled_once(spark, tiny, monkeypatch):
    labelled, plain = [], selection.labelled_odds_frame
    monkeypatch.setattr(selection, "_CLASSIFIER_ROWS", {}, raising=False)
    monkeypatch.setattr(selection, "labelled_odds_frame", lambda *a: labelled.append(a) or plain(*a))
    first, again = (selection.classifier_rows(spark, tiny) for _ in range(2))
    whole = plain(spark, tiny).join(selection.training_wide(spark, tiny).drop("pts"), selection.KEY)
    assert len(labelled) == 1 and sorted(first.columns) == sorted(whole.columns)
    assert again.select(whole.columns).exceptAll(whole).isEmpty() and whole.exceptAll(again.select(whole.columns)).isEmpty()
