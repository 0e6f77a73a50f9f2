"""Boosted trees against a plain booster, over one and several tasks, and on odd tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import boosting
from courtline.operators.boosting import BoostedTrees, Fit, Setting, fit_boosted_trees


def plain_boosting(x, y, w, setting, loss):
    """The same trees by one loop over all cuts of each leaf, best leaves of a level first; returns the training scores."""
    edges = boosting.bin_edges(x, lambda local: local[None])
    mean = w @ y / w.sum()
    score = np.full(len(y), np.log(mean / (1 - mean)) if loss == "log" else mean)
    worth = lambda g, h: max(abs(g) - setting.reg_alpha, 0) ** 2 / (h + setting.reg_lambda + 1e-12)
    for _ in range(setting.trees):
        p = 1 / (1 + np.exp(-score)) if loss == "log" else score
        g, h = w * (p - y), w * (p * (1 - p) if loss == "log" else 1)
        level, done, leaves, depth = [np.arange(len(y))], [], 1, 0
        while level:
            splits = []
            for k, rows in enumerate(level):
                best = (0.0, None)
                for f in range(x.shape[1]):
                    for e in edges[f]:
                        a = x[rows, f] <= e
                        if min(a.sum(), (~a).sum()) >= setting.min_child_samples:
                            left, right = rows[a], rows[~a]
                            gain = worth(g[left].sum(), h[left].sum()) + worth(g[right].sum(), h[right].sum()) - worth(g[rows].sum(), h[rows].sum())
                            if gain > best[0] + 1e-9:
                                best = (gain, (left, right))
                splits.append((-best[0], k, best[1]))
            chosen = [] if depth == setting.max_depth else [x for x in sorted(splits, key=lambda s: s[:2])[: setting.num_leaves - leaves] if x[2]]
            taken = {k for _, k, _ in chosen}
            done += [rows for k, rows in enumerate(level) if k not in taken]
            level, leaves, depth = [part for _, _, pair in chosen for part in pair], leaves + len(chosen), depth + 1
        for rows in done:
            total = g[rows].sum()
            score[rows] -= setting.learning_rate * np.sign(total) * max(abs(total) - setting.reg_alpha, 0) / (h[rows].sum() + setting.reg_lambda + 1e-12)
    return score


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(240, 3)).round(2)
    return x, 3 * x[:, 0] - 2 * (x[:, 1] > 0.3) + 0.1 * rng.normal(size=240), rng.uniform(0.5, 1, 240)


def as_table(spark, x, y, w, part=None):
    rows = [(k, [float(v) for v in a], float(b), float(c), int(k % 4 if part is None else part)) for k, (a, b, c) in enumerate(zip(x, y, w))]
    return spark.createDataFrame(rows, "id int, x array<double>, y double, weight double, part int")


SETTING = Setting(trees=4, learning_rate=0.3, num_leaves=7, min_child_samples=9, reg_alpha=0.2, reg_lambda=0.5)


@pytest.mark.parametrize("loss", ["squared", "log"])
def test_equals_a_plain_booster(spark, planted, loss):
    x, y, w = planted
    y = (y > 0).astype(float) if loss == "log" else y
    (trees, quality), = fit_boosted_trees(as_table(spark, x, y, w), [Fit(SETTING)], ["id"], loss)
    assert quality is None and len(trees.tree) == 4
    assert np.abs(trees.predict(x) - plain_boosting(x, y, w, SETTING, loss)).max() < 1e-9


def test_several_tasks_give_the_same_trees(spark, planted, monkeypatch):
    table = as_table(spark, *planted)
    fits = [Fit(Setting(trees=1, num_leaves=4), frozenset({0, 1}), frozenset({2})), Fit(Setting(trees=1, num_leaves=3, max_depth=1))]
    whole = fit_boosted_trees(table, fits, ["id"])
    monkeypatch.setattr(boosting, "ROWS_TOGETHER", 100)
    for (one, quality), (other, same) in zip(whole, fit_boosted_trees(table.repartition(7), fits, ["id"])):
        assert np.allclose(one.predict(planted[0]), other.predict(planted[0])) and (quality is None and same is None or abs(quality - same) < 1e-9)


def test_folds_settings_and_reruns(spark, planted):
    x, y, w = planted
    table = as_table(spark, x, y, w)
    setting = Setting(trees=60, learning_rate=0.2, subsample=0.8, colsample=0.7, min_child_samples=5)
    found = fit_boosted_trees(table, [Fit(setting, frozenset({0, 1, 2}), frozenset({3})), Fit(setting, frozenset({0}), frozenset({3}))], ["id"])
    assert found[0][1] > 0.8 and found[0][1] > found[1][1]
    held = np.arange(len(y)) % 4 == 3
    assert abs(found[0][1] - (1 - ((y - found[0][0].predict(x))[held] ** 2).sum() / ((y[held] - y[held].mean()) ** 2).sum())) < 1e-9
    again = fit_boosted_trees(table.repartition(5), [Fit(setting, frozenset({0, 1, 2}), frozenset({3}))], ["id"])
    assert np.array_equal(again[0][0].predict(x), found[0][0].predict(x))


def test_saved_trees_and_columns(spark, planted, tmp_path):
    x, y, w = planted
    table = as_table(spark, x, y, w)
    (trees, _), = fit_boosted_trees(table, [Fit(SETTING)], ["id"])
    trees.save(spark, f"{tmp_path}/trees")
    again = BoostedTrees.load(spark, f"{tmp_path}/trees")
    scored = np.array([r.p for r in table.select("id", again.score(F.col("x")).alias("p")).orderBy("id").collect()])
    assert np.array_equal(scored, trees.predict(x))
    assert trees.importance(3).argmax() == 0 and abs(trees.importance(3).sum() - 1) < 1e-12


def test_odd_tables(spark):
    table = as_table(spark, np.zeros((0, 2)), [], [])
    assert fit_boosted_trees(table, [Fit(SETTING)], ["id"])[0][0].predict(np.zeros((2, 2))).tolist() == [0, 0]
    flat = spark.createDataFrame([(k, [1.0, None], 5.0, 1.0, 0) for k in range(30)], "id int, x array<double>, y double, weight double, part int")
    assert np.allclose(fit_boosted_trees(flat, [Fit(SETTING)], ["id"])[0][0].predict(np.array([[1.0, np.nan]])), 5)


def test_more_rows_than_all_tasks_hold_together(spark, planted, monkeypatch):
    whole = fit_boosted_trees(as_table(spark, *planted), [Fit(Setting(trees=2, num_leaves=4))], ["id"])
    monkeypatch.setattr(boosting, "ROWS_TOGETHER", 10)
    (trees, _), = fit_boosted_trees(as_table(spark, *planted), [Fit(Setting(trees=2, num_leaves=4))], ["id"])
    assert np.allclose(trees.predict(planted[0]), whole[0][0].predict(planted[0]))


def test_leaves_that_stay_whole_are_not_counted(spark, planted, monkeypatch):
    counted = []
    monkeypatch.setattr(boosting, "side_by_side", lambda fits, add_up, plain=boosting.side_by_side: plain(fits, lambda x: counted.append(x.size) or add_up(x)))
    x, y, w = planted
    edges = boosting.bin_edges(x, lambda local: local[None])
    bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)]).astype("u1")
    table = boosting.Table(bins, y, w, np.zeros(len(y)), 0)
    boosting.side_by_side([boosting._grow(table, edges, Fit(Setting(trees=5, num_leaves=2)), "squared")], lambda local: local)
    assert sum(size >= 3 * 3 * boosting.BINS for size in counted) == 5


def test_cuts_with_nothing_on_one_side_gain_nothing():
    # the bins' second derivatives add up to a little more than the node's own sum, as rounding can leave them
    held = np.zeros((3, 2, boosting.BINS))
    held[:, 0, 3], held[:, 0, 9] = (-2.0, 0.1, 5), (2.0, 0.2, 5)
    held[:, 1, 0] = 0.0, 0.3, 10
    (gain,), (best,), (left,) = boosting.best_cuts([held], [np.array([0.0, 0.3 - 1e-12, 10])], Setting(min_child_samples=5))
    assert best == 3 and left.tolist() == [-2.0, 0.1, 5] and abs(gain - (4 / 0.1 + 4 / 0.2)) < 1e-6
