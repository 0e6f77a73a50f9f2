"""Model fits on planted signal: ranges, reload, and better-than-mean forecasts."""



import numpy as np
import pytest
from pyspark.sql import functions as F
from courtline.plans.regression import SEARCH_GRID, drawn_settings, search_settings


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    pts = 20 + 4 * x[:, 0] - 2 * x[:, 1] + rng.normal(scale=0.5, size=400)
    over = (x[:, 0] + 0.2 * rng.normal(size=400) > 0).astype(int)
    rows = [(f"k{i}", int(o), float(p), 1.0, *map(float, r)) for i, (r, p, o) in enumerate(zip(x, pts, over))]
    return spark.createDataFrame(rows, "name_key string, over int, pts double, weight double, a double, b double, c double")


def test_search_prefers_settings_that_learn(spark, planted):
    rows = planted.select("name_key", F.array("a", "b", "c").alias("x"), F.col("pts").alias("y"), "weight", F.expr("cast(substr(name_key, 2) as int)").alias("position"))
    slow, fast = (dict(drawn_settings(1)[0], num_leaves=31, min_child_samples=10, learning_rate=rate) for rate in (0.005, 0.05))
    quality = search_settings(rows, ["name_key"], [slow, fast], trees=40)
    assert quality[1] > 0.5 > quality[0] > 0
    assert search_settings(rows.limit(3), ["name_key"], [slow]) == [None]


def test_drawn_settings_lie_in_the_grid():
    settings = drawn_settings()
    assert len(settings) == 80 and settings == drawn_settings() and settings != drawn_settings(seed=1)
    assert all(value in SEARCH_GRID[name] for setting in settings for name, value in setting.items())
