"""Windows, positions, splits, the as-of join and least squares."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtline.operators.joins import prior_event_id
from courtline.operators.positions import contiguous_folds, global_positions, row_at, walk_forward
from courtline.operators.statistics import exact_quantile_edges, mutual_information, binned
from courtline.operators.windows import capped_season_means, form_features, prior_features

ORDER = ["game_date", "game_id"]


def season_rows(spark, values, season=2024):
    rows = [(1, f"g{i}", dt.date(2024, 11, 1) + dt.timedelta(days=i), season, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "player_id long, game_id string, game_date date, season int, pts double")


def test_history_features_exact(spark):
    df = season_rows(spark, [10, 20, 30, 40, 50, 60, 70])
    out = prior_features(df, "player_id", ORDER, "season", ["pts"]).orderBy("game_date").collect()
    assert [r.pts_three_gm_avg for r in out] == [None, None, None, 20, 30, 40, 50]
    assert [r.pts_season for r in out] == [None, 10, 15, 20, 25, 30, 35]
    assert [r.pts_momentum for r in out] == [None, None, None, 0, -5, -10, -15]
    capped = capped_season_means(df, "player_id", ORDER, "season", ["pts"]).orderBy("game_date").collect()
    assert [r.pts_season_capped for r in capped] == [None, 10, 15, 20, 25, 30, 40]
    form = form_features(df, "player_id", ORDER, "season", ["pts"]).orderBy("game_date").collect()
    assert [r.pts_three_gm_form for r in form] == [None, None, 20, 30, 40, 50, 60]


def test_later_game_never_changes_earlier_features(spark):
    a = prior_features(season_rows(spark, [10, 20, 30, 40, 50]), "player_id", ORDER, "season", ["pts"])
    b = prior_features(season_rows(spark, [10, 20, 30, 40, 999]), "player_id", ORDER, "season", ["pts"])
    early = F.col("game_id") != "g4"
    assert a.where(early).exceptAll(b.where(early)).count() == 0


def test_global_positions_match_a_sort(spark):
    rows = [(dt.date(2024, 1, 1 + i % 7), f"g{i % 13}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "d date, g string, p long").repartition(5)
    out = global_positions(df, ["d", "g", "p"]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(300))
    assert [(r.d, r.g, r.p) for r in out] == sorted((r[0], r[1], r[2]) for r in rows)


def test_walk_forward_twenty_rows(spark):
    df = spark.range(20).withColumnRenamed("id", "position")
    tests = walk_forward(df, 20).where("role = 'test'").groupBy("fold").agg(
        F.min("position").alias("lo"), F.max("position").alias("hi")).orderBy("fold").collect()
    assert [(r.lo, r.hi + 1) for r in tests] == [(5, 8), (8, 11), (11, 14), (14, 17), (17, 20)]


def test_contiguous_folds_sizes(spark):
    df = spark.range(23).withColumnRenamed("id", "position")
    sizes = [r["count"] for r in contiguous_folds(df, 23).groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [5, 5, 5, 4, 4]


def test_prior_game_is_strictly_earlier(spark):
    games = spark.createDataFrame([(1, 1, "game1"), (1, 3, "game3")], "player long, t int, game_id string")
    quotes = spark.createDataFrame([(1, 1, "q1"), (1, 3, "q3"), (1, 4, "q4")], "player long, t int, q string")
    out = prior_event_id(games, quotes, "player", "t", "game_id", "prior").orderBy("t").collect()
    assert [r.prior for r in out] == [None, "game1", "game3"]


def test_quantile_edges_and_mutual_information(spark):
    rows = [("f", float(v)) for v in range(1, 101)]
    df = spark.createDataFrame(rows, "feature string, value double")
    edges = {r.k: r.edge for r in exact_quantile_edges(df).collect()}
    assert edges == {k: float(np.floor(99 * k / 10) + 1) for k in range(1, 10)}
    # A feature equal to the target has MI = ln(10) with ten equal bins.
    keyed = spark.createDataFrame([(i, "f", float(i)) for i in range(100)], "id long, feature string, value double")
    bx = binned(keyed, exact_quantile_edges(keyed))
    pairs = bx.withColumn("ybin", F.col("bin"))
    mi = mutual_information(pairs).first()["mi"]
    assert mi == pytest.approx(np.log(10))


def test_row_at_a_position(spark):
    rows = spark.createDataFrame([(k // 7, k % 7 // 2, k % 2 + 10 * (k % 7)) for k in range(40)], "a int, b int, c int")
    order = ["a", "b", "c"]
    ranked = sorted(tuple(r) for r in rows.collect())
    assert [tuple(row_at(rows, order, k).values()) for k in (0, 8, 39)] == [ranked[k] for k in (0, 8, 39)]
    assert row_at(rows, order, 40) is None
