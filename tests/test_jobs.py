"""Laws of the jobs on the landed sf0.001 tables: reruns, daily runs, streams, splits."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtline.plans import players, schedule, teams, training
from courtline.sources.store import append_new_keys, overwrite_partitions, present_rows, read_stored


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quote_log_ignores_repeated_rows(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/prop_quotes.parquet")
    aliases = spark.read.parquet(f"{tiny}/name_aliases.parquet")
    from courtline.sources.odds import fold_quotes
    assert same(fold_quotes(raw, aliases), fold_quotes(raw.unionByName(raw.limit(50)), aliases))


def test_player_daily_runs_equal_backfill(spark, tiny):
    backfill = players.player_features_backfill(spark, tiny)
    days = [r[0] for r in backfill.select("game_date").distinct().orderBy(F.desc("game_date")).limit(2).collect()]
    for day in sorted(days):
        daily = players.player_features_daily(spark, tiny, str(day))
        assert same(daily, backfill.where(F.col("game_date") == day))


def test_team_daily_equals_backfill(spark, tiny):
    backfill = teams.team_features_backfill(spark, tiny)
    day = backfill.select(F.max("game_date")).first()[0]
    assert same(teams.team_features_daily(spark, tiny, str(day)), backfill.where(F.col("game_date") == day))


def test_append_new_keys_is_idempotent(spark):
    path = f"{tempfile.mkdtemp(prefix='run-append-')}/t"
    rows = spark.createDataFrame([(1, "a", 2024), (2, "b", 2024), (3, "c", 2025)], "k int, v string, p int")
    assert append_new_keys(spark, rows, path, ["k"], "p") == 3
    assert append_new_keys(spark, rows, path, ["k"], "p") == 0
    assert read_stored(spark, path).count() == 3


def test_only_emptied_partitions_get_a_mark(spark):
    path = f"{tempfile.mkdtemp(prefix='run-parts-')}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 3)], "v string, p int")
    overwrite_partitions(rows, path, "p", [1, 2, 3])
    assert same(read_stored(spark, path).select("v", "p"), rows)
    overwrite_partitions(rows.where("v = 'a'"), path, "p", [1, 2])
    assert sorted((r.p, r.v or "") for r in read_stored(spark, path).collect()) == [(1, "a"), (2, ""), (3, "d")]
    assert same(present_rows(read_stored(spark, path), "p").select("v", "p"), rows.where("v in ('a', 'd')"))


def test_random_holdout_stable_and_sized(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = training.random_holdout(spark, folder)
    b = training.random_split(training.training_wide(spark, folder).repartition(3), ["game_id", "player_id"], 42)
    assert same(a, b.select("game_id", "player_id", "split"))
    n = a.count()
    assert n > 0
    share = a.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * (0.2 * 0.8 / n) ** 0.5


def test_chronological_split_is_ordered(spark, data_dir):
    wide = training.split_training(spark, f"{data_dir}/sf0.01")
    last_train = wide.where("split = 'train'").agg(F.max("game_date")).first()[0]
    first_test = wide.where("split = 'test'").agg(F.min("game_date")).first()[0]
    assert last_train <= first_test


def test_schedule_has_flags_and_dates(spark, tiny):
    rows = schedule.schedule_ingest(spark, tiny).collect()
    assert rows and all(r.home + r.away == 1 for r in rows)
    assert all(r.date is not None for r in rows)
