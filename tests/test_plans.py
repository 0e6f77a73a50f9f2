"""Physical plans of the main jobs: partitioned windows, no cartesian products, no row-at-a-time UDFs."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from courtline.plans import  training
from courtline.sources import odds


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_market_profile_compares_a_bounded_number_of_keys_in_a_task(spark, monkeypatch):
    rows = spark.range(40).selectExpr("'m' AS market", "string(id) AS event_id", "'b' AS bookmaker", "' Al ' AS player", "'Over' AS side",
                                      "'-110' AS price", "1.5D AS point", "timestamp_ntz '2026-01-01 00:00:00' AS fetched_at")
    monkeypatch.setattr(odds, "KEYS_TOGETHER", 2)
    profile = odds.market_profile(rows)
    assert ", 20), REPARTITION_BY_NUM" in plan_of(profile)
    assert [tuple(r)[:4] + tuple(r)[5:] for r in profile.collect()] == [("m", 40, 0, 1, False)]


def test_folds_need_no_count_of_the_ordered_rows(spark, data_dir, monkeypatch):
    counted = []
    monkeypatch.setattr(DataFrame, "count", lambda df, plain=DataFrame.count: counted.append(df.columns) or plain(df))
    folds = training.kfold_assign(spark, f"{data_dir}/sf0.01")
    assert not any("position" in columns for columns in counted)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
