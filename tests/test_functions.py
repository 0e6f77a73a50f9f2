"""Exact cases of the column rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.functions import money, parsing
from courtline.functions.names import display_name, name_dictionary


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [("34:30", 34.5), ("34.000000:30", 34.5), ("34", None), ("", None), (None, None)])
def test_parse_minutes(spark, text, expected):
    assert one(spark, parsing.parse_minutes, text, "string") == expected


@pytest.mark.parametrize("value,expected", [(34.5, "34:30"), (34.999, "35:00"), (0.375, "0:22"), (None, None)])
def test_format_minutes(spark, value, expected):
    assert one(spark, parsing.format_minutes, value, "double") == expected


@pytest.mark.parametrize("text,expected", [("−110", -110), ("-110", -110), ("+120", 120), (" 120 ", 120),
                                           ("EVEN", None), ("", None), (None, None)])
def test_parse_price(spark, text, expected):
    assert one(spark, parsing.parse_price, text, "string") == expected


@pytest.mark.parametrize("day,season", [(dt.date(2024, 9, 30), "2023-2024"), (dt.date(2024, 10, 1), "2024-2025")])
def test_season_labels(spark, day, season):
    assert one(spark, lambda c: parsing.season_label(parsing.season_start_year(c)), day, "date") == season


def test_schedule_dates(spark):
    df = spark.createDataFrame([("Tue, Oct 21",), ("Mon, Jan 5",), ("TBD",), ("DATE",)], "t string")
    out = [r[0] for r in df.select(parsing.schedule_date(F.col("t"), F.lit(2025))).collect()]
    assert out == [dt.date(2025, 10, 21), dt.date(2026, 1, 5), None, None]


def test_tie_rules(spark):
    df = spark.createDataFrame([(20.0, 20)], "line double, actual long")
    row = df.select(money.settle_result(F.col("line"), F.col("actual")).alias("r"),
                    money.over_label(F.col("line"), F.col("actual")).alias("o")).first()
    assert row["r"] == "Over" and row["o"] == 0


def test_payouts(spark):
    df = spark.createDataFrame([(-110, True), (-110, False), (150, True), (150, False)], "p int, w boolean")
    rows = df.select(money.flat_stake_profit_cents(F.col("w"), F.col("p")).alias("flat"),
                     money.to_win_profit(F.col("w"), F.col("p")).alias("to_win"),
                     money.bet_risk(F.col("p")).alias("risk")).collect()
    assert [r["flat"] for r in rows] == [9091, -10000, 15000, -10000]
    assert [r["to_win"] for r in rows] == [100, -110, 150, -100]
    assert [r["risk"] for r in rows] == [100, 100, 150, 150]


def test_strategy_score(spark):
    v = spark.range(1).select(money.strategy_score(F.lit(10.0), F.lit(500.0), F.lit(50.0))).first()[0]
    assert v == pytest.approx(2.822730, abs=1e-6)


def test_threshold_grid(spark):
    grid = money.threshold_grid(spark).orderBy("step").collect()
    assert [(r.over_threshold, r.under_threshold) for r in grid][-1] == (0.8, 0.2)
    assert len(grid) == 6


def test_name_keys_and_display(spark):
    # Made-up spellings and aliases for the test.
    names = spark.createDataFrame([("Dončić Jr.",), (" LUKA  dončić jr ",), ("Łuka",), ("Kenyon Martin Jr.",),
                                   ("jimmy butler iii",), ("de'aaron fox",)], "raw_name string")
    aliases = spark.createDataFrame([("kenyon martin jr", "kj martin"), ("kenyon martin jr", "zz other")],
                                    "alias string, canonical string")
    d = {r.raw_name: (r.clean_name, r.name_key) for r in name_dictionary(names, aliases).collect()}
    assert d["Dončić Jr."] == ("Doncic Jr", "doncic jr")
    assert d["Łuka"][0] == "Łuka"
    assert d["Kenyon Martin Jr."][1] == "kj martin"
    keys = spark.createDataFrame([("jimmy butler iii",), ("de'aaron fox",), ("luka  doncic jr",)], "k string")
    shown = [r[0] for r in keys.select(display_name(F.col("k"))).collect()]
    assert shown == ["Jimmy Butler III", "De'aaron Fox", "Luka Doncic Jr"]
