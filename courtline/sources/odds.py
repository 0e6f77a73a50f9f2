"""Odds feed: outcome rows to quotes, event lists to slate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.names import with_name_key
from courtline.functions.parsing import parse_price, parse_utc_instant, run_day_window_utc

QUOTE_KEY = ["event_id", "bookmaker", "market", "player", "point", "fetched_at"]
QUOTE_COLUMNS = ["event_id", "bookmaker", "market", "player", "name_key", "point",
                 "over_price", "under_price", "fetched_at", "quote_day", "commence_time"]
#: Rows whose keys one task compares.
KEYS_TOGETHER = 1_000_000
QUARANTINE_COLUMNS = ["event_id", "bookmaker", "market", "player", "side", "price", "point",
                      "fetched_at", "reason"]


def _normalised_outcomes(prop_quotes: DataFrame) -> DataFrame:
    return prop_quotes.select(
        "event_id", "bookmaker", "market", F.trim("player").alias("player"), F.col("player").alias("raw_player"),
        F.lower(F.trim("side")).alias("side_norm"), "side", "price",
        parse_price(F.col("price")).alias("price_value"),
        "point", "fetched_at", "commence_time",
    )


def unreadable_outcomes(prop_quotes: DataFrame) -> DataFrame:
    """Outcome rows that cannot form a quote, with the reason (exact repeats once)."""
    rows = _normalised_outcomes(prop_quotes)
    reason = (F.when(~F.col("side_norm").isin("over", "under") | F.col("side_norm").isNull(),
                     F.lit("unreadable side"))
              .when(F.col("point").isNull(), F.lit("null point")))
    bad = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return bad.select(*QUARANTINE_COLUMNS).distinct()


def _folded(prop_quotes: DataFrame, aliases: DataFrame | None = None,
            dictionary: DataFrame | None = None) -> DataFrame:
    """Readable outcome rows folded to one row per quote key, with min and max price per side.

    The fold is a plain aggregation, so Spark combines map-side before the
    shuffle and exact repeats collapse for free.  With an alias table or name
    dictionary the rows also get their name key (a function of the player).
    """
    rows = _normalised_outcomes(prop_quotes).where(
        F.col("side_norm").isin("over", "under") & F.col("point").isNotNull()
    )
    keys = list(QUOTE_KEY)
    if aliases is not None or dictionary is not None:
        rows = with_name_key(rows, "raw_player", aliases, dictionary)
        keys.append("name_key")
    over = F.when(F.col("side_norm") == "over", F.col("price_value"))
    under = F.when(F.col("side_norm") == "under", F.col("price_value"))
    return rows.groupBy(*keys).agg(
        F.min(over).alias("over_min"), F.max(over).alias("over_max"),
        F.min(under).alias("under_min"), F.max(under).alias("under_max"),
        F.max("commence_time").alias("commence_time"),
    )


def conflicting_quotes(prop_quotes: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Quote keys whose one side carries two different parsed prices (from ``folded`` when given)."""
    folded = _folded(prop_quotes) if folded is None else folded
    bad = folded.where((F.col("over_min") != F.col("over_max")) | (F.col("under_min") != F.col("under_max")))
    return bad.select(
        "event_id", "bookmaker", "market", "player", F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("string").alias("price"), "point", "fetched_at",
        F.lit("conflicting prices").alias("reason"),
    )


def quarantine(prop_quotes: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """All rows kept out of the quote log, each with a reason."""
    return unreadable_outcomes(prop_quotes).unionByName(conflicting_quotes(prop_quotes, folded))


def fold_outcomes(prop_quotes: DataFrame, aliases: DataFrame | None = None,
                  dictionary: DataFrame | None = None) -> DataFrame:
    """Readable outcome rows folded per quote key with the min and max price of each side."""
    return _folded(prop_quotes, aliases, dictionary)


def fold_quotes(prop_quotes: DataFrame, aliases: DataFrame | None = None,
                dictionary: DataFrame | None = None, folded: DataFrame | None = None) -> DataFrame:
    """One quote per (event, book, market, trimmed player, line, fetch) with its Over and Under prices.

    Pass ``folded`` (from ``fold_outcomes``) to reuse one aggregation for the
    quotes and the conflict check.
    """
    folded = _folded(prop_quotes, aliases, dictionary) if folded is None else folded
    folded = folded.where(
        ((F.col("over_min") == F.col("over_max")) | F.col("over_min").isNull())
        & ((F.col("under_min") == F.col("under_max")) | F.col("under_min").isNull())
    )
    quotes = folded.select(
        *QUOTE_KEY, "name_key", F.col("over_min").alias("over_price"), F.col("under_min").alias("under_price"),
        F.to_date("fetched_at").alias("quote_day"), "commence_time",
    )
    return quotes.select(*QUOTE_COLUMNS)


def last_quote_per_day(quotes: DataFrame) -> DataFrame:
    """Closing quote per (market, name key, quote day) across books.

    The greatest ``fetched_at`` wins; ties go to the smallest bookmaker, point
    and player text.  ``row_number() == 1`` lets Spark keep only the top row
    per group on the map side before shuffling.
    """
    w = Window.partitionBy("market", "name_key", "quote_day").orderBy(
        F.desc("fetched_at"), "bookmaker", "point", "player")
    return quotes.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(
        "market", "name_key", "quote_day", "bookmaker", "player", "point",
        "over_price", "under_price", "fetched_at",
    )


def price_text_report(prop_quotes: DataFrame) -> DataFrame:
    """Row count and parsed value per distinct raw price text."""
    counted = prop_quotes.groupBy(F.col("price").alias("price_text")).agg(F.count(F.lit(1)).alias("rows"))
    value = parse_price(F.col("price_text"))
    return counted.select(
        "price_text", value.alias("price_value"), "rows",
        (value.isNotNull() & (F.abs(value) >= 100)).alias("valid"),
    )


def market_profile(prop_quotes: DataFrame) -> DataFrame:
    """Per market: rows, missing prices, distinct players, latest fetch, and whether quote keys repeat."""
    key = ["market", "event_id", "bookmaker", "p", "s", "point", "fetched_at"]
    rows = prop_quotes.select(
        "market", "event_id", "bookmaker", F.trim("player").alias("p"), F.lower(F.trim("side")).alias("s"), "point",
        "fetched_at", (F.col("price").isNull() | (F.trim("price") == "")).alias("no_price"))
    # keys hardly repeat, so counting them before they are dealt out would only fill the memory of the reading tasks
    tasks = max(int(prop_quotes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-prop_quotes.count() // KEYS_TOGETHER))
    per_key = rows.repartition(tasks, *key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("no_price").alias("null_price"), F.max(F.lower("p")).alias("lp"))
    base = per_key.groupBy("market").agg(
        F.sum("n").alias("rows"), F.sum("null_price").alias("null_price"),
        F.count_distinct("lp").alias("players"), F.max("fetched_at").alias("latest_fetch"),
        F.max(F.col("n") > 1).alias("key_repeats"),
    )
    return base.select(
        "market", F.col("rows").cast("long"), F.col("null_price").cast("long"),
        F.col("players").cast("long"), "latest_fetch", "key_repeats",
    )


def slate_events(odds_events: DataFrame, run_date: str) -> DataFrame:
    """Distinct events starting in [run_date 07:00 UTC, next day 07:00 UTC).

    Each event takes the start time of its latest listing.
    """
    listed = odds_events.select("fetched_at", F.explode("events").alias("e")).select(
        F.col("e.id").alias("event_id"), parse_utc_instant(F.col("e.commence_time")).alias("commence_time"),
        "fetched_at",
    )
    w = Window.partitionBy("event_id").orderBy(F.desc("fetched_at"), F.desc("commence_time"))
    latest = listed.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    start, end = run_day_window_utc(run_date)
    return latest.where((F.col("commence_time") >= start) & (F.col("commence_time") < end)).select(
        "event_id", "commence_time")
