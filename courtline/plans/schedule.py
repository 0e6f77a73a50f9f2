"""Schedule jobs: team schedules, and odds events linked to games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.parsing import local_day, parse_utc_instant
from courtline.operators.windows import top_n_per_group
from courtline.schema import DEFAULT_RUN_DATE
from courtline.session import store_dir
from courtline.sources.schedule import schedule_table
from courtline.sources.store import overwrite
from courtline.sources.tables import read_table
from courtline.sources.team_logs import team_games

SCHEDULE_TABLE = "schedule"
#: Game dates in the feeds are days in this zone.
LEAGUE_ZONE = "America/Los_Angeles"
LINK_COLUMNS = ["event_id", "commence_time", "home_team", "away_team", "local_day", "game_id", "status"]


def schedule_ingest(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Parse the latest saved page of each team and replace the schedule table."""
    rows = schedule_table(read_table(spark, root, "schedule_pages"), read_table(spark, root, "franchises"), run_date)
    path = f"{store_dir(spark, root)}/{SCHEDULE_TABLE}"
    overwrite(rows, path)
    return spark.read.parquet(path).select("team", "date", "opponent", "scrape_date", "home", "away", "game_played")


def latest_events(odds_events: DataFrame) -> DataFrame:
    """Each odds event as its latest listing gives it."""
    listed = odds_events.select("fetched_at", F.inline("events")).where("id is not null")
    order = [F.desc("fetched_at"), F.desc("commence_time"), F.asc("home_team"), F.asc("away_team")]
    return top_n_per_group(listed, ["id"], order, 1).select(
        F.col("id").alias("event_id"), parse_utc_instant(F.col("commence_time")).alias("commence_time"), "home_team", "away_team")


def linked_events(events: DataFrame, games: DataFrame, schedule: DataFrame, franchises: DataFrame) -> DataFrame:
    """Each event with the game of its two teams on its local day, whichever team is at home.

    Events that no team log has are ``scheduled`` if a team's schedule has them, else
    ``missing``.  Both lookups have one row for each day and pair of names, so no event repeats.
    """
    plain = lambda c: F.lower(F.btrim(F.col(c), F.lit(" \t\r\n")))
    named = franchises.select("team_id", "team_code", plain("team_name").alias("name"))
    sides = games.select("game_id", F.col("game_date").alias("local_day"), "team_id").join(named.drop("team_code"), "team_id")
    others = sides.select("game_id", F.col("team_id").alias("other_id"), F.col("name").alias("other"))
    played = (sides.join(others, "game_id").where("team_id <> other_id")
              .groupBy("local_day", "name", "other").agg(F.min("game_id").alias("game_id")))
    names = lambda code, name: named.select(F.col("team_code").alias(code), F.col("name").alias(name))
    planned = schedule.select(F.col("date").alias("local_day"), "team", "opponent").join(names("team", "name"), "team").join(names("opponent", "other"), "opponent")
    planned = planned.select("local_day", F.explode(F.array(F.struct("name", "other"), F.struct(F.col("other").alias("name"), F.col("name").alias("other")))).alias("p"))
    planned = planned.select("local_day", "p.*").distinct().withColumn("planned", F.lit(True))
    keyed = events.select("*", local_day(F.col("commence_time"), LEAGUE_ZONE).alias("local_day"), plain("home_team").alias("name"), plain("away_team").alias("other"))
    found = keyed.join(played, ["local_day", "name", "other"], "left").join(planned, ["local_day", "name", "other"], "left")
    status = F.when(F.col("game_id").isNotNull(), "played").when(F.col("planned"), "scheduled").otherwise("missing")
    return found.withColumn("status", status).select(*LINK_COLUMNS)


def event_game_link(spark: SparkSession, root: str) -> DataFrame:
    """Link odds events to games by teams and local day; events without a game are written as a table to look into."""
    franchises, store = read_table(spark, root, "franchises"), store_dir(spark, root)
    schedule = schedule_table(read_table(spark, root, "schedule_pages"), franchises, DEFAULT_RUN_DATE)
    links = linked_events(latest_events(read_table(spark, root, "odds_events")), team_games(read_table(spark, root, "team_logs")), schedule, franchises)
    overwrite(links, f"{store}/event_links")
    links = spark.read.parquet(f"{store}/event_links").select(*LINK_COLUMNS)
    overwrite(links.where("status = 'missing'"), f"{store}/missing_events")
    return links
