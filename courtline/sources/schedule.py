"""Saved team schedule pages to schedule rows.

The pages are not well-formed XML, so rows and cells are cut out with regular
expressions: the ``tr`` elements of ``tbody.Table__TBODY``, the date in the
first cell, and in the second cell the home/away marker (first ``span``) and
the opponent (link text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.parsing import schedule_date

BODY = r'(?s)<tbody[^>]*class="Table__TBODY"[^>]*>(.*?)(?:</tbody>|$)'
ROW = r"(?s)<tr[^>]*>(.*?)</tr>"
CELL = r"(?s)<td[^>]*>(.*?)</td>"
TAG = r"<[^>]*>"
SPAN = r"(?s)<span[^>]*>(.*?)</span>"
LINK = r"(?s)<a[^>]*>(.*?)</a>"


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each team's page with the greatest ``fetched_at``."""
    w = Window.partitionBy("team").orderBy(F.desc("fetched_at"))
    return pages.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def schedule_rows(pages: DataFrame) -> DataFrame:
    """Raw schedule rows: site team code, parsed date, marker text and opponent site code."""
    body = F.regexp_extract(F.col("html"), BODY, 1)
    rows = latest_pages(pages).select(
        "team", "season", "fetched_at",
        F.posexplode(F.regexp_extract_all(body, F.lit(ROW), F.lit(1))).alias("pos", "row"),
    ).where(F.col("pos") >= 2)
    cells = F.regexp_extract_all(F.col("row"), F.lit(CELL), F.lit(1))
    first = F.trim(F.regexp_replace(F.get(cells, 0), TAG, ""))
    second = F.coalesce(F.get(cells, 1), F.lit(""))
    parsed = rows.select(
        "team", "fetched_at", first.alias("date_text"),
        schedule_date(first, F.col("season")).alias("date"),
        F.trim(F.regexp_replace(F.regexp_extract(second, SPAN, 1), TAG, "")).alias("marker"),
        F.trim(F.regexp_replace(F.regexp_extract(second, LINK, 1), TAG, "")).alias("opponent"),
    )
    return parsed.where((F.col("date_text") != "DATE") & F.col("date").isNotNull())


def schedule_table(pages: DataFrame, franchises: DataFrame, run_date: str) -> DataFrame:
    """Schedule of each team: date, opponent (standard codes) and home, away and played flags."""
    rows = schedule_rows(pages)
    codes = franchises.select(F.col("site_code"), F.col("team_code"))
    team_map = codes.select(F.col("site_code").alias("_ts"), F.col("team_code").alias("_tc"))
    opp_map = codes.select(F.col("site_code").alias("_os"), F.col("team_code").alias("_oc"))
    mapped = rows.join(team_map, rows["team"] == F.col("_ts"), "left")
    mapped = mapped.join(opp_map, mapped["opponent"] == F.col("_os"), "left")
    away = F.col("marker").contains("@")
    return mapped.select(
        F.coalesce("_tc", "team").alias("team"),
        F.col("date"),
        F.coalesce("_oc", "opponent").alias("opponent"),
        F.col("fetched_at").alias("scrape_date"),
        F.when(away, 0).otherwise(1).alias("home"),
        F.when(away, 1).otherwise(0).alias("away"),
        F.when(F.col("date") <= F.to_date(F.lit(run_date)), 1).otherwise(0).alias("game_played"),
    )
