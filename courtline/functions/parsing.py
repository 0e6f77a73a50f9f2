"""Parsing rules for feed text: minutes, prices, seasons, schedule dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_MINUS = "−"


def parse_minutes(col: Column) -> Column:
    """'M:SS' or 'M.000000:SS' to M + SS/60; empty, null or colon-less text to null."""
    text = F.replace(F.trim(col), F.lit(".000000"), F.lit(""))
    minutes = F.split_part(text, F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.split_part(text, F.lit(":"), F.lit(2)).try_cast("double")
    return F.when(text.contains(":"), minutes + seconds / F.lit(60.0))


def parse_price(col: Column) -> Column:
    """American price text to a whole number.

    Trimmed; the Unicode minus becomes '-'; '+' is dropped; 'EVEN', empty or
    any other text gives null.
    """
    text = F.replace(F.replace(F.trim(col), F.lit(UNICODE_MINUS), F.lit("-")), F.lit("+"), F.lit(""))
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def season_start_year(date_col: Column) -> Column:
    """Season of a game date: seasons start in October."""
    return F.when(F.month(date_col) >= 10, F.year(date_col)).otherwise(F.year(date_col) - 1).cast("int")


def season_label(start_year: Column) -> Column:
    """'YYYY-YYYY' label of a season start year."""
    return F.format_string("%d-%d", start_year, start_year + 1)


def schedule_date(text: Column, season: Column) -> Column:
    """'Tue, Oct 21' to a date; October onwards falls in ``season``, earlier months in the next year.

    Text that does not parse (such as 'TBD' or a header cell) gives null.
    """
    parts = F.regexp_extract(F.trim(text), r"^[A-Za-z]{3},\s+([A-Za-z]{3})\s+(\d{1,2})$", 0)
    month_name = F.regexp_extract(F.trim(text), r"^[A-Za-z]{3},\s+([A-Za-z]{3})\s+(\d{1,2})$", 1)
    day = F.regexp_extract(F.trim(text), r"^[A-Za-z]{3},\s+([A-Za-z]{3})\s+(\d{1,2})$", 2)
    probe = F.try_to_timestamp(F.concat(F.lit("2000 "), month_name, F.lit(" 1")), F.lit("yyyy MMM d"))
    month = F.month(probe)
    year = F.when(month >= 10, season).otherwise(season + 1)
    iso = F.format_string("%04d-%02d-%02d", year, month, day.try_cast("int"))
    return F.when(parts != "", F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))))


def format_minutes(col: Column) -> Column:
    """Decimal minutes to 'M:SS'; seconds rounded half to even, 60 seconds carried."""
    whole = F.floor(col)
    seconds = F.bround((col - whole) * 60.0, 0)
    carry = seconds >= 60
    minutes_out = F.when(carry, whole + 1).otherwise(whole).cast("long")
    seconds_out = F.when(carry, F.lit(0)).otherwise(seconds).cast("long")
    return F.when(col.isNotNull(), F.format_string("%d:%02d", minutes_out, seconds_out))


def run_day_window_utc(day: str) -> tuple[Column, Column]:
    """[day 07:00 UTC, day+1 07:00 UTC) as instants, independent of the session zone."""
    start = F.to_timestamp(F.lit(f"{day}T07:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssX")
    end = start + F.expr("INTERVAL 1 DAY")
    return start, end


def local_day(instant: Column, zone: str) -> Column:
    """Calendar day of an instant in a named zone, summer time included, whatever the session's zone is."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = start + F.make_dt_interval(secs=F.unix_seconds(instant))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def parse_utc_instant(col: Column) -> Column:
    """ISO text ending in 'Z' (or an offset) to an instant."""
    return F.coalesce(
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )
