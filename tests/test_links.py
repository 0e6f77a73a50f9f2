"""Events, quotes and picks reach the right game: small inputs with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.functions.parsing import local_day
from courtline.plans.reports import best_bets
from courtline.plans.schedule import latest_events, linked_events
from courtline.plans.training import NEXT_GAME_COLUMNS, quotes_with_form
from courtline.schema import PLAYER_STATS

DAY = dt.date(2027, 1, 5)


def test_local_days_follow_summer_time_in_any_session_zone(spark):
    times = spark.createDataFrame([(x,) for x in ("2026-07-02T07:30:00Z", "2027-01-02T07:30:00Z", "2026-11-01T08:30:00Z", "2026-03-08T07:59:59Z", None)], "t string")
    instants = times.select(F.to_timestamp("t", "yyyy-MM-dd'T'HH:mm:ssX").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = [str(x[0]) for x in instants.select(local_day(F.col("t"), "America/Los_Angeles")).collect()]
            assert found == ["2026-07-02", "2027-01-01", "2026-11-01", "2026-03-07", "None"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_events_find_their_game_by_teams_and_local_day(spark):
    event = "struct<id:string,commence_time:string,home_team:string,away_team:string>"
    night, late = "2027-01-06T03:00:00Z", "2027-01-08T03:00:00Z"
    listings = spark.createDataFrame(
        [(dt.datetime(2027, 1, 4), [("moved", night, "Reds", "Blues"), ("played", night, "Reds", "Blues"), (None, night, "Reds", "Blues")]),
         (dt.datetime(2027, 1, 5), [("moved", late, "Reds", "Blues"), ("planned", late, "Greens", " BLUES"), ("turned", night, "blues ", "REDS"),
                                    ("stranger", night, "Reds", "Browns"), ("unreadable", "soon", "Reds", "Blues")])],
        f"fetched_at timestamp, events array<{event}>")
    games = spark.createDataFrame([("g2", DAY, 1), ("g2", DAY, 2), ("g1", DAY, 1), ("g1", DAY, 2), ("g3", DAY, 3)], "game_id string, game_date date, team_id long")
    schedule = spark.createDataFrame([("BLU", dt.date(2027, 1, 7), "GRE"), ("GRE", dt.date(2027, 1, 7), "BLU")], "team string, date date, opponent string")
    teams = spark.createDataFrame([(1, "RED", "Reds"), (2, "BLU", "Blues"), (3, "GRE", "Greens")], "team_id long, team_code string, team_name string")
    found = linked_events(latest_events(listings), games, schedule, teams).collect()
    assert {x.event_id: (x.game_id, x.status) for x in found} == {
        "played": ("g1", "played"), "turned": ("g1", "played"), "planned": (None, "scheduled"),
        "moved": (None, "missing"), "stranger": (None, "missing"), "unreadable": (None, "missing")}
    assert len(found) == 6 and {x.event_id: x.local_day for x in found}["unreadable"] is None


def player_games(spark, rows):
    """Rows of (player_id, name_key, game_id, day of January, points); every other statistic is 1."""
    stats = ", ".join(f"{s} double" for s in PLAYER_STATS)
    return spark.createDataFrame(
        [(p, name, game, dt.date(2027, 1, day), 2026, *[float(pts) if s == "pts" else 1.0 for s in PLAYER_STATS]) for p, name, game, day, pts in rows],
        f"player_id long, name_key string, game_id string, game_date date, season_start_year int, {stats}")


def test_quotes_get_the_form_before_their_game(spark):
    games = player_games(spark, [(1, "a", "g1", 1, 10), (1, "a", "g2", 2, 20), (1, "a", "g3", 3, 30), (1, "a", "g4", 4, 99), (2, "b", "h1", 4, 5),
                                 (3, "c", "k1", 3, 5), (3, "c", "k2", 4, 5), (3, "c", "k3", 4, 5)])
    quote = lambda name, game, player, day: (name, dt.date(2027, 1, day), game, player, 20.5, -110, -110, 1)
    labelled = spark.createDataFrame(
        [quote("a", "g4", 1, 4), quote("a", "g2", 1, 2), quote("a", "g1", 1, 1), quote("b", "h1", 2, 4), quote("c", "k2", 3, 4), quote("c", "k3", 3, 4)],
        "name_key string, quote_day date, game_id string, player_id long, point double, over_price int, under_price int, over int")
    rows = quotes_with_form(labelled, games)
    found = {x.game_id: x for x in rows.collect()}
    assert rows.columns == NEXT_GAME_COLUMNS and set(found) == {"g4", "g2"}  # no first games, no days with two games
    assert (found["g4"].form_game_id, found["g4"].pts_three_gm_form, found["g4"].pts_season_form) == ("g3", 20.0, 20.0)
    assert (found["g2"].form_game_id, found["g2"].pts_three_gm_form, found["g2"].pts_season_form) == ("g1", None, 10.0)


def test_best_bet_needs_a_single_game_that_day(spark):
    games = player_games(spark, [(1, "a", "g1", 5, 10), (2, "b", "g1", 5, 10), (2, "b", "g2", 5, 30)])
    at = lambda hour: dt.datetime(2027, 1, 5, hour)
    picks = spark.createDataFrame(
        [("points", "A", 12.5, -120, 100, at(9), "Under", 0.35), ("points", "A", 9.5, 150, -170, at(8), "Over", 0.62),
         ("points", "A", 9.5, 150, -170, at(11), "No Bet Recommendation", 0.9), ("points", "B", 12.5, -110, -110, at(9), "Over", 0.7)],
        "market string, player string, line double, over_price long, under_price long, quoted_at timestamp_ntz, recommendation string, proba double")
    names = spark.createDataFrame([("A", "A", "a"), ("B", "B", "b")], "raw_name string, clean_name string, name_key string")
    found = best_bets(picks, games, names).collect()
    assert [(x.player, x.recommendation, x.result, x.actual, x.profit, x.risk) for x in found] == [("a", "Over", "Over", 10, 150.0, 150.0)]
