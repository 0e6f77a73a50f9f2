"""Corrected statistics and the picks that they turn, worked out by hand."""

import datetime as dt

from courtline.plans.corrections import corrected_stats, graded_lines, turned_picks
from courtline.schema import BOX_SCORE_FIELDS

DAY = dt.date(2027, 1, 5)


def player(person, **changed):
    """A made-up box-score entry: ten minutes and one of everything but what ``changed`` says."""
    values = {field: "10:00" if field == "minutes" else 1.0 if "Percentage" in field or field == "plusMinusPoints" else 1 for field, _ in BOX_SCORE_FIELDS}
    return {"personId": person, "firstName": "A", "familyName": str(person), "statistics": values | changed}


def test_first_and_last_payload_are_compared(spark, tiny):
    schema = spark.read.parquet(f"{tiny}/box_scores.parquet").schema
    at = lambda hour: dt.datetime(2027, 1, 6, hour)
    game = lambda key, hour, *players, team="AAA", day=DAY: {
        "game_id": key, "game_date": day, "fetched_at": at(hour),
        "box_score": {"homeTeam": {"teamTricode": team, "players": list(players)}, "awayTeam": {"teamTricode": "BBB", "players": None}}}
    rows = [game("changed", 1, player(1, reboundsTotal=6), player(2)), game("changed", 2, player(1, reboundsTotal=50), player(2)),
            game("changed", 3, player(1, reboundsTotal=7, minutes="10:30"), player(2), day=dt.date(2027, 1, 4)),
            game("once", 1, player(1, points=9)), game("same", 1, player(1)), game("same", 2, player(1), team="CCC"),
            game("absent", 1, player(1)), game("absent", 2, player(1), player(3, minutes=""))]
    found = corrected_stats(spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema)).collect()
    changed = {x.stat: (x.player_id, str(x.game_date), x.old_value, x.new_value) for x in found if x.game_id == "changed"}
    assert changed == {"reb": (1, "2027-01-04", 6.0, 7.0), "min": (1, "2027-01-04", 10.0, 10.5)}
    others = [x for x in found if x.game_id != "changed"]
    # the player whom only the later payload lists did not play: no minutes on either side
    assert len(others) == len(BOX_SCORE_FIELDS) - 1 and all((x.game_id, x.player_id, x.old_value) == ("absent", 3, None) for x in others)


def test_lines_reach_the_player_game_and_statistic(spark):
    picks = spark.createDataFrame([("threes_made", "a", DAY, 2.5), ("points", "a", DAY, 20.5), ("points", "b", DAY, 9.5)],
                                  "market string, name_key string, pick_day date, line double")
    games = spark.createDataFrame([("a", DAY, "g", 1), ("b", dt.date(2027, 1, 4), "f", 2)], "name_key string, game_date date, game_id string, player_id long")
    assert sorted(map(tuple, graded_lines(picks, games).collect())) == [("g", 1, "fgthree_m", 2.5), ("g", 1, "pts", 20.5)]


def test_picks_turn_where_the_line_lies_between(spark):
    corrections = spark.createDataFrame(
        [("g", 1, "reb", DAY, 6.0, 7.0), ("g", 1, "pts", DAY, 6.0, 7.0), ("g", 2, "reb", DAY, None, 7.0), ("g", 3, "reb", DAY, 7.0, None)],
        "game_id string, player_id long, stat string, game_date date, old_value double, new_value double")
    lines = spark.createDataFrame([("g", 1, "reb", 6.5), ("g", 1, "reb", 7.0), ("g", 1, "reb", 7.5), ("g", 1, "reb", 6.0), ("g", 2, "reb", 6.5)],
                                  "game_id string, player_id long, stat string, line double")
    found = {(x.player_id, x.stat): x.picks_turned for x in turned_picks(corrections, lines).collect()}
    assert found == {(1, "reb"): 2, (1, "pts"): 0, (2, "reb"): 0, (3, "reb"): 0}
