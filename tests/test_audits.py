"""Audits on small inputs with results worked out by hand."""

import datetime as dt

from courtline.plans.audits import audited_bets, calibration_bands, game_gaps

DAY = dt.date(2027, 1, 5)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2027, 1, 5, hour)


def test_best_price_counts_only_offers_that_still_stand(spark):
    bets = spark.createDataFrame(
        [("points", "a b", DAY, "Over", 20.5, at(12), -115, -105), ("points", "c d", DAY, "Under", 8.5, at(12), None, None)],
        "market string, name_key string, pick_day date, recommendation string, line double, quoted_at timestamp_ntz, over_price long, under_price long")
    quote = lambda book, point, over, hour: ("e", book, "player_points", "A B", "a b", point, over, -110, at(hour), DAY)
    quotes = spark.createDataFrame(
        [quote("early", 20.5, 150, 9), quote("early", 21.5, 120, 11),  # has moved its line since
         quote("zeta", 20.5, -105, 10), quote("beta", 20.5, -105, 11), quote("beta", 19.5, 200, 11),
         quote("stranger", 20.5, 300, 11), quote("zeta", 22.5, 100, 13)],
        "event_id string, bookmaker string, market string, player string, name_key string, point double, over_price int, under_price int, fetched_at timestamp_ntz, quote_day date")
    books = spark.createDataFrame([("early",), ("zeta",), ("beta",)], "book_key string")
    found = {x.name_key: x for x in audited_bets(bets, quotes, books).collect()}
    one, other = found["a b"], found["c d"]
    assert (one.price, one.best_bookmaker, one.best_price, one.closing_line, one.line_gain, one.beat_close) == (-115, "beta", -105, 22.5, 2.0, True)
    assert (other.price, other.best_bookmaker, other.best_price, other.closing_line, other.beat_close) == (None,) * 5


def test_games_are_fetched_again_if_a_feed_lacks_or_contradicts_them(spark):
    stats = "team string, game_date date, pts long, reb long, ast long, fgthree_m long"
    schedule = spark.createDataFrame([("AAA", DAY), ("EEE", DAY), (None, DAY), ("AAA", dt.date(2027, 1, 10))], "team string, game_date date")
    logs = spark.createDataFrame([("AAA", DAY, 100, 40, 20, 9), ("BBB", DAY, 90, 41, 20, 9), ("CCC", DAY, 80, None, 20, 9)], stats)
    players = spark.createDataFrame([("AAA", DAY, 60, 20, 20, 9), ("AAA", DAY, 40, 20, None, 0), ("BBB", DAY, 91, 41, 20, 9),
                                     ("CCC", DAY, 80, 33, 20, 9), ("DDD", DAY, None, None, None, None)], stats)
    found = {x.team: x for x in game_gaps(schedule, logs, players, "2027-01-10").collect()}
    assert {team: x.refetch for team, x in found.items()} == {"AAA": False, "BBB": True, "CCC": False, "DDD": True, "EEE": True}
    assert (found["AAA"].on_schedule, found["BBB"].on_schedule) == (True, False)
    assert (found["AAA"].box_pts, found["AAA"].log_pts, found["DDD"].box_pts, found["EEE"].log_pts) == (100, 100, None, None)


def test_calibration_bands_begin_at_their_lower_edge(spark):
    picks = spark.createDataFrame(
        [("points", "a", DAY, 10.0, 0.3), ("points", "b", DAY, 20.0, 0.35), ("points", "c", DAY, 1.0, 1.0),
         ("points", "twice", DAY, 1.0, 0.3), ("points", "absent", DAY, 1.0, 0.3), ("blocks", "a", DAY, 1.0, 0.3)],
        "market string, name_key string, pick_day date, line double, proba double")
    games = spark.createDataFrame([("a", DAY, 10, 0, 0, 0), ("b", DAY, 21, 0, 0, 0), ("c", DAY, 5, 0, 0, 0), ("twice", DAY, 5, 0, 0, 0), ("twice", DAY, 6, 0, 0, 0)],
                                  "name_key string, game_date date, pts long, reb long, ast long, fgthree_m long")
    found = {x.band: x for x in calibration_bands(picks, games).collect()}
    assert {band: (x.picks, x.over_rate) for band, x in found.items()} == {3: (2, 0.5), 9: (1, 1.0)}
    assert abs(found[3].brier - (0.3**2 + 0.65**2) / 2) < 1e-12 and found[9].brier == 0
