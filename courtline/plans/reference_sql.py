"""Reference SQL (DuckDB dialect) of shared inputs, used to check the Spark jobs.

Each constant is a list of common table expressions that the per-query
reference SQL beside each job builds on.  The tables are views named as the
landed tables.
"""

# Played player-games of the latest payload per game, with name keys.
PLAYED_PLAYER_GAMES_CTES = """
aliases AS (SELECT alias, min(canonical) AS canonical FROM name_aliases GROUP BY alias),
payloads AS (
  SELECT game_id, game_date, fetched_at, box_score,
         max(fetched_at) OVER (PARTITION BY game_id) AS latest
  FROM box_scores),
sides AS (
  SELECT game_id, game_date, box_score.homeTeam.teamTricode AS team, box_score.homeTeam.players AS players
  FROM payloads WHERE fetched_at = latest
  UNION ALL
  SELECT game_id, game_date, box_score.awayTeam.teamTricode AS team, box_score.awayTeam.players AS players
  FROM payloads WHERE fetched_at = latest),
player_rows AS (SELECT game_id, game_date, team, unnest(players) AS p FROM sides),
flat AS (
  SELECT game_id, game_date, team, p.personId AS player_id,
         p.firstName || ' ' || p.familyName AS raw_name,
         CASE WHEN contains(replace(trim(p.statistics.minutes), '.000000', ''), ':') THEN
           TRY_CAST(split_part(replace(trim(p.statistics.minutes), '.000000', ''), ':', 1) AS DOUBLE)
           + TRY_CAST(split_part(replace(trim(p.statistics.minutes), '.000000', ''), ':', 2) AS DOUBLE) / 60.0
         END AS min,
         p.statistics.fieldGoalsMade AS fgm, p.statistics.fieldGoalsAttempted AS fga,
         p.statistics.fieldGoalsPercentage AS fg_pct, p.statistics.threePointersMade AS fgthree_m,
         p.statistics.threePointersAttempted AS fgthree_a, p.statistics.threePointersPercentage AS fgthree__pct,
         p.statistics.freeThrowsMade AS ftm, p.statistics.freeThrowsAttempted AS fta,
         p.statistics.freeThrowsPercentage AS ft_pct, p.statistics.reboundsOffensive AS oreb,
         p.statistics.reboundsDefensive AS dreb, p.statistics.reboundsTotal AS reb, p.statistics.assists AS ast,
         p.statistics.steals AS stl, p.statistics.blocks AS blk, p.statistics.turnovers AS turnovers,
         p.statistics.foulsPersonal AS pf, p.statistics.points AS pts, p.statistics.plusMinusPoints AS plus_minus
  FROM player_rows),
dedup AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY team, raw_name) = 1),
played AS (
  SELECT d.*, coalesce(a.canonical, strip_accents(replace(trim(lower(d.raw_name)), '.', ''))) AS name_key,
         CAST(CASE WHEN month(game_date) >= 10 THEN year(game_date) ELSE year(game_date) - 1 END AS INTEGER)
           AS season_start_year
  FROM dedup d
  LEFT JOIN aliases a ON a.alias = strip_accents(replace(trim(lower(d.raw_name)), '.', ''))
  WHERE min IS NOT NULL AND fgm IS NOT NULL AND fga IS NOT NULL AND fg_pct IS NOT NULL
    AND fgthree_m IS NOT NULL AND fgthree_a IS NOT NULL AND fgthree__pct IS NOT NULL AND ftm IS NOT NULL
    AND fta IS NOT NULL AND ft_pct IS NOT NULL AND oreb IS NOT NULL AND dreb IS NOT NULL AND reb IS NOT NULL
    AND ast IS NOT NULL AND stl IS NOT NULL AND blk IS NOT NULL AND turnovers IS NOT NULL AND pf IS NOT NULL
    AND pts IS NOT NULL AND plus_minus IS NOT NULL),
keyed_games AS (
  SELECT * FROM played
  QUALIFY min(player_id) OVER (PARTITION BY name_key, game_date)
        = max(player_id) OVER (PARTITION BY name_key, game_date))
"""

# Quotes folded from the outcome rows, and the closing quote per market, name key and day.
CLOSING_QUOTES_CTES = """
outcome_rows AS (
  SELECT q.event_id, q.bookmaker, q.market, trim(q.player) AS player, q.point, q.fetched_at,
         lower(trim(q.side)) AS side_norm,
         CASE WHEN regexp_full_match(replace(replace(trim(q.price), '−', '-'), '+', ''), '-?[0-9]+')
              THEN TRY_CAST(replace(replace(trim(q.price), '−', '-'), '+', '') AS INTEGER) END AS price_value,
         coalesce(a.canonical, strip_accents(replace(trim(lower(q.player)), '.', ''))) AS name_key
  FROM prop_quotes q
  LEFT JOIN aliases a ON a.alias = strip_accents(replace(trim(lower(q.player)), '.', ''))
  WHERE lower(trim(q.side)) IN ('over', 'under') AND q.point IS NOT NULL),
folded AS (
  SELECT event_id, bookmaker, market, player, point, fetched_at, name_key,
         min(CASE WHEN side_norm = 'over' THEN price_value END) AS over_min,
         max(CASE WHEN side_norm = 'over' THEN price_value END) AS over_max,
         min(CASE WHEN side_norm = 'under' THEN price_value END) AS under_min,
         max(CASE WHEN side_norm = 'under' THEN price_value END) AS under_max
  FROM outcome_rows
  GROUP BY event_id, bookmaker, market, player, point, fetched_at, name_key),
quotes AS (
  SELECT event_id, bookmaker, market, player, point, fetched_at, name_key,
         over_min AS over_price, under_min AS under_price, CAST(fetched_at AS DATE) AS quote_day
  FROM folded
  WHERE (over_min = over_max OR over_min IS NULL) AND (under_min = under_max OR under_min IS NULL)),
closing AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY market, name_key, quote_day
                             ORDER BY fetched_at DESC, bookmaker, point, player) = 1)
"""

# Latest actionable pick per market, name key and day, graded against that day's game.
SETTLED_PICKS_CTES = """
picks AS (
  SELECT p.*, coalesce(a.canonical, strip_accents(replace(trim(lower(p.player)), '.', ''))) AS name_key,
         CAST(p.quoted_at AS DATE) AS pick_day
  FROM pick_log p LEFT JOIN aliases a ON a.alias = strip_accents(replace(trim(lower(p.player)), '.', ''))
  WHERE p.recommendation IN ('Over', 'Under')),
latest_picks AS (
  SELECT * FROM picks
  QUALIFY row_number() OVER (PARTITION BY market, name_key, pick_day ORDER BY quoted_at DESC) = 1),
graded AS (
  SELECT l.market, l.name_key AS player, l.line,
         CASE l.market WHEN 'points' THEN g.pts WHEN 'rebounds' THEN g.reb
                       WHEN 'assists' THEN g.ast WHEN 'threes_made' THEN g.fgthree_m END AS actual,
         g.game_date, l.recommendation, l.proba, l.quoted_at, l.over_price, l.under_price
  FROM latest_picks l JOIN keyed_games g ON g.name_key = l.name_key AND g.game_date = l.pick_day),
settled AS (
  SELECT market, player, line, actual, game_date,
         CASE WHEN line > actual THEN 'Under' ELSE 'Over' END AS result,
         recommendation, proba, quoted_at, over_price, under_price
  FROM graded WHERE actual IS NOT NULL)
"""

# Display name of a name key: words capitalised, generational suffixes upper-case.
DISPLAY_NAME_SQL = (
    "array_to_string(list_transform(list_filter(string_split({key}, ' '), lambda w: w <> ''), "
    "lambda w: CASE WHEN w IN ('ii', 'iii', 'iv') THEN upper(w) ELSE upper(left(w, 1)) || lower(substr(w, 2)) END), ' ')"
)

