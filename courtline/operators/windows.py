"""Per-entity history windows over a panel of events.

Every window is partitioned by the entity (player or team) and ordered by an
explicit total order, so results never depend on input order or
partitioning.  Windows of one entity share one shuffle; season windows
partition by (entity, season), which the entity's hash partitioning already
satisfies, so they add a sort but no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entity_window(entity: str, order: list[str]):
    return Window.partitionBy(entity).orderBy(*order)


def prior_features(df: DataFrame, entity: str, order: list[str], season_col: str,
                   stats: list[str], n: int = 3) -> DataFrame:
    """Leakage-free history features per statistic ``f``.

    - ``f_three_gm_avg``: mean of the ``n`` previous events (current excluded),
      null with fewer; crosses seasons.
    - ``f_season``: mean over earlier events of the same season, null if none.
    - ``f_momentum``: ``f_season - f_three_gm_avg``.
    """
    w = entity_window(entity, order)
    prev = w.rowsBetween(-n, -1)
    season = Window.partitionBy(entity, season_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    cols = []
    for f in stats:
        three = F.when(F.count(f).over(prev) == n, F.avg(f).over(prev))
        cols += [three.alias(f"{f}_three_gm_avg"), F.avg(f).over(season).alias(f"{f}_season")]
    out = df.select("*", *cols)
    return out.withColumns({f"{f}_momentum": F.col(f"{f}_season") - F.col(f"{f}_three_gm_avg") for f in stats})


def form_features(df: DataFrame, entity: str, order: list[str], season_col: str,
                  stats: list[str], n: int = 3, suffix: str = "form") -> DataFrame:
    """Features for the next event: the same means with the current event included.

    ``f_three_gm_form`` is the mean of this event and the ``n - 1`` before it
    (null with fewer than ``n`` so far); ``f_season_form`` the season mean up to
    and including this event.
    """
    w = entity_window(entity, order)
    recent = w.rowsBetween(-(n - 1), 0)
    season = Window.partitionBy(entity, season_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    cols = []
    for f in stats:
        cols.append(F.when(F.count(f).over(recent) == n, F.avg(f).over(recent)).alias(f"{f}_three_gm_{suffix}"))
    for f in stats:
        cols.append(F.avg(f).over(season).alias(f"{f}_season_{suffix}"))
    return df.select("*", *cols)


def capped_season_means(df: DataFrame, entity: str, order: list[str], season_col: str,
                        stats: list[str], cap: int = 5) -> DataFrame:
    """Season mean as a capped history computes it.

    Of the entity's ``cap`` previous events, the mean over those in the same
    season as the immediately previous event; null for a first event.  A season
    opener therefore carries the previous season.
    """
    season = Window.partitionBy(entity, season_col).orderBy(*order).rowsBetween(-(cap - 1), 0)
    w = entity_window(entity, order)
    staged = df.select("*", *[F.avg(f).over(season).alias(f"_capped_{f}") for f in stats])
    return staged.select(
        *df.columns, *[F.lag(f"_capped_{f}", 1).over(w).alias(f"{f}_season_capped") for f in stats])


def next_event(df: DataFrame, entity: str, order: list[str], cols: dict[str, str]) -> DataFrame:
    """Attach columns of the entity's following event (null on its last)."""
    w = entity_window(entity, order)
    return df.select("*", *[F.lead(src, 1).over(w).alias(dst) for src, dst in cols.items()])


def top_n_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int = 1,
                    rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows of each group by ``order``; Spark keeps only these per group before shuffling."""
    w = Window.partitionBy(*partition).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def without_repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Only the rows whose ``keys`` no other row has."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_rows", F.count(F.lit(1)).over(w)).where(F.col("_rows") == 1).drop("_rows")


def skip_first_n(df: DataFrame, partition: list[str], order: list[str], n: int = 3) -> DataFrame:
    """Drop the first ``n`` rows of each group (warm-up rows)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_seq", F.row_number().over(w)).where(F.col("_seq") > n).drop("_seq")


def melt(df: DataFrame, id_cols: list[str], items: list[str], name_col: str,
         value_cols: dict[str, str]) -> DataFrame:
    """Wide to long: one row per id and item.

    ``value_cols`` maps an output column to a template such as ``"{}_season"``
    that gives, for each item, the wide column holding its value.
    """
    structs = [
        F.struct(F.lit(item).alias(name_col),
                 *[F.col(tpl.format(item)).cast("double").alias(out) for out, tpl in value_cols.items()])
        for item in items
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))
