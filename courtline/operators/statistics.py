"""Distributed statistics over long (key, variable, value) tables.

Quantile edges, decile binning and binned mutual information are all
expressed as aggregations and windows partitioned by the variable, so the
work spreads over variables and over the rows of each variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECILES = [k / 10 for k in range(1, 10)]
#: Equal parts of a variable's range, in which exact quantiles are looked for.
CELLS = 4096


def exact_quantile_edges(long: DataFrame, var: str = "feature", value: str = "value",
                         probs: list[float] = DECILES) -> DataFrame:
    """Exact lower quantiles per variable: the value at 0-based rank floor((n - 1) p).

    The range of each variable is cut into equal cells, whose rows are counted; then only the values in
    cells that hold a wanted rank are told apart.  So neither rows nor most values move between tasks,
    at the price of three passes over ``long``.  Returns ``var, k, edge`` with k = 1..len(probs).
    """
    rows = long.where(F.col(value).isNotNull()).select(var, F.col(value).cast("double").alias(value))
    finite = F.when(F.abs(value) < float("inf"), F.col(value))
    ends = rows.groupBy(var).agg(F.min(finite).alias("_low"), F.max(finite).alias("_high"))
    # halved, since the width of the range may be too large for a double
    share = F.try_divide(F.col(value) / 2 - F.col("_low") / 2, F.col("_high") / 2 - F.col("_low") / 2)
    cell = F.when(F.col(value) <= F.col("_low"), 0).when(F.col(value) >= F.col("_high"), CELLS).otherwise(
        F.least(F.floor(share * CELLS), F.lit(CELLS - 1)))
    placed = rows.join(F.broadcast(ends), var).select(var, value, F.coalesce(cell, F.lit(0)).cast("int").alias("_cell"))
    counts = placed.groupBy(var, "_cell").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(var).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(var, "_cell", "_c", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(Window.partitionBy(var)).alias("_n"))
    ranks = cum.select(
        var, "_cell", "_cum", (F.col("_cum") - F.col("_c")).alias("_before"),
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("k"), F.expr(f"(_n - 1) * {round(p * 1000)}L div 1000").alias("r"))
                           for i, p in enumerate(probs)])),
    )
    # The cell or value holding rank r is the one whose cumulative count first exceeds r.
    hit = ranks.where((F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_cum")))
    wanted = hit.groupBy(var, "_cell").agg(F.collect_list(F.struct("k", (F.col("r") - F.col("_before")).alias("r"))).alias("_wanted"))
    near = placed.join(F.broadcast(wanted.select(var, "_cell")), [var, "_cell"], "left_semi")
    values = near.groupBy(var, "_cell", value).agg(F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(var, "_cell").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = values.withColumn("_cum", F.sum("_c").over(within)).join(F.broadcast(wanted), [var, "_cell"])
    found = summed.select(var, value, "_cum", F.inline("_wanted")).where(F.col("r") < F.col("_cum"))
    return found.groupBy(var, "k").agg(F.min(value).alias("edge"))


def approx_quantile_edges(long: DataFrame, var: str = "feature", value: str = "value",
                          probs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per variable (rank error about n / accuracy), one pass, no sort."""
    agg = long.where(F.col(value).isNotNull()).groupBy(var).agg(
        F.percentile_approx(value, probs, accuracy).alias("_edges"))
    return agg.select(var, F.posexplode("_edges").alias("_i", "edge")).select(
        var, (F.col("_i") + 1).alias("k"), "edge")


def binned(long: DataFrame, edges: DataFrame, var: str = "feature", value: str = "value",
           out: str = "bin") -> DataFrame:
    """Bin of each value: the number of its variable's edges strictly below it.

    The edges table has one row per variable and edge (nine per variable), so
    it is bounded by the number of variables and broadcast.
    """
    lists = edges.groupBy(var).agg(F.collect_list("edge").alias("_edges"))
    joined = long.join(F.broadcast(lists), var)
    return joined.withColumn(out, F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")


def mutual_information(pairs: DataFrame, var: str = "feature", x: str = "bin", y: str = "ybin") -> DataFrame:
    """Mutual information (natural log) between binned x and y, per variable.

    ``sum p(x,y) ln(p(x,y) / (p(x) p(y)))`` from joint and marginal counts,
    rounded to 12 places so that equal features tie whatever the order of the sum.
    """
    joint = pairs.groupBy(var, x, y).agg(F.count(F.lit(1)).alias("_nxy"))
    wx = Window.partitionBy(var, x)
    wy = Window.partitionBy(var, y)
    wn = Window.partitionBy(var)
    terms = joint.select(
        var, "_nxy", F.sum("_nxy").over(wx).alias("_nx"), F.sum("_nxy").over(wy).alias("_ny"),
        F.sum("_nxy").over(wn).alias("_n"),
    )
    term = (F.col("_nxy") / F.col("_n")) * F.log(
        (F.col("_nxy") * F.col("_n")) / (F.col("_nx") * F.col("_ny")))
    return terms.groupBy(var).agg(F.round(F.sum(term), 12).alias("mi"))


def feature_means(long: DataFrame, var: str = "feature", value: str = "value") -> DataFrame:
    return long.groupBy(var).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))
