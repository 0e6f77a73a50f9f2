"""Global row positions in a total order, without a single-partition sort.

A global ``row_number()`` forces every row through one task.  Instead the
position of a row is the number of rows before it, built level by level from
the order columns: the count of rows in earlier first-level groups (a window
over the distinct first-level values, such as days, which stays small), plus
the count in earlier second-level groups within the same first-level group,
and so on, plus the row's number inside its last-level group.  All counts are
aggregations and windows partitioned by a key prefix, so the work spreads
over the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[str], out_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which must be a total order)."""
    if len(order) == 1:
        counts = df.groupBy(order[0]).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(order[0], F.coalesce(F.sum("_c").over(w), F.lit(0)).alias(out_col))
        return df.join(offsets, order[0])
    result = df
    offset_cols = []
    for level in range(1, len(order)):
        prefix, key = order[:level - 1], order[level - 1]
        counts = df.groupBy(*order[:level]).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*prefix).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        name = f"_off{level}"
        offsets = counts.select(*order[:level], F.coalesce(F.sum("_c").over(w), F.lit(0)).alias(name))
        result = result.join(offsets, order[:level])
        offset_cols.append(name)
    inner = Window.partitionBy(*order[:-1]).orderBy(order[-1])
    result = result.withColumn("_inner", F.row_number().over(inner) - 1)
    total = F.col("_inner")
    for name in offset_cols:
        total = total + F.col(name)
    return result.withColumn(out_col, total.cast("long")).drop("_inner", *offset_cols)


def row_at(df: DataFrame, order: list[str], position: int) -> dict | None:
    """The ``order`` columns of the row at a 0-based position, or None behind the last row.

    Each column's values are counted only among the rows that share those found before, so no rows are put in order.
    """
    found = {}
    for name in order:
        counts = df.groupBy(name).agg(F.count(F.lit(1)).alias("_c"))
        earlier = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
        row = counts.where((F.col("_before") <= position) & (F.col("_before") + F.col("_c") > position)).first()
        if row is None:
            return None
        found[name] = row[name]
        position -= row["_before"]
        df = df.where(F.col(name).eqNullSafe(F.lit(row[name])))
    return found


def train_size(n: int, train_share: float = 0.8) -> int:
    """How many of ``n`` rows ``holdout_by_position`` trains on, without counting them."""
    return math.floor(train_share * n)


def holdout_by_position(positioned: DataFrame, n: int, train_share: float = 0.8,
                        position_col: str = "position") -> DataFrame:
    """Split 'train' for positions below floor(train_share * n), else 'test'."""
    return positioned.withColumn("split", F.when(F.col(position_col) < train_size(n, train_share), "train").otherwise("test"))


def walk_forward(positioned: DataFrame, n: int, folds: int = 5, position_col: str = "position") -> DataFrame:
    """Expanding walk-forward folds: fold i tests [n-(k-i)t, n-(k-i-1)t) with t = n // (k+1), trains below.

    One row per (fold, row) in either role; rows in neither role are absent.
    """
    t = n // (folds + 1)
    exploded = positioned.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    start = F.lit(n) - (F.lit(folds) - F.col("fold")) * t
    end = start + t
    pos = F.col(position_col)
    role = F.when((pos >= start) & (pos < end), "test").when(pos < start, "train")
    return exploded.withColumn("role", role).where(F.col("role").isNotNull())


def contiguous_folds(positioned: DataFrame, m: int, folds: int = 5, position_col: str = "position") -> DataFrame:
    """Contiguous folds over positions 0..m-1; the first m mod k folds get one extra row."""
    q, r = divmod(m, folds)
    pos = F.col(position_col)
    big = r * (q + 1)
    fold = F.when(pos < big, F.floor(pos / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((pos - F.lit(big)) / F.lit(max(q, 1))))
    return positioned.withColumn("fold", fold.cast("int"))
