"""Join helpers.

Dimension-like inputs (name dictionaries, team lookups, per-game maxima) are
small next to the fact tables, but they still grow with the number of leagues
covered.  They are broadcast only after their row count has been checked
against a bound; above it the join falls back to a shuffle join, which is
always correct.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor, in rows (about 50-100 MB).
BROADCAST_ROW_LIMIT = 1_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is proven small.

    ``dim`` is persisted and counted first; if it holds at most ``max_rows``
    rows it is broadcast, otherwise Spark plans a shuffle join.
    """
    dim = dim.persist(StorageLevel.MEMORY_AND_DISK)
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def prior_event_id(events: DataFrame, anchors: DataFrame, entity: str, time_col: str,
                   id_col: str, out_col: str) -> DataFrame:
    """As-of join: for each anchor row, the id of the entity's latest event strictly earlier in time.

    ``events`` has ``entity, time_col, id_col`` (one id per entity and time
    value at most is assumed to win by the largest id); ``anchors`` has
    ``entity, time_col`` plus anything else.  Both sides are unioned and a
    running ``last(ignorenulls)`` over the entity's timeline picks the prior
    event, so the cost is one shuffle by entity instead of a join that grows
    as events times anchors.
    """
    from pyspark.sql import Window

    ev = events.select(
        F.col(entity), F.col(time_col), F.col(id_col).alias("_event_id"),
        F.lit(1).alias("_is_event"),
    )
    anchor_cols = [c for c in anchors.columns if c not in (entity, time_col)]
    an = anchors.select(
        F.col(entity), F.col(time_col), F.lit(None).cast("string").alias("_event_id"),
        F.lit(0).alias("_is_event"), F.struct(*anchor_cols).alias("_anchor"),
    )
    ev = ev.withColumn("_anchor", F.lit(None).cast(an.schema["_anchor"].dataType))
    both = ev.unionByName(an)
    # Anchors sort before events of the same time so only strictly earlier events count;
    # among events of one time the largest id comes last.
    w = (Window.partitionBy(entity)
         .orderBy(F.col(time_col), F.col("_is_event"), F.col("_event_id"))
         .rowsBetween(Window.unboundedPreceding, -1))
    marked = both.withColumn(out_col, F.last("_event_id", ignorenulls=True).over(w))
    out = marked.where(F.col("_is_event") == 0)
    return out.select(entity, time_col, "_anchor.*", out_col)
