"""Gradient-boosted trees over binned features, many fits at once, in one Spark stage.

Features are cut into bins where the rows lie, so that a task gets one byte for each feature and
can keep millions of rows.  A tree grows level by level from histograms of first and second
derivatives of the loss.  If the rows take more than one task, these run as a barrier stage and
add up their histograms with ``allGather``, so all of them take the same decisions.  Fits with
other settings, or on other parts of the rows, then grow side by side and share each of these exchanges.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Rows that one task holds, and fits that share an exchange.
ROWS_TOGETHER, FITS_TOGETHER = 8_000_000, 16
#: Bins of a feature, and the equal cells between its least and largest value that they are cut from.
BINS, CELLS = 64, 4_096
#: Rows that are added to histograms at once.
BLOCK = 2**15
FITTED = "fit int, base double, tested long, error double, spread double, tree array<int>, feature array<int>, threshold array<double>, child array<int>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class Setting:
    """How one fit grows its trees; ``max_depth`` -1 sets no limit.

    A ``forest`` is the mean of trees that each see their own random draw of the rows and, at each
    split, of the features; boosted trees draw features once for each tree.
    """

    trees: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = -1
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    seed: int = 42
    forest: bool = False


@dataclass(frozen=True)
class Fit:
    """A setting and the values of ``part`` whose rows it learns from (all, if None) and is tested on."""

    setting: Setting
    learn: frozenset[int] | None = None
    test: frozenset[int] = frozenset()


@dataclass
class BoostedTrees:
    """All nodes of all trees in a row; ``child`` is a node's left child (the right one follows), or 0 at a leaf."""

    base: float = 0.0
    tree: np.ndarray = field(default_factory=lambda: np.empty(0, "i4"))
    feature: np.ndarray = field(default_factory=lambda: np.empty(0, "i4"))
    threshold: np.ndarray = field(default_factory=lambda: np.empty(0))
    child: np.ndarray = field(default_factory=lambda: np.empty(0, "i4"))
    value: np.ndarray = field(default_factory=lambda: np.empty(0))
    gain: np.ndarray = field(default_factory=lambda: np.empty(0))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of features; null features count as 0."""
        x, total, every = np.nan_to_num(x), np.full(len(x), self.base), np.arange(len(x))
        for root in self.tree.tolist():
            node = np.full(len(x), root)
            while (inner := self.child[node] > 0).any():
                right = x[every, self.feature[node]] > self.threshold[node]
                node = np.where(inner, self.child[node] + right, node)
            total += self.value[node]
        return total

    def score(self, features: Column) -> Column:
        """``predict`` for an array column."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scored(x: pd.Series) -> pd.Series:
            return pd.Series(shared.value.predict(np.array(x.tolist(), float).reshape(len(x), -1)))

        return scored(features)

    def importance(self, features: int) -> np.ndarray:
        """Each feature's share of what all splits gained."""
        total = np.bincount(self.feature, weights=self.gain, minlength=features)
        return total / total.sum() if total.sum() else np.full(features, 1 / features)

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.base, *(x.tolist() for x in (self.tree, self.feature, self.threshold, self.child, self.value, self.gain)))
        spark.createDataFrame([row], STORED).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        return _trees(spark.read.schema(STORED).parquet(path).first())


STORED = "base double, " + FITTED[FITTED.index("tree "):]


def _trees(row) -> BoostedTrees:
    kinds = {"tree": "i4", "feature": "i4", "threshold": "f8", "child": "i4", "value": "f8", "gain": "f8"}
    return BoostedTrees(row["base"], **{name: np.array(row[name], kind) for name, kind in kinds.items()})


def fit_boosted_trees(rows: DataFrame, fits: Sequence[Fit], key: Sequence[str], loss: str = "squared") -> list[tuple[BoostedTrees, float | None]]:
    """Grow the trees of each of ``fits``; returns them with the R squared on their test rows (None without any).

    ``rows`` needs ``x`` (array of double; nulls count as 0), ``y``, ``weight``, ``part`` (int; see ``Fit``) and the
    columns of ``key``, which must tell rows apart: they fix the rows' order and so the
    result, whatever the layout of the table.  An empty table gives trees that say 0.  ``loss`` is ``squared``, or ``log`` for labels 0 and 1, whose
    trees add up to log odds.  Fits are shared out over the free cores, each group with all rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n, edges = table_edges(rows)
    if not n:
        return [(BoostedTrees(), None) for _ in fits]
    parts = min(cores, -(-n // ROWS_TOGETHER))
    groups = max(1, min(len(fits), cores // parts))
    # the longest fits are dealt first, so that all groups take about as long
    order = sorted(range(len(fits)), key=lambda k: (-fits[k].setting.trees, -len(fits[k].learn or range(99)), -fits[k].setting.num_leaves))
    place = F.col("group") * parts + F.pmod(F.xxhash64(*key), F.lit(parts))
    dealt = (binned(rows, edges, key).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("place", place.cast("int"))
             .repartitionById(groups * parts, "place").sortWithinPartitions(*key))

    def grow(batches: Iterator[pa.RecordBatch]):
        task = BarrierTaskContext.get() if parts > 1 else TaskContext.get()
        group, part = divmod(task.partitionId(), parts)
        held = [(np.frombuffer(b"".join(x.column("bins").to_pylist()), "u1").reshape(x.num_rows, -1).T, *(x.column(name).to_numpy() for name in ("y", "weight", "part")))
                for x in batches if x.num_rows]
        held = held or [(np.empty((len(edges), 0), "u1"), *[np.empty(0)] * 3)]
        table = Table(*(np.concatenate(x, axis=-1) for x in zip(*held)), part)
        del held
        add_up = (lambda local: sum(_exchanged(task, local)[group * parts : (group + 1) * parts])) if parts > 1 else (lambda local: local)
        own, together = order[group::groups], FITS_TOGETHER if parts > 1 else 1
        for start in range(0, len(own), together):
            some = own[start : start + together]
            done = side_by_side([_grow(table, edges, fits[k], loss) for k in some], add_up)
            for k, (trees, tested, error, spread) in zip(some, done if part == 0 else []):
                row = {"fit": k, "base": trees.base, "tested": tested, "error": error, "spread": spread} | {name: getattr(trees, name).tolist() for name in ("tree", "feature", "threshold", "child", "value", "gain")}
                yield pa.RecordBatch.from_pylist([row], schema=SCHEMA)

    chosen = dealt.select("bins", "y", "weight", "part")
    found = sorted(chosen.mapInArrow(grow, FITTED, barrier=parts > 1).collect(), key=lambda r: r.fit)
    return [(_trees(r), 1 - r.error / r.spread if r.tested and r.spread > 0 else None) for r in found]


KINDS = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64())}
SCHEMA = pa.schema([(name, KINDS[kind]) for name, kind in (x.split() for x in FITTED.split(", "))])


def _exchanged(task: BarrierTaskContext, local: np.ndarray) -> list[np.ndarray]:
    """The arrays of all tasks, in their order."""
    told = task.allGather(base64.b64encode(np.ascontiguousarray(local).tobytes()).decode())
    return [np.frombuffer(base64.b64decode(x), local.dtype).reshape(local.shape) for x in told]


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.nan_to_num(batch.column("x").flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(batch.num_rows, -1))


def table_edges(rows: DataFrame) -> tuple[int, list[np.ndarray]]:
    """The number of rows, and ``bin_edges`` of their features, from two passes over them."""

    def ends(batches):
        for x in batches:
            if x.num_rows:
                yield pa.RecordBatch.from_pydict({"n": [x.num_rows], "low": [_features(x).min(axis=0)], "high": [_features(x).max(axis=0)]})

    found = rows.select("x").mapInArrow(ends, "n long, low array<double>, high array<double>")
    total = found.select("n", F.posexplode(F.arrays_zip("low", "high")).alias("feature", "ends")).groupBy("feature").agg(
        F.sum("n").alias("n"), F.min("ends.low").alias("low"), F.max("ends.high").alias("high")).orderBy("feature").collect()
    if not total:
        return 0, []
    low, high = np.array([r.low for r in total]), np.array([r.high for r in total])

    def counted(batches):
        counts = np.zeros(len(low) * CELLS, "i8")
        for x in batches:
            counts += _cell_counts(_features(x), low, high)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.zeros(len(low) * CELLS, "i8")
    cells = rows.select("x").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total[0].n, _cut(counts, low, high)


def bin_edges(x: np.ndarray, gather: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Upper ends of each feature's bins but the last: about equally many rows in each, of all tasks' rows."""
    low, high = gather(x.min(axis=0)).min(axis=0), gather(x.max(axis=0)).max(axis=0)
    return _cut(gather(_cell_counts(x, low, high)).sum(axis=0), low, high)


def _step(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.where(high > low, (high - low) / CELLS, 1)


def _cell_counts(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    cell = np.minimum(((x - low) / _step(low, high)).astype("i8"), CELLS - 1) + np.arange(x.shape[1]) * CELLS
    return np.bincount(cell.reshape(-1), minlength=x.shape[1] * CELLS)


def _cut(counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    edges = []
    for own, start, size in zip(np.cumsum(counts.reshape(-1, CELLS), axis=1), low, _step(low, high)):
        cuts = np.unique(np.searchsorted(own, own[-1] * np.arange(1, BINS) / BINS))
        edges.append(start + (cuts[own[cuts] < own[-1]] + 1) * size)
    return edges


def binned(rows: DataFrame, edges: list[np.ndarray], key: Sequence[str]) -> DataFrame:
    """``key``, ``y``, ``weight`` and ``part`` of each row, and the bins of its features as bytes."""

    def cut(batches):
        for x in batches:
            flat = np.stack([np.searchsorted(e, v) for e, v in zip(edges, _features(x).T)], axis=1).astype("u1") if x.num_rows else np.empty((0, 1), "u1")
            yield pa.RecordBatch.from_arrays([*x.columns[:-1], pa.array([v.tobytes() for v in flat], pa.binary())], [*x.schema.names[:-1], "bins"])

    chosen = rows.select(*key, *(F.col(name).cast("double") for name in ("y", "weight", "part")), "x")
    return chosen.mapInArrow(cut, StructType([*chosen.schema.fields[:-1], StructField("bins", BinaryType())]))


@dataclass
class Table:
    """One task's rows: the bins (a row of them for each feature), labels, weights and parts; and the task's number."""

    bins: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    part: np.ndarray
    number: int


def histograms(bins: np.ndarray, members: list[np.ndarray], slopes: Sequence[np.ndarray]) -> np.ndarray:
    """For each node the sums of both derivatives and the numbers of rows, by feature and bin; ``members`` has the rows of each node.

    ``bins`` has a row of them for each row of the table, so that all features of a block are gathered and counted at
    once.  A row's number and slope are added as one double, whose upper bits count.  Where nodes have many rows, two
    features are counted together, by both of their bins.
    """
    width, total = bins.shape[1], np.zeros((len(members), 3, bins.shape[1], BINS))
    rows, node = np.concatenate(members), np.repeat(np.arange(len(members)), [len(x) for x in members])
    for start in range(0, len(rows), BLOCK):
        own, at = rows[start : start + BLOCK], node[start : start + BLOCK]
        first, nodes = at[0], at[-1] - at[0] + 1
        slope, bend = (s.take(own) for s in slopes)
        one = 2.0 ** (52 - len(own).bit_length())
        unit = np.abs(slope).sum() / (one / 4) or 1.0
        both = np.rint(slope / unit) + one
        there = total[first : first + nodes]
        paired = width - width % 2 if len(own) > BINS * BINS * nodes else 0
        at = (at - first) * BINS
        if paired:
            found, turned = np.empty((2, nodes, width, BINS)), np.ascontiguousarray(bins.take(own, axis=0).T)
            for f in range(0, paired, 2):
                slot = turned[f] * np.uint16(BINS) + turned[f + 1] + at * BINS
                for k, added in enumerate((both, bend)):
                    sums = np.bincount(slot, added, nodes * BINS * BINS).reshape(nodes, BINS, BINS)
                    found[k, :, f], found[k, :, f + 1] = sums.sum(axis=2), sums.sum(axis=1)
            for f in range(paired, width):
                for k, added in enumerate((both, bend)):
                    found[k, :, f] = np.bincount(turned[f] + at, added, nodes * BINS).reshape(nodes, BINS)
        else:
            slot = bins.take(own, axis=0) + np.arange(0, width * BINS, BINS, "u2")
            slot = (slot + (at * width)[:, None]).reshape(-1)
            found = [np.bincount(slot, np.repeat(added, width), nodes * width * BINS).reshape(nodes, width, BINS) for added in (both, bend)]
        count = np.rint(found[0] * (1 / one))
        there[:, 2] += count
        count *= one
        found[0] -= count
        found[0] *= unit
        there[:, 0] += found[0]
        there[:, 1] += found[1]
    return total


def best_cuts(held: Sequence[np.ndarray], sums: Sequence[np.ndarray], own: Setting, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each node gains by its best cut, where that is among all bins of all features, and the sums up to it.

    ``held`` has the nodes' histograms and ``sums`` their totals; ``allowed`` marks the features that a node may use.
    """
    few, ridge, nodes = max(1, own.min_child_samples), own.reg_lambda + 1e-12, len(held)
    gains, best, lefts = np.empty(nodes), np.empty(nodes, int), np.empty((nodes, 3))
    left, (gain, right, bend) = np.empty(held[0].shape), np.empty(held[0].shape)
    for k, (own_sums, (g, h, n)) in enumerate(zip(held, sums)):
        slopes, bends, counts = np.cumsum(own_sums, axis=2, out=left)
        fits = counts >= few
        fits &= counts <= n - few
        if allowed is not None:
            fits &= allowed[k][:, None]
        np.subtract(g, slopes, out=right)
        _square(slopes, own, gain)
        np.add(bends, ridge, out=bend)
        gain /= np.maximum(bend, ridge, out=bend)  # sums of nothing may be just below 0
        _square(right, own, right)
        np.subtract(h, bends, out=bend)
        bend += ridge
        right /= np.maximum(bend, ridge, out=bend)
        gain += right
        gain *= fits  # no gain is below 0
        best[k] = gain.argmax()
        lefts[k] = left.reshape(3, -1)[:, best[k]]
        gains[k] = gain.reshape(-1)[best[k]] - max(abs(g) - own.reg_alpha, 0.0) ** 2 / (h + ridge)
    return gains, best, lefts


def _square(g: np.ndarray, own: Setting, out: np.ndarray) -> None:
    """Squares of sums of slopes, each first brought nearer to 0 by ``reg_alpha``."""
    if own.reg_alpha:
        g = np.abs(g, out=out)
        g -= own.reg_alpha
        np.maximum(g, 0, out=g)
    np.multiply(g, g, out=out)


def side_by_side(fits: list[Generator], add_up: Callable[[np.ndarray], np.ndarray]) -> list:
    """Run generators that yield local sums and get total ones back, with one exchange for all of them at a time."""
    results: list = [None] * len(fits)
    waiting = [(k, fit, next(fit)) for k, fit in enumerate(fits)]
    while waiting:
        asked = [x.reshape(-1) for _, _, x in waiting]
        total = add_up(np.concatenate(asked) if len(asked) > 1 else asked[0])
        ends = np.cumsum([x.size for x in asked])
        going = []
        for (k, fit, asked), end in zip(waiting, ends.tolist()):
            try:
                going.append((k, fit, fit.send(total[end - asked.size : end].reshape(asked.shape))))
            except StopIteration as stop:
                results[k] = stop.value
        waiting = going
    return results


def _grow(table: Table, edges: list[np.ndarray], fit: Fit, loss: str) -> Generator:
    """Grow all trees of one fit; ends with them and the number, squared error and spread of its test rows."""
    own, size, kept = fit.setting, len(table.y), slice(None)
    if fit.learn is not None:  # other rows than those to learn from or to test on play no part
        kept = np.flatnonzero(np.isin(table.part, list(fit.learn | fit.test)))
        table = Table(table.bins.take(kept, axis=1), table.y[kept], table.weight[kept], table.part[kept], table.number)
    learns = np.ones(len(table.y), bool) if fit.learn is None else np.isin(table.part, list(fit.learn))
    sums = yield np.array([table.weight[learns] @ table.y[learns], table.weight[learns].sum()])
    mean = sums[0] / sums[1] if sums[1] else 0.0
    if loss == "log":
        mean = float(np.clip(mean, 1e-6, 1 - 1e-6))
        mean = np.log(mean / (1 - mean))
    score, nodes, roots = np.full(len(table.y), float(mean)), [], []
    for tree in range(own.trees):
        expected = 1 / (1 + np.exp(-score)) if loss == "log" else np.full(len(score), mean) if own.forest else score
        rows, weight = learns, table.weight
        if own.forest:
            weight = weight * np.random.default_rng((own.seed, tree, table.number)).poisson(1, size)[kept]
            rows = learns & (weight > 0)
        slopes = weight * (expected - table.y), weight * (expected * (1 - expected) if loss == "log" else 1.0)
        if own.subsample < 1:
            rows = learns & (np.random.default_rng((own.seed, tree, table.number)).random(size)[kept] < own.subsample)
        grown, at = yield from _one_tree(table, edges, own, rows, slopes, np.random.default_rng((own.seed, tree)))
        if own.forest:
            grown[3][:] /= own.trees
        score += grown[3][at]
        roots.append(sum(len(x[0]) for x in nodes))
        grown[2][grown[2] > 0] += roots[-1]
        nodes.append(grown)
    trees = BoostedTrees(float(mean), np.array(roots, "i4"), *(np.concatenate(x) for x in zip(*nodes))) if nodes else BoostedTrees(float(mean))
    tests = np.isin(table.part, list(fit.test))
    y, off = table.y[tests], (table.y - score)[tests]
    n, total, squares, error = yield np.array([len(y), y.sum(), y @ y, off @ off])
    return trees, int(n), float(error), float(squares - total * total / n) if n else 0.0


def _one_tree(table: Table, edges: list[np.ndarray], own: Setting, learns: np.ndarray, slopes: Sequence[np.ndarray], rng: np.random.Generator) -> Generator:
    """Nodes of one tree (feature, threshold, child, value, gain), grown on rows where ``learns``, and the leaf of every row."""
    width, few = len(edges), max(1, own.min_child_samples)
    drawn = lambda nodes: rng.random((nodes, width)).argsort(axis=1).argsort(axis=1) < max(1, round(own.colsample * width))
    open_features = drawn(1)
    used = np.flatnonzero(open_features[0] | own.forest)
    bins = np.ascontiguousarray((table.bins if len(used) == width else table.bins[used]).T)
    feature, cut, child, gains = [0], [0], [0], [0.0]
    members, leaves, depth = [np.arange(len(table.y))], 1, 0  # the rows of each node
    every, flat = learns.all(), bins.reshape(-1)
    learning = lambda rows: rows if every else rows[learns.take(rows)]
    held = list((yield histograms(bins, [learning(members[0])], slopes)))
    # nodes of the last level, and those of them that have rows enough for two leaves
    sums, fresh, opened = [held[0][:, 0].sum(axis=1)], [0], [0]
    while opened and leaves < own.num_leaves and depth != own.max_depth:
        if own.forest:
            open_features = drawn(len(fresh))[np.isin(fresh, opened)]
        most, best, lefts = best_cuts(held, [sums[node] for node in opened], own, open_features if own.forest else None)
        chosen = sorted(k for k in np.argsort(-most, kind="stable")[: own.num_leaves - leaves] if most[k] > 1e-9)
        if not chosen:
            break
        leaves, depth = leaves + len(chosen), depth + 1
        fresh, pairs = [], []
        for k in chosen:
            node, (f, b), new = opened[k], divmod(int(best[k]), BINS), len(feature)
            feature[node], cut[node], child[node], gains[node] = int(used[f]), b, new, float(most[k])
            for grown, empty in ((feature, 0), (cut, 0), (child, 0), (gains, 0.0)):
                grown += [empty, empty]
            sums += [lefts[k], sums[node] - lefts[k]]
            rows, members[node] = members[node], None
            right = flat.take(rows * len(used) + f) > b
            members += [rows[~right], rows[right]]
            fresh += [new, new + 1]
            if max(sums[new][2], sums[new + 1][2]) >= 2 * few:
                pairs.append((k, new, int(sums[new][2] > sums[new + 1][2])))
        if not pairs or leaves >= own.num_leaves or depth == own.max_depth:
            break  # no leaf can be split further, so nobody needs its histograms
        counted = yield histograms(bins, [learning(members[new + small]) for _, new, small in pairs], slopes)
        before, opened, held = held, [], []
        for one, (k, new, small) in zip(counted, pairs):
            for side in (0, 1):
                if sums[new + side][2] >= 2 * few:
                    opened.append(new + side)
                    held.append(one if side == small else np.subtract(before[k], one, out=before[k]))
    at, totals = np.empty(len(table.y), "i4"), np.array(sums)
    for node, rows in enumerate(members):
        if rows is not None:
            at[rows] = node
    value = np.where(np.array(child) > 0, 0, -own.learning_rate * np.sign(totals[:, 0]) * np.maximum(np.abs(totals[:, 0]) - own.reg_alpha, 0) / (totals[:, 1] + own.reg_lambda + 1e-12))
    threshold = np.array([edges[f][b] if c and b < len(edges[f]) else 0.0 for f, b, c in zip(feature, cut, child)])
    return (np.array(feature, "i4"), threshold, np.array(child, "i4"), value, np.array(gains)), at
