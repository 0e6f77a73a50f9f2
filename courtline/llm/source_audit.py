"""How the words of each source differ from its language's and from other sources'.

Texts become terms, and terms become 64-bit digests where they are read.  Counting shuffles
digests only.  A digest that stands for two terms shows itself by a smallest and a largest
string that differ; such terms are then counted apart.  Text is joined back only for
digests that stay in the result.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.shared import release, settle
from courtline.sources.tables import read_table

#: Lowers A-Z and turns every other ASCII character but a-z into a space; other bytes stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SCALE = 1_000_000_000
#: Terms of one task that are counted before they are handed on.
HELD = 500_000
#: Sources compared with all others of their language at once, and numbers held for them.
SOURCES, CELLS = 512, 2_000_000


def count_terms(docs: DataFrame, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> DataFrame:
    """Occurrences (``n``) and ``docs`` of each term by ``lang`` and ``source``, in parts to be added up."""

    def count(batches):
        release()
        held = defaultdict(lambda: (Counter(), Counter()))

        def flush():
            for (lang, source), (n, documents) in held.items():
                for at in range(0, len(n), HELD):
                    terms = list(n)[at : at + HELD]
                    digests = np.fromiter(map(digest, terms), "u8", len(terms)).view("i8")
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "digest": digests,
                        "n": pa.array([n[x] for x in terms], pa.int64()), "docs": pa.array([documents[x] for x in terms], pa.int64()),
                        "term": pa.array(terms, pa.binary()).cast(pa.string())})
            held.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                    n, documents = held[lang, source]
                    words = text.translate(FOLD).split()
                    n.update(words)
                    documents.update(set(words))
                if sum(len(n) for n, _ in held.values()) > HELD:
                    yield from flush()
        yield from flush()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, digest long, n long, docs long, term string")


def kept_terms(counted: DataFrame, least: int, shared: DataFrame | None = None) -> DataFrame:
    """Counts of the terms found in at least ``least`` documents of their language.

    Terms whose digest is in ``shared`` are told apart by their text, in column ``only``.
    ``first`` marks one row of each term and language.
    """
    term = ["lang", "digest"] if shared is None else ["lang", "digest", "only"]
    if shared is not None:
        counted = counted.join(shared.select("digest", F.lit(True).alias("split")), "digest", "left").withColumn("only", F.when(F.col("split"), F.col("term")).otherwise(""))
    # each task has added up its own rows, so they move once, to where both sums are made
    each = counted.repartition(*term).groupBy(*term, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    within = Window.partitionBy(*term)
    both = each.select(*term, "source", "n", F.sum("n").over(within).alias("lang_n"), F.sum("docs").over(within).alias("lang_docs"),
                       (F.min("source").over(within) == F.col("source")).alias("first"))
    return both.where(F.col("lang_docs") >= least).drop("lang_docs")


def share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), in decimals wide enough for any count."""
    return F.expr(f"1 + cast({SCALE} as decimal(10)) * cast({n} + 1 as decimal(20)) div cast(greatest({total} + terms, 1) as decimal(20))")


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) by their terms.

    Terms are runs of letters (A-Z lowered; every character beyond ASCII counts as one).  A
    language keeps those in at least ``least`` of its documents.  Each source's share p of a
    term, with one added to each count, is held against another share q by (p - q)^2 / q.
    Part ``pair`` adds that up over all kept terms for each two sources of a language; part
    ``term`` lists, against the whole language, the ``top`` terms that a source uses more.  Null
    values read as empty, repeated rows count as often as they come, sources without
    terms take part with zero counts, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counted = settle(count_terms(docs, digest), "term-counts")
    kept = settle(kept_terms(counted, least), "kept-terms")
    texts = _term_texts(counted, kept)
    shared = texts.where("term != last")
    if not shared.isEmpty():
        kept = settle(kept_terms(counted, least, shared), "kept-terms")
    else:
        kept = kept.withColumn("only", F.lit(""))

    in_lang = kept.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(in_lang, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = settle(groups.select("*", number.alias("number"), share("0", "total").alias("absent")), "source-totals")
    shares = kept.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})

    gain = shares.where("p > q").selectExpr("lang", "source", "digest", "only", "(p - q) * (p - q) div q value")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # terms of equal value all stay until their texts can order them
    told = gain.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top).join(texts, "digest")
    terms = told.select("lang", "source", F.lit("term").alias("part"), F.when(F.col("only") == "", F.col("term")).otherwise(F.col("only")).alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = lambda rows: rows.withColumn("rank", rank)
    return ranked(_pairs(shares, groups)).union(ranked(terms).where(F.col("rank") <= top))


def _term_texts(counted: DataFrame, kept: DataFrame) -> DataFrame:
    """The smallest (``term``) and largest (``last``) string of each kept digest."""
    texts = counted.select("digest", "term").join(kept.select("digest").distinct(), "digest", "left_semi")
    return settle(texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of each source from each other one of its language."""
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "absent", "source"))).alias("own"))
    langs = langs.select("lang", F.col("own.absent").alias("absent"), F.col("own.source").alias("sources"))
    found = shares.groupBy("lang", "digest", "only").agg(F.collect_list(F.struct("number", "p")).alias("found"))
    part = F.explode(F.sequence(F.lit(0), F.expr(f"(size(absent) - 1) div {SOURCES}"))).alias("part")
    rows = found.join(langs, "lang").select("lang", part, "absent", F.col("found.number").alias("numbers"), F.col("found.p").alias("shares"))

    def compare(batches):
        held: dict[tuple, np.ndarray] = {}

        def flush():
            for (lang, first), sums in held.items():
                one, other = np.divmod(np.arange(sums.size), sums.shape[1])
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, sums.size), "one": pa.array(one + first, pa.int32()),
                                                  "other": pa.array(other, pa.int32()), "value": sums.reshape(-1)})
            held.clear()

        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist()))
            for key in dict.fromkeys(keys):
                rows = batch.filter(pa.array([x == key for x in keys]))
                width = len(rows.column("absent")[0])
                first, last = key[1] * SOURCES, min(width, (key[1] + 1) * SOURCES)
                for at in range(0, rows.num_rows, max(1, CELLS // width)):
                    some = rows.slice(at, max(1, CELLS // width))
                    table = some.column("absent").flatten().to_numpy().reshape(-1, width).copy()
                    numbers = some.column("numbers")
                    term = np.repeat(np.arange(len(table)), numbers.value_lengths().to_numpy())
                    table[term, numbers.flatten().to_numpy()] = some.column("shares").flatten().to_numpy()
                    sums = held.setdefault((key[0], first), np.zeros((last - first, width), "i8"))
                    for k in range(first, last):
                        apart = table[:, k : k + 1] - table
                        sums[k - first] += (apart * apart // table).sum(axis=0)
                if sum(x.size for x in held.values()) > CELLS:
                    yield from flush()
        yield from flush()

    sums = rows.mapInArrow(compare, "lang string, one int, other int, value long").groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("one", "source"))
             .select("lang", "one", "source", F.posexplode("sources").alias("other", "item")).where("one != other"))
    return pairs.join(sums, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def divergent_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every two sources of a language by divergence, and the 200 terms that mark each source most."""
    return source_divergence(read_table(spark, sf_dir, "documents"))


# DuckDB reference SQL of divergent_sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
found AS (SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS lang_n FROM found GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM found GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, k.lang_n, coalesce(c.n, 0) AS n
          FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k ON k.lang = g.lang
          LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
totals AS (SELECT *, sum(n) OVER one AS total, sum(lang_n) OVER one AS lang_total, count(*) OVER one AS v FROM cells WINDOW one AS (PARTITION BY lang, source)),
shares AS (SELECT lang, source, term, n, (1 + 1000000000::HUGEINT * (n + 1) // (total + v))::HUGEINT AS p,
                  (1 + 1000000000::HUGEINT * (lang_n + 1) // (lang_total + v))::HUGEINT AS q FROM totals),
sums AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
         FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
          FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source != b.source
          LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM (FROM pairs UNION ALL FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
