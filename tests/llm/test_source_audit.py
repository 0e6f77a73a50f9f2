"""Divergence of sources against the reference SQL, with odd rows and with digests that collide."""

import duckdb
import pytest

from courtline.llm.source_audit import SOURCE_DIVERGENCE_SQL, divergent_sources, source_divergence


def rows(frame):
    return sorted(tuple(x) for x in frame.collect())


def test_equals_reference_sql(spark, tiny):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{tiny}/documents.parquet'")
    found = rows(divergent_sources(spark, tiny))
    assert found == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert {x[2] for x in found} == {"pair", "term"}


# made-up texts: nulls, no terms, repeated rows, accents, digits inside words
ODD = [(1, "One two TWO three", "en", "a"), (1, "One two TWO three", "en", "a"), (2, None, "en", "b"), (3, "!! 42", None, None), (4, "two one four4four É é ß", "en", "b"),
       (5, "two three " * 3000, "en", "c"), (6, "é É two", "en", None), (7, "solo", "xx", "only"), (8, "three four four é", "en", "a")]


@pytest.mark.parametrize("digest", [None, len, lambda term: 7], ids=["own", "by length", "all alike"])
def test_odd_rows_and_collisions(spark, digest):
    table = spark.createDataFrame([(*x, "clash") for x in ODD], "doc_id long, text string, lang string, source string, term string")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", ODD)
    found = source_divergence(table, **({"digest": digest} if digest else {}))
    assert rows(found) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
