"""Player-name rules.

Names arrive spelled differently by each feed: accents, periods, case,
padding and bookmaker nicknames.  A *name key* makes them comparable:
lower-case, trimmed, periods removed, accents folded (Unicode NFKD with
combining marks dropped), then mapped through the alias table.  The *clean
name* shown in tables is trimmed, period-free and accent-folded, case kept.

Folding accents is the one step Spark has no built-in for, so it runs as a
vectorised pandas UDF over the *distinct* spellings only, giving a small name
dictionary that is joined back; the number of distinct spellings grows with
the number of players, not with the number of rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so the UDF runs
# even where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DICTIONARY_COLUMNS = ["raw_name", "clean_name", "name_key"]


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def fold_accents(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop combining marks; case is kept ('Ł' has no mark)."""
    return names.map(_fold, na_action="ignore")


def strip_periods(col: Column) -> Column:
    return F.replace(col, F.lit("."), F.lit(""))


def display_spelling(col: Column) -> Column:
    """Trimmed, periods removed; accents are folded separately, case is kept."""
    return strip_periods(F.trim(col))


def key_spelling(col: Column) -> Column:
    """Lower-case, trimmed, periods removed (accent folding follows)."""
    return strip_periods(F.trim(F.lower(col)))


def alias_table(aliases: DataFrame) -> DataFrame:
    """One canonical name per alias; the smallest wins a conflict."""
    return aliases.groupBy("alias").agg(F.min("canonical").alias("canonical"))


def name_dictionary(spellings: DataFrame, aliases: DataFrame, raw_col: str = "raw_name") -> DataFrame:
    """Map each distinct raw spelling to its clean name and name key.

    ``spellings`` holds the spellings in ``raw_col`` (repeats allowed).
    Returns ``raw_name, clean_name, name_key``, one row per distinct non-null
    spelling.  The alias table is a small lookup; the planner broadcasts it
    when its size allows.
    """
    distinct = spellings.select(F.col(raw_col).alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    folded = distinct.select(
        "raw_name",
        fold_accents(display_spelling(F.col("raw_name"))).alias("clean_name"),
        fold_accents(key_spelling(F.col("raw_name"))).alias("_folded"),
    )
    mapped = folded.join(alias_table(aliases), folded["_folded"] == F.col("alias"), "left")
    return mapped.select("raw_name", "clean_name", F.coalesce("canonical", "_folded").alias("name_key"))


def with_name_key(df: DataFrame, raw_col: str, aliases: DataFrame | None = None,
                  dictionary: DataFrame | None = None, out_col: str = "name_key") -> DataFrame:
    """Add the name key of ``raw_col``.

    Pass a prepared ``dictionary`` (see ``name_dictionary``) to reuse it;
    otherwise one is built from the distinct spellings of ``df``.
    """
    if dictionary is None:
        dictionary = name_dictionary(df.select(F.col(raw_col).alias("raw_name")), aliases)
    d = dictionary.select(F.col("raw_name").alias("_raw"), F.col("name_key").alias(out_col))
    return df.join(d, df[raw_col] == d["_raw"], "left").drop("_raw")


def with_clean_name(df: DataFrame, raw_col: str, out_col: str, aliases: DataFrame | None = None,
                    dictionary: DataFrame | None = None, key_col: str | None = None) -> DataFrame:
    """Add the clean spelling of ``raw_col`` (and, with ``key_col``, its name key)."""
    if dictionary is None:
        dictionary = name_dictionary(df.select(F.col(raw_col).alias("raw_name")), aliases)
    cols = [F.col("raw_name").alias("_raw"), F.col("clean_name").alias(out_col)]
    if key_col:
        cols.append(F.col("name_key").alias(key_col))
    d = dictionary.select(*cols)
    return df.join(d, df[raw_col] == d["_raw"], "left").drop("_raw")


# Generational suffixes shown in capitals.
UPPER_WORDS = ["ii", "iii", "iv"]


def display_name(key: Column) -> Column:
    """Each word capitalised; generational suffixes in capitals; single spaces."""
    words = F.filter(F.split(key, " "), lambda w: w != F.lit(""))
    shown = F.transform(
        words,
        lambda w: F.when(w.isin(UPPER_WORDS), F.upper(w)).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
        ),
    )
    return F.array_join(shown, " ")
