"""Conversations as training text, with Spark expressions only.

The template marks each speaker's part::

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_sep|>How can I help?<|im_end|>

Adjacent turns of one role share a part and are told apart by ``<|im_sep|>``.  Control
strings inside a text, of this template and of other common ones, get a backslash
after their first character (``<\\|im_end|>``), one more if they already have some, so
that reading can take exactly that one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: After "<" or "[": what makes a control string of this template or of other common ones.
_CONTROL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` with its ``segments``: text and whether the loss covers it.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  The segments' texts in a
    row are the formatted conversation; only the texts of ``learn_role`` are under the
    loss, markers never.  Turns are sorted by ``turn``, then role, then text; null roles
    and texts are empty, repeated rows stay, and rows without ``conv_id`` form one
    conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # role 0 and role n + 1 are null, so that the first and last turn have no neighbour
    roles = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"), F.array(F.lit(None).cast("string")))
    neighbours = F.arrays_zip(F.col("turns").alias("own"), F.slice("roles", F.lit(1), F.size("turns")).alias("before"), F.slice("roles", F.lit(3), F.size("turns")).alias("after"))

    def segments(x: Column) -> Column:
        role, none = x["own"]["role"], F.lit("")
        opening = F.when(x["before"].eqNullSafe(role), SEPARATOR).otherwise(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")))
        closing = F.when(x["after"].eqNullSafe(role), none).otherwise(F.lit(END))
        parts = (opening, F.lit(False)), (escape(x["own"]["text"]), role == learn_role), (closing, F.lit(False))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return (told.withColumn("roles", roles).withColumn("neighbours", neighbours)
            .select("conv_id", F.flatten(F.transform("neighbours", segments)).alias("segments")))


def formatted(segments: str = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.col(f"{segments}.text"), "")


def parse_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""

    def part(x: Column) -> Column:
        role = F.url_decode(F.substring_index(x, "\n", 1))
        body = F.substr(x, F.locate("\n", x) + 1, F.length(x) - F.locate("\n", x) - len(END))
        return F.transform(F.split(body, r"<\|im_sep\|>", -1), lambda y: F.struct(role.alias("role"), unescape(y).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(text, r"<\|im_start\|>", -1), lambda _, k: k > 0), part))


def describe_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation by what can be read back from the result.

    Returns ``conv_id``, the number of turns and a digest of roles and texts, length and
    digest of the text under the loss, and the length of the formatted conversation.
    """
    told = format_conversations(turns).withColumn("formatted", formatted())
    learned = F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"])), "")
    read = told.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
