"""Turn conversations into training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is under the loss. Turns after the last reply come in
one more example without a trainable part, so that the output holds every turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings of common
templates inside roles and texts get a backslash after their first character, and
backslashes are doubled, which :func:`unescape` takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the first character of <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1"), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: conv_id, example, text, loss_start and loss_chars.

    ``turns`` has conv_id, turn, role and text. Rows of a conversation follow in the
    order of turn, nulls first, then role and text; repeated rows stay. Null roles and
    texts count as empty. The loss covers ``loss_chars`` characters of ``text`` after
    the first ``loss_start``. The output grows with the square of a conversation's
    turns, since each reply repeats its context.
    """
    empty = F.lit("")
    one = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns")) \
        .withColumn("heads", F.transform("turns", lambda t: F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>")))) \
        .withColumn("bodies", F.transform("turns", lambda t: escape(t["text"]))) \
        .withColumn("marked", F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit("<|end|>"))))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda n: (F.element_at("turns", n)["role"] == "assistant") | (n == F.size("turns")))
    n = F.col("last")
    context = F.array_join(F.slice("marked", F.lit(1), n - 1), "")
    reply = F.element_at("turns", n)["role"] == "assistant"
    return whole.select("*", F.posexplode(ends).alias("example", "last")).select(
        "conv_id", "example", F.concat(context, F.element_at("marked", n)).alias("text"),
        (F.length(context) + F.length(F.element_at("heads", n))).cast("long").alias("loss_start"),
        F.when(reply, F.length(F.element_at("bodies", n))).otherwise(0).cast("long").alias("loss_chars"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, as digests.

    The turns come from the longest example, the trained text from the loss spans of
    all examples in order. Returns conv_id, n_turns, turns_sha256 (role, newline,
    text, newline for each turn), loss_chars, loss_sha256 and formatted_chars, the
    characters of all examples.
    """
    trained = F.expr("substring(text, int(loss_start + 1), int(loss_chars))")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", unescape(trained).alias("reply")))).alias("replies"))
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda piece: piece != "")
    turns = F.transform(pieces, lambda piece: F.split(F.replace(piece, F.lit("<|turn|>"), F.lit("")), r"<\|text\|>"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))), "")
    loss = F.array_join("replies.reply", "")
    return whole.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
