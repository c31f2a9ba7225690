"""Mix sources to target weights by Efraimidis-Spirakis weighted sampling.

Every source gets a budget of words. A source is first taken whole as often as
the budget allows; the rest comes from its documents in the order of exponential
keys ``-ln(u) / weight``, so that documents of higher quality tend to come first
and no document comes twice before all have come once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import keep

SLICES = 1536


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight: the share of letters, digits left out, in the text's characters, 0.05 at least."""
    text = F.coalesce(text, F.lit(""))
    others = F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - others / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def slice_of(key: Column) -> Column:
    """The slice of a key: SLICES for each unit of its logarithm.

    The logarithm of an exponential variable has a density of 1/e at most, whatever its
    rate. So no slice is expected to hold more than 1 / (e * SLICES) of a source's
    documents, for any mixture of quality weights.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * SLICES).cast("int")


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, most_epochs: float) -> DataFrame:
    """Words to take from each source: shares of ``budget * all words`` by weight, the excess of capped ones reshared.

    ``sources`` has one row (source, source_size) for each source. A source's
    target is ``least(most_epochs * source_size, level * weight)`` with one level for
    all. Ordered by the level at which they reach their cap, the capped sources
    come first; the level follows from what they leave to the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)) \
        .withColumn("cap", F.col("source_size") * float(most_epochs)) \
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (
        F.sum("source_size").over(every) * float(budget) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward))
    # The first source whose cap lies above the level of those from it on is not capped, nor is any after it.
    level = F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "level"))).over(every)["level"]
    return levels.withColumn("open_level", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", *,
                weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most_epochs: float = 2,
                quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Say for every document how many of its words the mix takes.

    Sources sorted by code point, null last, weigh ``weights`` in turn and share
    ``budget`` times all words; none gives more than ``most_epochs`` times its words.
    ``quality`` is a positive weight of the document, by default its share of
    letters. The last document of a source gives only the words that its budget
    still has, so that each source meets its target to the word. Empty and null
    texts have size 0 and give nothing. Keys come from ids, texts and the seed, so
    reruns agree; rows that repeat both follow each other in any order.

    No task holds a source: documents are dealt into slices by their keys, sums of
    slices give each slice its place, and only a slice is sorted.

    Returns id, size, source, source_size, target and taken for each row.
    """
    text = F.col(text_column)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 11) + 0.5) / float(1 << 53)
    sized = keep(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
        (-F.log(uniform) / (letter_share(text) if quality is None else quality)).alias("key"))
        .withColumn("slice", slice_of(F.col("key"))), "sized-documents")

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, most_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    places = slices.withColumn("slice_start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    places = places.join(targets, same(places, targets, "source")).drop(targets["source"])
    within = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("in_slice", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = ordered.join(places, same(ordered, places, "source", "slice")).drop(places["source"], places["slice"])

    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("slice_start") - F.col("in_slice")
    return placed.select(
        F.col("id").alias(id_column), "size", F.col("source").alias(source_column), "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))
