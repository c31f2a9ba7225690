"""Audit how far the sources of a language differ in their words.

Every document's chunks (runs between white space) are counted where the document
is read. Each distinct chunk is then cut into terms once for the whole corpus, and
the counts are joined with its terms. So the regular expression sees every chunk
once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import keep
from hearth.llm.words import gather, in_slices, split_words

#: Letters A-Z and a-z and everything beyond ASCII; chunks are in lower case by then.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CHUNKS = "lang string, chunk string, n_docs int, docs array<long>, groups array<long>, counts array<long>"
TERMS = "lang string, term string, most int, all int, docs array<long>, groups array<long>, counts array<long>"
SCALE = 1_000_000_000


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins, in rows that are sorted by them."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def count_chunks(docs: DataFrame, least_docs: int) -> DataFrame:
    """Count the chunks of every document, summed over slices of documents.

    ``docs`` has the columns text, lang and group. For each slice, language and chunk
    the result has the number of documents, the occurrences in each group, and numbers
    for the documents themselves if they are fewer than ``least_docs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in in_slices(batches, "text", 12 << 20):
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("lang", "ascending"), ("group", "ascending")]))
            words = split_words(batch.column("text"), lower=True)
            langs = batch.column("lang").dictionary_encode()
            lang, group = langs.indices.to_numpy(), batch.column("group").to_numpy()
            found = words.codes * np.int64(batch.num_rows) + np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            found.sort()
            first = _runs(found)
            chunk, row = np.divmod(found[first], batch.num_rows)
            times = np.diff(np.append(first, len(found)))

            by_group, by_lang = _runs(chunk, group[row]), _runs(chunk, lang[row])
            n_docs = np.diff(np.append(by_lang, len(row)))
            few = np.repeat(n_docs < least_docs, n_docs)
            starts = np.searchsorted(by_group, by_lang)
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(lang[row[by_lang]])),
                "chunk": words.unique.take(pa.array(chunk[by_lang])).cast(pa.large_string()).cast(pa.string()),
                "n_docs": pa.array(n_docs.astype(np.int32)),
                "docs": _lists(row[few] + number, np.concatenate([[0], np.cumsum(few)])[by_lang]),
                "groups": _lists(group[row[by_group]], starts),
                "counts": _lists(np.add.reduceat(times, by_group) if len(times) else times, starts)})
            number += batch.num_rows

    return docs.mapInArrow(count, CHUNKS)


def _merged(key: np.ndarray, lists: pa.Array, rows: np.ndarray, weights: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in the lists of ``rows`` for each key: values, their summed weights, and where each key's begin.

    ``weights`` has one entry for each value in ``lists``, or for each row.
    """
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    at = gather(np.arange(sizes.sum()), starts, sizes, rows)
    key, value = np.repeat(key, sizes[rows]), lists.flatten().to_numpy()[at]
    order = np.lexsort((value, key))
    key, value = key[order], value[order]
    first = _runs(key, value)
    weights = (weights[0][at] * np.repeat(weights[1], sizes[rows]))[order]
    return value[first], np.add.reduceat(weights, first) if len(first) else weights, np.searchsorted(key[first], np.arange(n_keys))


def count_terms(chunks: DataFrame, least_docs: int) -> DataFrame:
    """Cut each distinct chunk into its terms, and give these the chunk's documents and occurrences.

    All rows of a chunk come to one task, one after the other. For each language and term, ``most`` is the
    highest number of documents of one chunk and ``all`` the sum over chunks; documents
    are listed where ``most`` is below ``least_docs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, langs = batch.column("chunk").dictionary_encode(), batch.column("lang").dictionary_encode()
            chunk, lang, n_docs = chunks.indices.to_numpy(), langs.indices.to_numpy(), batch.column("n_docs").to_numpy()
            found = [*map(TERM.findall, chunks.dictionary.to_pylist())]
            terms = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
            n_terms = max(len(terms.dictionary), 1)
            owned = np.repeat(np.arange(len(found)), [*map(len, found)]) * n_terms + terms.indices.to_numpy()
            owned, times = np.unique(owned, return_counts=True)
            sizes = np.bincount(owned // n_terms, minlength=len(found))

            # One entry for each row and term of its chunk, in order of language and term.
            pair = gather(np.arange(len(owned)), np.cumsum(sizes) - sizes, sizes, chunk)
            row = np.repeat(np.arange(len(chunk)), sizes[chunk])
            key = lang[row] * np.int64(n_terms) + owned[pair] % n_terms
            order = np.argsort(key, kind="stable")
            row, pair, key = row[order], pair[order], key[order]
            first = _runs(key)
            if not len(first):
                continue
            spread = np.bincount(lang * len(found) + chunk, n_docs)[lang * len(found) + chunk].astype(np.int32)
            most = np.maximum.reduceat(spread[row], first)
            name = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))

            counts = batch.column("counts").flatten().to_numpy()
            groups, counts, group_starts = _merged(name, batch.column("groups"), row, (counts, times[pair]), len(first))
            few = most[name] < least_docs
            listed = batch.column("docs")
            docs, _, doc_starts = _merged(name[few], listed, row[few], (np.ones(len(listed.flatten()), np.int64), np.ones(few.sum(), np.int64)), len(first))
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(key[first] // n_terms)), "term": terms.dictionary.take(pa.array(key[first] % n_terms)),
                "most": pa.array(most), "all": pa.array(np.add.reduceat(n_docs[row], first).astype(np.int32)),
                "docs": _lists(docs, doc_starts), "groups": _lists(groups, group_starts), "counts": _lists(counts, group_starts)})

    return chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(count, TERMS)


def common_terms(terms: DataFrame, least_docs: int) -> DataFrame:
    """The (lang, term) pairs that stand in ``least_docs`` documents or more.

    A chunk in enough documents proves it for its terms, and a term whose chunks
    together have too few is out. Only between the two, documents are compared: those
    that hold several chunks with the term count once.
    """
    spread = keep(terms.groupBy("lang", "term").agg(F.max("most").alias("most"), F.sum("all").alias("all")).where(F.col("all") >= least_docs), "term-spread")
    exact = terms.join(spread.where(F.col("most") < least_docs), ["lang", "term"], "left_semi").select("lang", "term", F.explode("docs").alias("doc")).distinct() \
        .groupBy("lang", "term").agg(F.count("*").alias("docs")).where(F.col("docs") >= least_docs)
    return spread.where(F.col("most") >= least_docs).select("lang", "term").union(exact.select("lang", "term"))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """A smoothed share in billionths, at least 1: whole numbers only."""
    parts = (count + 2).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", parts, (total + 2 * n_terms).cast("decimal(28,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between all shares of a term, summed over the terms of each language."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            shares = batch.filter(pc.equal(batch.column("lang"), lang)).column("shares")
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            places = np.arange(p.shape[1], dtype=np.int32)
            for i in places:
                own = p[:, i:i + 1]
                yield pa.record_batch({"lang": pa.array([lang.as_py()] * len(places), pa.string()), "i": pa.array(np.full(len(places), i)),
                                       "j": pa.array(places), "value": pa.array(((own - p) ** 2 // (own + p)).sum(axis=0))})


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source", *,
                  least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of every source with the other sources of its language.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case. A
    language keeps those in at least ``least_docs`` of its documents. A source's share p
    of a term and another share q are (p-q)^2/(p+q) apart, in billionths.

    Returns lang, source, part, item, value and rank. Part ``pair`` has the distance to
    each other source of the language (item), summed over all terms; part ``term`` the
    ``top`` terms that the source uses more than its language does. Null texts,
    languages and sources count as empty strings; equal rows are documents of their own.
    """
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_column, lang_column, source_column))
    rows = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source")).withColumn("group", F.xxhash64("lang", "source"))
    terms = keep(count_terms(count_chunks(rows.select("text", "lang", "group"), least_docs), least_docs), "chunk-terms")
    common = keep(common_terms(terms, least_docs), "common-terms")
    uses = terms.join(common, ["lang", "term"]).select("lang", "term", F.explode(F.arrays_zip("groups", "counts")).alias("use")) \
        .groupBy("lang", "term", F.col("use.groups").alias("group")).agg(F.sum("use.counts").alias("count"))
    uses = keep(uses, "term-uses")

    sizes = uses.groupBy("group").agg(F.sum("count").alias("total"))
    groups = rows.select("lang", "source", "group").distinct().join(sizes, "group", "left").fillna(0, ["total"])
    n_terms = common.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = groups.join(n_terms, "lang", "left").fillna(0, ["n_terms"]).withColumn("unused", F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))))
    langs = groups.groupBy("lang", "n_terms").agg(F.array_sort(F.collect_list(F.struct("source", "group", "total", "unused"))).alias("sources"),
                                                  F.sum("total").alias("lang_total"))
    langs = keep(langs, "language-sources")

    by_term = uses.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("group", "count"))).alias("uses"), F.sum("count").alias("lang_count")) \
        .join(langs, "lang")
    one = lambda s: F.coalesce(share(F.try_element_at("uses", s["group"]), s["total"], F.col("n_terms")), s["unused"])
    by_term = by_term.select("lang", "term", "uses", "sources", F.transform("sources", one).alias("shares"),
                             share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms")).alias("q"))
    by_term = keep(by_term, "term-shares")

    sums = by_term.select("lang", "shares").mapInArrow(_pair_sums, "lang string, i int, j int, value long") \
        .groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    pairs = langs.select("lang", "sources", F.posexplode("sources").alias("i", "one")) \
        .select("lang", "i", F.col("one.source").alias("source"), F.posexplode("sources").alias("j", "other")).where("i != j") \
        .join(sums, ["lang", "i", "j"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    used = by_term.select("lang", "term", "q", "uses", F.explode(F.arrays_zip("sources", "shares")).alias("of")) \
        .where(F.map_contains_key("uses", F.col("of.sources.group")) & (F.col("of.shares") > F.col("q")))
    own = used.select("lang", F.col("of.sources.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                      _distance(F.col("of.shares"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).union(own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
