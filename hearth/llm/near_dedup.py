"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the shingle hashes gives two values of a signature, its
minimum and its maximum, so that a signature takes half as many permutations. Bands
of the signature put similar documents into common buckets; links are confirmed on
the full shingle sets, and linked documents form a component.

A bucket is never expanded into all of its pairs. First its members are compared
with its most central one. Buckets that still hold several components are searched
once more by their members' rarest shingles: two sets of similarity t can't be
apart in so many of them, so that this finds every link left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.storage import keep
from hearth.llm.words import in_slices, split_words

WIDTH = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTERS = 1 << 18
CLASS = np.log(1.04)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and where each text's begin.

    A shingle is WIDTH words in a row; a text of fewer words is one shingle, and a text
    without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.unique.to_pylist()), np.uint64, len(words.unique))[words.codes]
    rolled = np.zeros(max(len(hashes) - WIDTH + 1, 0), np.uint64)
    for n in range(WIDTH):
        rolled = (rolled + hashes[n:n + len(rolled)]) * _MIX
        rolled ^= rolled >> np.uint64(29)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= WIDTH:
            sets.append(np.unique(rolled[a:b - WIDTH + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())] if b > a else [], np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


class MinMaxHash:
    """Band keys from the minima and maxima of permuted shingle hashes; ``rows`` values make a band."""

    def __init__(self, bands: int, rows: int, seed: int = 11) -> None:
        self.bands, self.each = bands, rows // 2
        draw = np.random.default_rng(seed).integers(1, 1 << 63, (2, bands * self.each), dtype=np.uint64)
        self.flips, self.factors = draw[0], draw[1] | np.uint64(1)

    def keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A row of band keys for each set; sets must not be empty."""
        keys = np.zeros((len(bounds) - 1, self.bands), np.uint64) + np.arange(self.bands, dtype=np.uint64)
        start = 0
        while start < len(keys):  # so many sets at once as stay in the processor's cache
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + 50_000, side="right")) - 1)
            part, at = shingles[bounds[start]:bounds[stop]], bounds[start:stop] - bounds[start]
            for n, (flip, factor) in enumerate(zip(self.flips, self.factors, strict=True)):
                permuted = (part ^ flip) * factor
                for value in (np.minimum.reduceat(permuted, at), np.maximum.reduceat(permuted, at)):
                    key = keys[start:stop, n // self.each]
                    key += value
                    key *= _MIX
                    key ^= key >> np.uint64(31)
            start = stop
        return keys


def _sign(hashing: MinMaxHash):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            keys = hashing.keys(shingles, np.append(bounds[:-1][some], bounds[-1]))
            data = memoryview(shingles).cast("B")
            node = np.zeros(len(sizes), np.int64)
            node[some] = np.array([xxhash.xxh3_64_intdigest(data[a * 8:b * 8]) for a, b in zip(bounds[some], bounds[some + 1], strict=True)], np.uint64).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * hashing.bands)]).astype(np.int32)
            yield pa.record_batch({"id": batch.column("id"), "text_key": batch.column("text_key"), "n": pa.array(sizes),
                                   "node": pa.array(node, mask=sizes == 0), "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))})

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"))
        yield pa.record_batch({"node": batch.column("node"), "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _rare_shingles(counts: np.ndarray, percent: int):
    """For each set, its rarest shingles with the sizes of sets that could be linked to it through them.

    Ordered alike in all sets, rarest first, two linked sets have a common shingle
    among the first ``n - common + 1`` of each, where ``common`` is the least number of
    shingles that sets of their sizes must share. Sizes are dealt into classes.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, asks = batch.column("shingles"), batch.column("asks").to_pylist()
            flat, starts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            held: list[tuple[int, np.ndarray, int, bool]] = []  # set, shingles, class of the other size, whether it looks for others
            for i, ask in enumerate(asks):
                own = flat[starts[i]:starts[i + 1]]
                n = len(own)
                own = own[np.lexsort((own, counts[own.view(np.uint64) >> np.uint64(46)]))]
                here = int(np.log(n) / CLASS)
                for other in range(int(np.log(n * percent / 100) / CLASS), int(np.log(n * 100 / percent) / CLASS) + 1) if ask else ():
                    smallest = max(int(np.exp(other * CLASS)), n * percent // 100)
                    common = -(-percent * (n + smallest) // (100 + percent))
                    held.append((i, own[:max(n - common + 1, 0)], other, True))
                held.append((i, own[:n - n * percent // 100 + 1], here, False))
            sizes = [len(x[1]) for x in held]
            i, other, ask = (np.repeat([x[k] for x in held], sizes) for k in (0, 2, 3))
            yield pa.record_batch({"node": batch.column("node").take(pa.array(i, pa.int64())), "component": batch.column("component").take(pa.array(i, pa.int64())),
                                   "shingle": pa.array(np.concatenate([x[1] for x in held]) if held else [], pa.int64()),
                                   "size_class": pa.array(other, pa.int32()), "looks": pa.array(ask, pa.bool_()), "asks": batch.column("asks").take(pa.array(i, pa.int64()))})

    return rows


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                     percent: int = 85, bands: int = 24, rows: int = 6) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more.

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    Texts with equal sets are one node of the graph, so that no group of copies is
    compared within itself. Null texts and texts without words are linked with nothing.
    At the default, a pair at the threshold shares a bucket with a probability of
    0.99999. Sets are told apart by 64-bit hashes.

    Returns id, n_shingles, component_id (the smallest id of the component) and kept
    (whether the row has that id), one row for each row.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = keep(texts.mapInArrow(_sign(MinMaxHash(bands, rows)), "id long, text_key long, n long, node long, bands array<long>"), "signatures")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key"))  # a row with the smallest id
    nodes = keep(signed.where("n > 0").groupBy("node").agg(first.alias("row"), F.min("bands").alias("bands"))
                 .select("node", "row.id", "row.text_key", "bands"), "shingle-set-nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    # What joins on buckets is written first, so that Spark can split the members of a very large one over tasks.
    shared = keep(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-buckets")
    members = keep(members.join(shared, "bucket"), "bucket-members")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = keep(members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre")), "bucket-centres")
    stars = members.join(centres, "bucket").where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()

    wanted = nodes.join(central, "node", "left_semi").select("node", F.col("id").alias("_id"), F.col("text_key").alias("_key"))
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).select("node", "text")
    sets = keep(found.dropDuplicates(["node"]).mapInArrow(_sets, "node long, shingles array<long>"), "shingle-sets")
    links = keep(_confirmed(stars, sets, percent), "star-links")
    components = keep(connected_components(links), "star-components")

    # Buckets with several components may hide more links. Members outside a bucket's largest component look for them.
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = keep(groups.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"))
                   .where("groups > 1 AND n > 2"), "mixed-buckets")
    open_nodes = keep(placed.join(largest, "bucket").groupBy("node", "component").agg(F.max(F.col("component") != F.col("largest")).alias("asks")), "open-nodes")
    open_sets = sets.join(open_nodes, "node")
    counts = np.zeros(COUNTERS, np.int64)
    slot = F.explode(F.transform("shingles", lambda x: F.shiftrightunsigned(x, 46))).alias("slot")
    for n, count in open_sets.select(slot).groupBy("slot").count().collect():
        counts[n] = count
    keys = keep(open_sets.mapInArrow(_rare_shingles(counts, percent), "node long, component long, shingle long, size_class int, looks boolean, asks boolean"), "rare-shingles")
    asking = keys.where("looks").select("shingle", "size_class", F.col("node").alias("a"), F.col("component").alias("a_component"))
    asked = keys.where("NOT looks").select("shingle", "size_class", F.col("node").alias("b"), F.col("component").alias("b_component"), "asks")
    hidden = asking.join(asked, ["shingle", "size_class"]).where("a_component != b_component AND (a < b OR NOT asks)") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    components = connected_components(links.union(_confirmed(hidden, sets, percent)))

    named = nodes.select("node", "id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return signed.select("id", "n", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
