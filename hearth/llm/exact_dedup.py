"""Exact text deduplication through an extendible-hash index on shared files.

The index maps the hash of a text to a bucket by its leading bits. A directory
of ``2**depth`` entries points to the buckets; a bucket with more text than its
capacity is split by one more bit, which doubles the directory when the bucket
already uses all of its bits. The task that owns a bucket
chains the distinct texts that share a hash by comparing their bytes, and writes
the bucket to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import fresh_path, keep

INDEX_SCHEMA = "key long, link int, text_sha256 string, keep_id long, group_size long"
_ENTRY = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("text", pa.string()),
                    ("keep_id", pa.int64()), ("copies", pa.int64())])
_INDEX = pa.schema([("key", pa.int64()), ("link", pa.int32()), ("text_sha256", pa.string()),
                    ("keep_id", pa.int64()), ("group_size", pa.int64())])


class Directory(NamedTuple):
    """``buckets[p]`` is the bucket of all hashes whose leading ``depth`` bits are ``p``."""

    depth: int
    buckets: np.ndarray


def grow_directory(sizes: np.ndarray, capacity: int) -> Directory:
    """Split buckets until none is larger than ``capacity`` or all bits are used.

    ``sizes`` holds the bytes of text under each hash prefix; its length is a
    power of two. Buckets are numbered in the order of their hashes.
    """
    most = len(sizes).bit_length() - 1
    depth, first = 0, np.zeros(1, np.int64)  # first[p]: the lowest entry that has the bucket of entry p
    while True:
        held = np.bincount(first, weights=sizes.reshape(len(first), -1).sum(axis=1), minlength=len(first))
        width = np.bincount(first, minlength=len(first))
        full = held > capacity
        if depth < most and (full & (width == 1)).any():
            depth, first = depth + 1, np.repeat(first * 2, 2)
            continue
        full &= width > 1
        if not full.any():
            return Directory(depth, np.unique(first, return_inverse=True)[1].astype(np.int32))
        half = width[first] // 2
        first = np.where(full[first] & (np.arange(len(first)) - first >= half), first + half, first)


def normalized(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _combine(directory: Directory, most_bytes: int):
    """Bring copies within a task together before the shuffle, holding at most ``most_bytes`` of text."""

    def entries(held: dict[str, list[int]]) -> pa.RecordBatch:
        keys = np.array([v[0] for v in held.values()], np.int64)
        prefix = keys.view(np.uint64) >> np.uint64(64 - directory.depth) if directory.depth else np.zeros(len(keys), int)
        return pa.record_batch([pa.array(directory.buckets[prefix.astype(np.int64)]), pa.array(keys), pa.array(held, pa.string()),
                                pa.array([v[1] for v in held.values()], pa.int64()), pa.array([v[2] for v in held.values()], pa.int64())],
                               schema=_ENTRY)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[int]] = {}
        size = 0
        for batch in batches:
            for key, text, doc in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "id")), strict=True):
                if (entry := held.get(text)) is not None:
                    entry[1] = doc if entry[1] is None else entry[1] if doc is None else min(entry[1], doc)
                    entry[2] += 1
                    continue
                held[text] = [key, doc, 1]
                size += len(text)
                if size >= most_bytes:
                    yield entries(held)
                    held, size = {}, 0
        if held:
            yield entries(held)

    return combine


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of entries that arrive sorted by key: one link for each distinct text under a key."""
    import hashlib

    key, links, rows = None, {}, []

    def close() -> None:
        for n, (text, (doc, copies)) in enumerate(links.items()):
            rows.append((key, n, hashlib.sha256(text.encode()).hexdigest(), doc, copies))

    def out() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX, strict=True)], schema=_INDEX)

    for batch in batches:
        for k, text, doc, copies in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "keep_id", "copies")), strict=True):
            if k != key:
                close()
                key, links = k, {}
            if text in links:
                old, n = links[text]
                links[text] = (doc if old is None else old if doc is None else min(old, doc), n + copies)
            else:
                links[text] = (doc, copies)
        if rows:
            yield out()
            rows.clear()
    close()
    if rows:
        yield out()


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                bucket_bytes: int = 64 << 20, prefix_bits: int = 16, task_bytes: int = 32 << 20) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; null counts as empty. Of a group, the row with the smallest id
    stays (null ids only if there is no other); of rows that repeat this id, all
    are marked as kept, since nothing tells them apart.

    ``bucket_bytes`` is the capacity of an index bucket, ``prefix_bits`` the most
    bits that the directory uses (the driver sees one sum for each prefix), and
    ``task_bytes`` the text a task holds to bring its own copies together.

    Returns id, keep_id, group_size, kept and text_sha256, one row for each row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), normalized(text_column).alias("text")) \
        .withColumn("key", F.xxhash64("text"))
    signed = keep(texts.select("id", "key", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("bytes")),
                  "text-hashes")
    prefixes = signed.groupBy("key").agg(F.max("bytes").alias("bytes")) \
        .groupBy(F.shiftrightunsigned("key", 64 - prefix_bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"))
    sizes = np.zeros(1 << prefix_bits, np.int64)
    for prefix, size in prefixes.collect():
        sizes[prefix] = size
    directory = grow_directory(sizes, bucket_bytes)

    entries = texts.mapInArrow(_combine(directory, task_bytes), "bucket int, key long, text string, keep_id long, copies long")
    owned = entries.repartitionById(int(directory.buckets[-1]) + 1, F.col("bucket")).sortWithinPartitions("key")
    path = fresh_path(spark, "text-index")
    owned.mapInArrow(_chain, INDEX_SCHEMA).write.parquet(path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path).drop("link")

    return signed.drop("bytes").join(index, ["key", "text_sha256"], "left").select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
