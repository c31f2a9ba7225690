"""Byte-level BPE encoding and decoding with a two-tier lookup.

Texts are cut into pre-tokens by the vocabulary's split pattern. A minimal perfect
hash finds pre-tokens that are tokens themselves; the bytes of all others are
linked and merged, lowest rank first, from a heap. Both happen once for each
distinct word of a batch.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.words import SPACE, gather, in_slices, split_spaced_words

#: The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 900_000


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys, n slots, no slot free.

    Keys are dealt into buckets; from the largest bucket on, a shift is searched
    that moves all keys of the bucket to free slots. Buckets of one key name
    their slot directly, as ``~slot``.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.slots = [0] * len(keys)
        self.shifts = [0] * (len(keys) // 2 + 1)
        self.keys = keys
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.shifts]
        for n, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(self.shifts)].append((h, n))
        free = bytearray(b"\1" * len(keys))
        alone = []
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                alone += [b] * len(buckets[b])
                continue
            shift = 0
            while True:
                to = {(h + shift * (h >> 32 | 1)) % len(keys) for h, _ in buckets[b]}
                if len(to) == len(buckets[b]) and all(free[s] for s in to):
                    break
                shift += 1
            self.shifts[b] = shift
            for h, n in buckets[b]:
                slot = (h + shift * (h >> 32 | 1)) % len(keys)
                free[slot], self.slots[slot] = 0, n
        for b, slot in zip(alone, (s for s in range(len(keys)) if free[s]), strict=True):
            self.shifts[b], self.slots[slot] = ~slot, buckets[b][0][1]

    def find(self, key: bytes) -> int | None:
        """The key's number, or None if it isn't one of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        n = self.slots[~shift if shift < 0 else (h + shift * (h >> 32 | 1)) % len(self.keys)]
        return n if self.keys[n] == key else None


class Vocabulary:
    """Tokens by rank, with the lookups of both tiers."""

    def __init__(self, rank_file: str, pattern: str = PATTERN) -> None:
        with open(rank_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.ids = list(self.ranks.values())
        self.whole = PerfectHash(list(self.ranks))
        self.pattern = pattern
        self.known: dict[bytes, bytes] = {}
        self.tokens: pa.Array | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "tokens": None}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that isn't a token: merge neighbours of the lowest rank, leftmost first."""
        size, rank_of, push, pop = len(piece), self.ranks.get, heapq.heappush, heapq.heappop
        after, before = [*range(1, size + 2)], [*range(-1, size)]
        pair = [rank_of(piece[i:i + 2]) for i in range(size - 1)]
        pair.append(None)
        heap = [r * size + i for i, r in enumerate(pair) if r is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(pop(heap), size)
            if pair[i] != rank:
                continue  # one of the two has been merged with another neighbour
            gone = after[i]
            after[i] = end = after[gone]
            pair[gone] = pair[i] = None
            if end < size:
                before[end] = i
                pair[i] = r = rank_of(piece[i:after[end]])
                if r is not None:
                    push(heap, r * size + i)
            if (left := before[i]) >= 0:
                pair[left] = r = rank_of(piece[left:end])
                if r is not None:
                    push(heap, r * size + left)
        ids, i = [], 0
        while i < size:
            ids.append(rank_of(piece[i:after[i]]))
            i = after[i]
        return ids

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word and the white space before it, as unsigned 32-bit integers.

        Pre-tokens never reach from a letter or sign to the white space after it. Words
        that begin with white space and end without can so be cut in one go.
        """
        known: dict[bytes, list[int]] = {}
        joined = [SPACE[word[0]] and not word[-4:].decode(errors="ignore")[-1:].isspace() for word in words]
        pieces = iter(regex.findall(self.pattern, b"".join(compress(words, joined)).decode()))
        for word, together in zip(words, joined, strict=True):
            ids, left = array("I"), len(word)
            own = pieces if together else iter(regex.findall(self.pattern, word.decode()))
            while left:
                piece = next(own).encode()
                left -= len(piece)
                if (found := known.get(piece)) is None:
                    n = self.whole.find(piece)
                    known[piece] = found = self.merge(piece) if n is None else [self.ids[n]]
                ids.extend(found)
            yield ids.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start; null counts as empty."""
        words = split_spaced_words(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        unique = words.unique.to_pylist()
        new = [word for word in unique if word not in self.known]
        self.known.update(zip(new, self.encode_words(new), strict=True))
        coded = [*map(self.known.__getitem__, unique)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = gather(np.frombuffer(b"".join(coded), np.uint32), np.cumsum(lengths) - lengths, lengths, words.codes)
        return ids, np.concatenate([[0], np.cumsum(lengths[words.codes])])[words.bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The bytes of all texts end to end, and where each text starts in them."""
        if self.tokens is None:
            table: list[bytes | None] = [None] * (max(self.ids) + 1)
            for token, rank in self.ranks.items():
                table[rank] = token
            self.tokens = pa.array(table, pa.large_binary())
        return _joined(self.tokens, ids, bounds)


def _joined(table: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The table's strings for all ids, end to end, and the places of ``bounds`` in them."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    return memoryview(taken.buffers()[2] or b"") if len(ids) else memoryview(b""), offsets[bounds]


def encode_documents(docs: DataFrame, rank_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers; null texts have none, as empty ones.

    A column that has the name ``ids_column`` already is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))
    docs = docs.drop(ids_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text_column):
            ids, bounds = vocabulary.value.encode(batch.column(text_column))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids_column])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))]))


def decode_documents(docs: DataFrame, rank_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Replace the token ids of each row by the text that they encode; null ids give an empty text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))
    others = [c for c in docs.columns if c not in (ids_column, text_column)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_column).fill_null([])
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            data, at = vocabulary.value.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
            texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                                             names=[*others, text_column])

    fields = [docs.schema[c] for c in others]
    return docs.select(*others, ids_column).mapInArrow(decode, T.StructType([*fields, T.StructField(text_column, T.StringType())]))


def round_trip_digests(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every whole text, and return digests of both results.

    Returns id, n_tokens, ids_sha256 (decimal ids joined by one space) and
    decoded_sha256 (decoded bytes) for each row; null counts as an empty text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))

    def digests(data: memoryview, at: np.ndarray, cut: int = 0) -> pa.Array:
        return pa.array([hashlib.sha256(data[a:max(a, b - cut)]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = pa.array([f"{n} ".encode() for n in range(max(vocabulary.value.ids) + 1)], pa.large_binary())
        for batch in in_slices(batches, "text"):
            ids, bounds = vocabulary.value.encode(batch.column("text"))
            yield pa.record_batch({
                "id": batch.column("id"), "n_tokens": pa.array(np.diff(bounds)),
                "ids_sha256": digests(*_joined(decimals, ids, bounds), cut=1),
                "decoded_sha256": digests(*vocabulary.value.decode(ids, bounds))})

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)
