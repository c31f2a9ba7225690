"""Align the tokens of two tokenizers and count which of their ids go together.

Both tokenizers are run on the same bytes. Most words come out alike, so ids whose
tokens have the same bytes are paired beforehand, and their documents are counted in
one vector as long as the vocabulary. Only the other pairs are counted by a shuffle.

Texts are tokenized word by word: no token of either vocabulary goes on from a word
into the space after it. Each distinct word of a slice is so tokenized and aligned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import keep
from hearth.llm.words import gather, in_slices, split_spaced_words

KNOWN_WORDS = 500_000
BATCH_CHARS = 200_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in order, for
    the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Aligned:
    """For words, end to end: their numbers of tokens and groups, their links and their groups as text.

    ``whole`` is False for words whose tokens don't give back their bytes.
    """

    def __init__(self, tokenizers: TokenizerPair, words: pa.Array) -> None:
        ids = tokenizers.encode(words)
        self.whole = np.array([pair is not None for pair in ids], bool)
        ids = [pair or (b"", b"") for pair in ids]
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in (zip(*ids, strict=True) if ids else ((), ())))
        self.n_a, self.n_b = (np.fromiter((len(pair[side]) // 4 for pair in ids), np.int64, len(ids)) for side in (0, 1))

        # Bytes where a token ends, in either vocabulary. Between two such ends, one token of each side lies: a link.
        ends_a, ends_b = np.cumsum(tokenizers.lengths_a[a]), np.cumsum(tokenizers.lengths_b[b])
        size = int(ends_a[-1]) + 1 if len(a) else 1
        stop_a, stop_b = np.zeros(size, bool), np.zeros(size, bool)
        stop_a[ends_a], stop_b[ends_b] = True, True
        ends = np.flatnonzero(stop_a | stop_b)
        self.keys = a[np.searchsorted(ends_a, ends)] * np.int64(len(tokenizers.lengths_b)) + b[np.searchsorted(ends_b, ends)]
        both = np.flatnonzero(stop_a & stop_b)
        word_ends = np.concatenate([[0], ends_a])[np.cumsum(self.n_a)]
        self.n_links = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        self.n_groups = np.diff(np.searchsorted(both, word_ends, side="right"), prepend=0)

        # Groups as text: the group's ids of the first side, then those of the second.
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        parts = np.concatenate([2 * a + stop_b[ends_a], 2 * (b + len(tokenizers.lengths_a)) + stop_a[ends_b]])[order]
        text = tokenizers.decimals.take(pa.array(parts))
        at = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])] if len(parts) else np.zeros(len(ids) + 1, np.int64)
        self.text = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), text.buffers()[2]])


class TokenizerPair:
    """A byte-level vocabulary (first) and a sentencepiece vocabulary with byte fallback (second)."""

    def __init__(self, first_file: str, second_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first_file), SentencePieceProcessor(model_file=second_file)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        tokens_a = [b""] * self.first.get_vocab_size()
        for token, n in self.first.get_vocab().items():
            tokens_a[n] = bytes(letters.get(c, 0) for c in token)
        pieces = [self.second.id_to_piece(n) for n in range(self.second.vocab_size())]
        tokens_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.lengths_a, self.lengths_b = (np.array([*map(len, tokens)], np.int64) for tokens in (tokens_a, tokens_b))
        self.tokens_b = pa.array(tokens_b, pa.large_binary())
        self.space = self.second.piece_to_id("▁")
        same = {token: n for n, token in enumerate(tokens_b) if not (self.second.is_byte(n) or self.second.is_control(n) or self.second.is_unknown(n))}
        #: For each id of the first vocabulary, the id of the second whose token has the same bytes, or -1.
        self.twins = np.array([same.get(token, -1) for token in tokens_a], np.int64)
        signs = [(n, sign) for side, marks in ((tokens_a, ",|"), (tokens_b, ",;")) for n in range(len(side)) for sign in marks]
        self.decimals = pa.array([f"{n}{sign}".encode() for n, sign in signs], pa.large_binary())
        self.known: dict[bytes, tuple[bytes, bytes] | None] = {}

    def encode(self, words: pa.Array) -> list[tuple[bytes, bytes] | None]:
        """Ids of each word by both tokenizers, or None where they don't give back its bytes."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        unique = words.to_pylist()
        new = [word for word in unique if word not in self.known]
        apart = [word for word in new if word[-4:].decode(errors="ignore")[-1:].isspace() or "▁".encode() in word]
        joined = [*set(new).difference(apart)]
        start, size = 0, 0
        for n, word in enumerate(joined):
            size += len(word)
            if size >= BATCH_CHARS or n + 1 == len(joined):
                self._learn(joined[start:n + 1])
                start, size = n + 1, 0
        for word in apart:
            self._learn([word])
        return [*map(self.known.__getitem__, unique)]

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize words that follow each other in one text. The second tokenizer adds the first word's space itself."""
        data = b"".join(words)
        text = data.decode()
        a = np.array(self.first.encode(text, add_special_tokens=False).ids, np.int32)
        b = np.array(self.second.encode(text[1:], num_threads=1) or [self.space], np.int32)
        if b"".join(self.tokens_b.take(pa.array(b)).to_pylist()) != data:
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                for word in words:
                    self._learn([word])
            return
        ends = np.cumsum([*map(len, words)])
        cuts = [np.searchsorted(np.cumsum(lengths[ids]), ends) + 1 for lengths, ids in ((self.lengths_a, a), (self.lengths_b, b))]
        for word, a0, a1, b0, b1 in zip(words, chain([0], cuts[0]), cuts[0], chain([0], cuts[1]), cuts[1], strict=False):
            self.known[word] = a[a0:a1].tobytes(), b[b0:b1].tobytes()


@lru_cache(maxsize=2)
def tokenizer_pair(first_file: str, second_file: str) -> TokenizerPair:
    """The pair, loaded once for each Python worker."""
    return TokenizerPair(first_file, second_file)


ALIGNED = "slice long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, keys array<long>, times array<int>"


def align_documents(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Align the tokens of every text (columns id and text).

    ``keys`` are the distinct pairs of linked ids, as first id * size of the second
    vocabulary + second id, and ``times`` how often each is linked. Rows of one slice stood
    together.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(first_file, second_file)
        number = TaskContext.get().partitionId() << 32
        for batch in in_slices(batches, "text", 4 << 20):
            number += 1
            words = split_spaced_words(batch.column("text"), only_at_spaces=True)
            found = Aligned(tokenizers, words.unique)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            good = np.ones(batch.num_rows, bool)
            good[row[~found.whole[words.codes]]] = False
            codes, row = words.codes[good[row]], row[good[row]]
            starts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            total = lambda each: pa.array(np.diff(np.concatenate([[0], np.cumsum(each[codes])])[starts]))

            text = found.text.take(pa.array(codes))
            at = (np.frombuffer(text.buffers()[1], np.int64)[starts] if len(codes) else starts).tolist()
            data = memoryview(text.buffers()[2] or b"") if len(codes) else b""
            digests = [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:], strict=True)]

            distinct, key = np.unique(found.keys, return_inverse=True)
            links = gather(key, np.cumsum(found.n_links) - found.n_links, found.n_links, codes)
            links = np.repeat(row, found.n_links[codes]) * np.int64(max(len(distinct), 1)) + links
            links.sort()
            first = np.flatnonzero(np.diff(links, prepend=-1))
            row, key = np.divmod(links[first], max(len(distinct), 1))
            bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch({
                "slice": pa.array(np.full(batch.num_rows, number)), "id": batch.column("id"),
                "n_a": total(found.n_a), "n_b": total(found.n_b), "n_groups": total(found.n_groups), "n_links": total(found.n_links),
                "groups_sha256": pa.array(digests, pa.string()), "keys": pa.ListArray.from_arrays(bounds, pa.array(distinct[key])),
                "times": pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(first, len(links))).astype(np.int32)))})

    return docs.mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Documents of each pair of linked ids, summed over slices (columns slice, key and docs).

    Pairs of tokens with the same bytes are counted in a vector for each task; they have no slice.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(first_file, second_file)
        size, twins = len(tokenizers.lengths_b), tokenizers.twins
        vector = np.zeros(len(twins), np.int64)
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy()
            same = twins[keys // size] == keys % size
            vector += np.bincount(keys[same] // size, minlength=len(twins))
            codes, slices = np.unique(batch.column("slice").to_numpy(), return_inverse=True)
            slices = np.repeat(slices, lists.value_lengths().to_numpy())[~same]
            order = np.lexsort((keys[~same], slices))
            slices, keys = slices[order], keys[~same][order]
            first = np.flatnonzero((np.diff(slices, prepend=-1) != 0) | (np.diff(keys, prepend=-1) != 0))
            yield pa.record_batch({"slice": pa.array(codes[slices[first]], pa.int64()), "key": pa.array(keys[first]), "docs": pa.array(np.diff(np.append(first, len(keys))))})
        used = np.flatnonzero(vector)
        yield pa.record_batch({"slice": pa.nulls(len(used), pa.int64()), "key": pa.array(used * size + twins[used]), "docs": pa.array(vector[used])})

    return aligned.select("slice", "keys").mapInArrow(count, "slice long, key long, docs long")


SCORED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text, and rate its links by the whole corpus.

    ``first_file`` is a byte-level vocabulary, which reads a space and the text;
    ``second_file`` a sentencepiece model that adds this space itself. Places where tokens of both end cut the
    text into groups. Two tokens are linked where their bytes overlap, and a pair of ids
    counts as many documents as link it.

    Returns for each row id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest of their first id), count_sum (over all links) and groups_sha256
    (digest of ``a1,a2|b1;a3|b2,b3``). Texts that are null, empty or that the tokens don't
    give back, such as those with U+2581, have zeros and an empty digest.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    aligned = keep(align_documents(rows, first_file, second_file), "aligned-documents")
    counts = keep(count_pairs(aligned, first_file, second_file), "pair-counts")

    tokenizers = tokenizer_pair(first_file, second_file)
    size, twins = len(tokenizers.lengths_b), tokenizers.twins
    others = keep(counts.where("slice IS NOT NULL").groupBy("key").agg(F.sum("docs").alias("count")), "other-pairs")
    same = counts.where("slice IS NULL").groupBy("key").agg(F.sum("docs").alias("count"))
    # One row for each id of the first vocabulary at most.
    first_ids = same.select("key", "count", F.lit(True).alias("same")).union(others.select("key", "count", F.lit(False))) \
        .groupBy(F.expr(f"key div {size}").alias("a")).agg(F.max("count").alias("best"), F.coalesce(F.max(F.when(F.col("same"), F.col("count"))), F.lit(0)).alias("own")).toArrow()
    own, best = np.zeros(len(twins), np.int64), np.zeros(len(twins), np.int64)
    own[first_ids["a"].to_numpy()], best[first_ids["a"].to_numpy()] = first_ids["own"].to_numpy(), first_ids["best"].to_numpy()
    vectors = docs.sparkSession.sparkContext.broadcast((own, best, twins))

    def rate(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        own, best, twins = vectors.value
        lists, times = rows["keys"].combine_chunks(), rows["times"].combine_chunks().flatten().to_numpy()
        keys = lists.flatten().to_numpy()
        a = keys // size
        count = own[a]
        other = twins[a] != keys % size
        known = pairs["key"].to_numpy()
        order = np.argsort(known)
        count[other] = pairs["count"].to_numpy()[order][np.searchsorted(known, keys[other], sorter=order)]
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        total = lambda each: pa.array(np.diff(np.concatenate([[0], np.cumsum(each * times)])[ends]))
        return pa.table({name: rows[name] for name in ("id", "n_a", "n_b", "n_groups", "n_links")}
                        | {"n_best": total(count == best[a]), "count_sum": total(count), "groups_sha256": rows["groups_sha256"]})

    pairs = counts.where("slice IS NOT NULL").select("slice", "key").join(others, "key")
    return aligned.groupBy("slice").cogroup(pairs.groupBy("slice")).applyInArrow(rate, SCORED).withColumnRenamed("id", id_column)
