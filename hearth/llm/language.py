"""Language identification by unigram pieces, summed over all segmentations.

A language gives each piece of a fixed public vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over its bytes computes; a text's is the product over its words.
Piece probabilities are learned by expectation maximisation over the same sums.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.storage import keep
from hearth.llm.words import SPACE, in_slices, split_words, text_bytes

PART = 32  # words of more bytes are scored by steps, and learned from in parts of so many bytes
BLOCK = 1 << 15
STEPS = 256
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Vocabulary pieces without white space, found in byte matrices by a rolling hash."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            tokens = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
        tokens |= {bytes([b]) for b in range(256)}
        kept = [t for t in tokens if not SPACE[np.frombuffer(t, np.uint8)].any()]
        self.lengths = sorted({len(t) for t in kept})
        with np.errstate(over="ignore"):
            hashes = np.array([self._hash(t) for t in kept], np.uint64)
        self.hashes = np.sort(hashes)
        self.count = len(kept)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    @staticmethod
    def _hash(token: bytes) -> np.uint64:
        h = np.uint64(0)
        for byte in token:
            h = (h + np.uint64(byte + 1)) * _BASE
        return h

    def find(self, rows: np.ndarray, sizes: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length: the number of the piece at each place of each row, or ``count`` if there is none.

        ``rows`` stand in falling order of ``sizes``; rows shorter than a length are left out of its table.
        """
        found, h = {}, np.zeros(rows.shape, np.uint64)
        codes = rows.astype(np.uint64) + np.uint64(1)
        for length in range(1, min(self.lengths[-1], rows.shape[1]) + 1):
            active = int(np.searchsorted(-sizes, -length, side="right"))
            h = (h[:active, :rows.shape[1] - length + 1] + codes[:active, length - 1:]) * _BASE
            if length not in self.lengths:
                continue
            numbers = np.full(h.shape, self.count, np.int32)
            maybe = self.seen[h >> np.uint64(42)]
            at = np.searchsorted(self.hashes, h[maybe])
            at[at == self.count] = 0
            numbers[maybe] = np.where(self.hashes[at] == h[maybe], at, self.count)
            found[length] = numbers
        return found


class Parts(NamedTuple):
    """Words cut into parts of at most PART bytes, longest first: a zero-padded row and the word of each part."""

    rows: np.ndarray
    sizes: np.ndarray
    word: np.ndarray


def _parts(words: pa.Array) -> Iterator[Parts]:
    """The parts of all words, in blocks of bounded size."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    each = -(-lengths // PART)
    last = np.cumsum(each)
    for start in range(0, int(each.sum()), BLOCK):
        number = np.arange(start, min(start + BLOCK, last[-1]))
        word = np.searchsorted(last, number, side="right")
        number -= (last - each)[word]
        sizes = np.minimum(PART, lengths[word] - number * PART)
        order = np.argsort(-sizes, kind="stable")
        word, sizes, starts = word[order], sizes[order], (offsets[word] + number * PART)[order]
        places = starts[:, None] + np.arange(sizes[0])
        inside = np.arange(places.shape[1]) < sizes[:, None]
        yield Parts(np.where(inside, data[np.minimum(places, len(data) - 1)], 0).astype(np.uint8), sizes, word)


def _forward(parts: Parts, found: dict[int, np.ndarray], p: np.ndarray) -> np.ndarray:
    """``sums[e]``: the probability of each part's first e bytes over all segmentations, for each language."""
    sums = np.zeros((parts.rows.shape[1] + 1, len(parts.sizes), p.shape[1]))
    sums[0] = 1
    for end in range(1, len(sums)):
        active = int(np.searchsorted(-parts.sizes, -end, side="right"))
        for length, numbers in found.items():
            if length <= end:
                sums[end, :active] += sums[end - length, :active] * p[numbers[:active, end - length]]
    return sums


def _long_scores(words: list[np.ndarray], pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """Log probability of words of any length, longest first, in memory that doesn't grow with them.

    The sums of the last bytes, as many as the longest piece has, are carried from step to
    step. They are scaled as they shrink; long doubles hold their range in between.
    """
    reach, lengths = pieces.lengths[-1], np.array(pieces.lengths)
    scores = np.zeros((len(words), p.shape[1]))
    sums = np.zeros((len(words), reach + STEPS, p.shape[1]), np.longdouble)
    sums[:, reach - 1] = 1
    scale = np.zeros(scores.shape, np.longdouble)
    for start in range(0, len(words[0]), STEPS):
        words = [word for word in words if len(word) > start]
        sums, scale = sums[:len(words)], scale[:len(words)]
        known = min(reach - 1, start)  # bytes before the step in which a piece may begin
        rows = np.zeros((len(words), reach - 1 + STEPS), np.uint8)
        for row, word in zip(rows, words, strict=True):
            part = word[start - known:start + STEPS]
            row[reach - 1 - known:reach - 1 - known + len(part)] = part
        found = pieces.find(rows, np.full(len(words), rows.shape[1]))
        starts = np.arange(STEPS)[:, None] + reach - lengths
        numbers = np.stack([found[length][:, starts[:, n]] for n, length in enumerate(pieces.lengths)], axis=2)
        numbers[:, starts < reach - 1 - known] = pieces.count
        for end in range(min(STEPS, len(words[0]) - start)):
            sums[:, reach + end] = (sums[:, reach + end - lengths] * p[numbers[:, end]]).sum(axis=1)
        last = np.array([min(STEPS, len(word) - start) for word in words])
        top = sums[np.arange(len(words)), reach + last - 1]
        scale += np.log(top)
        scores[:len(words)] = scale
        sums[:, :reach] = sums[:, STEPS:] / top[:, None]
    return scores


def word_scores(words: pa.Array, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language. ``p`` has a row for each piece and a last row of zeros."""
    scores = np.zeros((len(words), p.shape[1]))
    data, offsets = text_bytes(words)
    long = np.diff(offsets) > PART
    short = np.flatnonzero(~long)
    for parts in _parts(words.take(pa.array(short))):
        sums = _forward(parts, pieces.find(parts.rows, parts.sizes), p)
        scores[short[parts.word]] = np.log(sums[parts.sizes, np.arange(len(parts.sizes))])
    order = np.flatnonzero(long)
    order = order[np.argsort(-np.diff(offsets)[order], kind="stable")]
    for start in range(0, len(order), STEPS):
        group = order[start:start + STEPS]
        scores[group] = _long_scores([data[offsets[n]:offsets[n + 1]] for n in group], pieces, p)
    return scores


def expected_counts(words: pa.Array, weights: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """How often each language is expected to use each piece in ``weights[word, language]`` copies of the words.

    Of long words, the parts are counted one by one.
    """
    counts = np.zeros((pieces.count + 1, p.shape[1]))
    for parts in _parts(words):
        found = pieces.find(parts.rows, parts.sizes)
        sums = _forward(parts, found, p)
        each = np.arange(len(parts.sizes))
        after = np.zeros_like(sums)
        after[parts.sizes, each] = weights[parts.word] / sums[parts.sizes, each]
        for place in range(len(sums) - 2, -1, -1):
            for length, table in found.items():
                if place + length >= len(sums):
                    continue
                active = int(np.searchsorted(-parts.sizes, -(place + length), side="right"))
                numbers = table[:active, place]
                onward = p[numbers] * after[place + length, :active]
                after[place, :active] += onward
                used = sums[place, :active] * onward
                for language in range(p.shape[1]):
                    counts[:, language] += np.bincount(numbers, used[:, language], len(counts))
    return counts[:-1]


class LanguageModel(NamedTuple):
    """Piece probabilities of the learned languages; the last row of ``p`` is zero."""

    languages: list[str]
    pieces: Pieces
    p: np.ndarray


def _normal(counts: np.ndarray) -> np.ndarray:
    smooth = counts + 0.05
    return np.vstack([smooth / smooth.sum(axis=0), np.zeros((1, counts.shape[1]))])


def learn_languages(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", *, documents_per_language: int = 3000, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from about ``documents_per_language`` documents of each language, chosen by a hash of the id.

    Rows without a language or text are left out. Counting and expectation steps
    run in tasks; the driver sees one number for each piece and language.
    """
    spark = docs.sparkSession
    known = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = dict(known.groupBy(language_column).count().orderBy(language_column).collect())
    languages, pieces = list(sizes), Pieces(rank_file)
    if not languages:
        return LanguageModel([], pieces, np.zeros((pieces.count + 1, 0)))
    rate = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, documents_per_language / n)))
    number = F.create_map(*(F.lit(x) for n, name in enumerate(languages) for x in (name, n)))
    drawn = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(drawn < rate[F.col(language_column)]) \
        .select(number[F.col(language_column)].alias("language"), F.col(text_column).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            language = np.repeat(batch.column("language").to_numpy(), np.diff(words.bounds))
            both, n = np.unique(words.codes * np.int64(len(languages)) + language, return_counts=True)
            yield pa.record_batch({"language": pa.array((both % len(languages)).astype(np.int32)),
                                   "word": words.unique.take(pa.array(both // len(languages))).cast(pa.binary()), "n": pa.array(n)})

    words = keep(sample.mapInArrow(count_words, "language int, word binary, n long")
                 .groupBy("language", "word").agg(F.sum("n").alias("n")), "language-words")
    shared = spark.sparkContext.broadcast(pieces)
    p = _normal(np.ones((pieces.count, len(languages))))
    for _ in range(rounds):
        now = p

        def expect(batches: Iterator[pa.RecordBatch], p: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(p) - 1, p.shape[1]))
            for batch in batches:
                weights = np.zeros((batch.num_rows, p.shape[1]))
                weights[np.arange(batch.num_rows), batch.column("language").to_numpy()] = batch.column("n").to_numpy()
                total += expected_counts(batch.column("word"), weights, shared.value, p)
            piece, language = np.nonzero(total)
            yield pa.record_batch({"piece": pa.array(piece), "language": pa.array(language), "n": pa.array(total[piece, language])})

        counts = np.zeros((pieces.count, len(languages)))
        found = words.mapInArrow(expect, "piece long, language long, n double") \
            .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts[found["piece"], found["language"]] = found["n"]
        p = _normal(counts)
    return LanguageModel(languages, pieces, p)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", *,
                       prediction_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """Add the predicted language and its score to each row, from its whole text alone.

    The score is the probability of the predicted language among the learned ones.
    Null texts, texts without a letter, and all texts if no language is learned get
    ``und`` with score 0. Columns that have the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(prediction_column, score_column, "_letters")
    kept = docs.columns

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, pieces, p = shared.value
        names = pa.array([*languages, UNKNOWN])
        for batch in in_slices(batches, text_column):
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages:
                words = split_words(batch.column(text_column), lower=True)
                scores = word_scores(words.unique, pieces, p)
                for n, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    total = scores[words.codes[a:b]].sum(axis=0)
                    best[n] = total.argmax()
                    score[n] = 1 / np.exp(total - total.max()).sum()
                none = ~batch.column("_letters").fill_null(False).to_numpy(zero_copy_only=False)
                best[none], score[none] = len(languages), 0
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), names.take(pa.array(best)), pa.array(score)],
                                             names=[*kept, prediction_column, score_column])

    fields = [*docs.schema.fields, T.StructField(prediction_column, T.StringType()), T.StructField(score_column, T.DoubleType())]
    return docs.withColumn("_letters", has_letter(text_column)).mapInArrow(identify, T.StructType(fields))


def has_letter(text: str) -> Column:
    """Whether the text column holds a letter of any script; null if it is null."""
    return F.col(text).rlike(r"\p{L}")
