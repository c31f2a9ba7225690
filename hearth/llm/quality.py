"""Document quality by Bradley-Terry ranking.

A document's worth is a weighted sum of features of its text. The weights are
learned from all pairs of a preferred and a rejected document, by logistic loss on the
difference of their features. A quantile of the learned worths separates the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import keep
from hearth.llm.words import in_slices, split_words, text_bytes

#: Kinds of bytes: each ASCII character that is no letter or digit by itself, then digits, capitals, small letters, the rest.
KINDS = np.full(256, 255, np.int64)
_SINGLE = [b for b in range(128) if not chr(b).isalnum()]
KINDS[_SINGLE] = range(len(_SINGLE))
for _n, _bytes in enumerate((range(48, 58), range(65, 91), range(97, 123), range(128, 256))):
    KINDS[list(_bytes)] = len(_SINGLE) + _n
N_KINDS = len(_SINGLE) + 4
N_FEATURES = N_KINDS + 5
#: Cells for each unit of worth.
CELLS = 8


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each kind of byte, then length, word length and three measures of repetition."""
    data, offsets = text_bytes(texts)
    rows, sizes = len(texts), np.diff(offsets)
    of = np.repeat(np.arange(rows) * N_KINDS, sizes)
    kinds = np.bincount(of + KINDS[data], minlength=rows * N_KINDS).reshape(rows, N_KINDS)
    words = split_words(texts, lower=True)
    n = np.diff(words.bounds)
    text = np.repeat(np.arange(rows), n)
    pairs, counts = np.unique(text * np.int64(max(len(words.unique), 1)) + words.codes, return_counts=True)
    text_of = pairs // max(len(words.unique), 1)
    top = np.zeros(rows)
    np.maximum.at(top, text_of, counts)
    again = np.bincount(text[1:][(words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])], minlength=rows)
    some, some_bytes = np.maximum(n, 1), np.maximum(sizes, 1)
    return np.column_stack([np.sqrt(kinds / some_bytes[:, None]), np.log1p(n) / 10, np.log1p(sizes / some) / 3,
                            np.bincount(text_of, minlength=rows) / some, top / some, np.sqrt(again / some)])


class QualityModel(NamedTuple):
    """Feature weights, and the worth that separates rejected from preferred documents."""

    weights: np.ndarray
    border: float


def _feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)


def _cells(rows: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, numbers of cells of equal worth, and the count and summed features of the documents in each cell."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _feature_rows(batch)
            keys, group = np.unique(np.column_stack([batch.column("label").to_numpy(), np.floor(x @ w * CELLS)]).astype(np.int64), axis=0, return_inverse=True)
            order = np.argsort(group.ravel(), kind="stable")
            counts = np.bincount(group.ravel(), minlength=len(keys))
            sums = np.add.reduceat(x[order], np.cumsum(counts) - counts) if len(x) else x
            yield pa.record_batch({"label": pa.array(keys[:, 0]), "cell": pa.array(keys[:, 1]), "n": pa.array(counts), "x": pa.array(list(sums), pa.list_(pa.float64()))})

    cells = rows.mapInArrow(add, "label long, cell long, n long, x array<double>").groupBy("label", "cell") \
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("x")[k]) for k in range(N_FEATURES)]).alias("x")).orderBy("label", "cell").toPandas()
    return cells["label"].to_numpy(), cells["cell"].to_numpy(), cells["n"].to_numpy(float), np.array(cells["x"].tolist()).reshape(-1, N_FEATURES)


def fit_pairs(rows: DataFrame, ridge: float = 1e-3) -> np.ndarray | None:
    """Weights w that make ``sigmoid(w @ (better - worse))`` likely over all pairs, by Newton's method.

    A document meets the other kind cell by cell: documents of nearly the same worth count
    with their mean worth, so the work grows with the documents and not with the pairs.
    ``rows`` has label and features. None if either kind is missing.
    """
    w = np.zeros(N_FEATURES)
    for _ in range(12):
        label, cell, n, x = _cells(rows, w)
        good, bad = label == 1, label == 0
        if not (good.any() and bad.any()):
            return None
        worth = x @ w / n
        pairs = n[good].sum() * n[bad].sum()
        miss = 1 / (1 + np.exp(np.clip(worth[good][:, None] - worth[bad], -30, 30)))
        slope = (x[good].T @ (miss @ n[bad]) - x[bad].T @ (n[good] @ miss)) / pairs - ridge * w
        bend = miss * (1 - miss)
        each = np.zeros(len(n))
        each[good], each[bad] = bend @ n[bad] / pairs, n[good] @ bend / pairs
        bends = [(cell[kind], each[kind]) for kind in (bad, good)]

        def squares(batches: Iterator[pa.RecordBatch], w: np.ndarray = w, bends: list = bends) -> Iterator[pa.RecordBatch]:
            total = np.zeros((N_FEATURES, N_FEATURES))
            for batch in batches:
                x = _feature_rows(batch)
                bad, good = (np.interp(np.floor(x @ w * CELLS), *kind) for kind in bends)
                total += (x * np.where(batch.column("label").to_numpy() == 1, good, bad)[:, None]).T @ x
            yield pa.record_batch({"total": pa.array([total.ravel()], pa.list_(pa.float64()))})

        own = sum(np.array(row.total) for row in rows.mapInArrow(squares, "total array<double>").collect()).reshape(N_FEATURES, N_FEATURES)
        cross = x[good].T @ bend @ x[bad] / pairs
        step = np.linalg.solve(own - cross - cross.T + ridge * np.eye(N_FEATURES), slope)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> QualityModel | None:
    """Learn from all labelled documents.

    Label 1 marks preferred and 0 rejected documents; other labels are left out.
    Features are computed once and kept in the shared folder; the driver gets sums of
    them. None if either kind is missing.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 4 << 20):
            yield pa.record_batch({"id": batch.column("id"), "features": pa.array(list(text_features(batch.column("text")).astype(np.float32)), pa.list_(pa.float32()))})

    # The features are joined with the labels, as they are shorter than the texts.
    measured = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(features, "id long, features array<float>")
    rows = keep(measured.join(marked, "id").select("label", "features"), "quality-features")
    weights = fit_pairs(rows)
    if weights is None:
        return None

    def worths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"worth": pa.array(_feature_rows(batch) @ weights)})

    total, rejected = rows.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    # The worths on both sides of the border, if as many documents are below it as are rejected.
    sides = [(rejected - 0.5) / total, (rejected + 0.5) / total]
    border = rows.mapInArrow(worths, "worth double").agg(F.percentile_approx("worth", sides, 1_000_000)).first()[0]
    return QualityModel(weights, sum(border) / 2)


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text_column: str = "text", *,
                  threshold: float = 0.3) -> DataFrame:
    """Score every whole text from 0 to 1; documents at the model's border get ``threshold``.

    Null texts count as empty. Without a model all scores are 0.5. Returns id, score
    and predicted, which is 1 from ``threshold`` on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_slices(batches, "text", 4 << 20):
            scores = np.full(batch.num_rows, 0.5)
            if model is not None:
                above = text_features(batch.column("text")) @ model.weights - model.border
                scores = 1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 - threshold) / threshold)
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(scores)})

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(score, "id long, score double") \
        .select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
