"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns unit vectors by three rounds of random signs and a fast Hadamard
transform, and finds the nearest signed axis. The axes of two or more such rotations
name a vector's cell, so that cells grow in number with the table, not in size. A query
visits the cells that are nearest by all rotations together and ranks what it finds
there by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import keep

CELL_ROWS = 50
HASHED_ROWS = 1024  # vectors turned at once: few enough for the processor's cache
COUNTERS = 1 << 18
_FOUND = "query_id long, vec_id long, score double"
_GROUP = ["part", "query_slice", "slice"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; rows have a power of two of columns.

    It works on columns that lie together in memory, so that every step adds long runs of numbers.
    """
    rows, size = x.shape
    x, half = np.ascontiguousarray(x.T), 1
    while half < size:
        pairs = x.reshape(-1, 2, half * rows)
        x = np.empty_like(x)
        sums = x.reshape(pairs.shape)
        np.add(pairs[:, 0], pairs[:, 1], out=sums[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=sums[:, 1])
        half *= 2
    return x.T / np.sqrt(size)


class CrossPolytope:
    """Pseudo-rotations that name 2 ** ``bits`` cells in each table.

    A rotation gives cell 2a for axis a and 2a + 1 for its opposite. All rotations but
    the last name a cell's part of the table, the last one its place in the part.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 3) -> None:
        self.size = 1 << max(dimension - 1, 1).bit_length()
        rotations = max(2, ceil(bits / self.size.bit_length()))
        self.cells = [1 << max(1, (bits + n) // rotations) for n in range(rotations)]
        self.parts = prod(self.cells[:-1])
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, rotations, 3, self.size))

    def nearness(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """For each rotation, how near each vector is to each cell's axis."""
        unit = np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, self.size - vectors.shape[1])))
        near = []
        for cells, rounds in zip(self.cells, self.signs[table], strict=True):
            x = unit
            for signs in rounds:
                x = hadamard(x * signs)
            x = x[:, :cells // 2]
            near.append(np.stack([x, -x], axis=2).reshape(len(x), cells))
        return near

    def part(self, axes: list[np.ndarray], table: int) -> np.ndarray:
        """The part of the table that the axes of all rotations but the last name."""
        return table * self.parts + np.ravel_multi_index(axes[:-1], self.cells[:-1])

    def places(self, probes: int) -> np.ndarray:
        """Rows of one rank for each rotation that can be among the ``probes`` nearest cells.

        A cell with ranks i, j, ... from 0 has (i + 1)(j + 1)... - 1 cells before it at least.
        """
        ranks, before = np.zeros((1, 0), int), np.ones(1, int)
        for cells in self.cells:
            old, new = np.nonzero(before[:, None] * np.arange(1, cells + 1) <= probes)
            ranks, before = np.column_stack([ranks[old], new]), before[old] * (new + 1)
        return ranks


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    v = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def deal_slices(asked: DataFrame, held: DataFrame, slice_rows: int, asked_parts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal both sides of each part into slices of about ``slice_rows`` rows.

    A row is repeated for each slice of the other side, so that every two rows of a part
    meet in exactly one group of part, query_slice and slice. ``asked_parts`` may give the
    column part of ``asked`` by a cheaper way. Parts share COUNTERS counters, which bounds
    the table of sizes; parts that share one get more slices than they need.
    """
    counter = F.pmod("part", F.lit(COUNTERS))

    def slices(rows: DataFrame, name: str) -> DataFrame:
        return F.broadcast(rows.groupBy(counter.alias("counter")).agg(F.ceil(F.count("*") / slice_rows).cast("int").alias(name)).where(F.col(name) > 1))

    asked_slices, held_slices = slices(asked if asked_parts is None else asked_parts, "asked_slices"), slices(held, "held_slices")

    def dealt(side: DataFrame, own: str, own_slices: str, other: str, other_slices: str) -> DataFrame:
        return side.withColumn("counter", counter).join(asked_slices, "counter", "left").join(held_slices, "counter", "left") \
            .withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.coalesce(own_slices, F.lit(1))).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other_slices, F.lit(1)) - 1))) \
            .drop("counter", "asked_slices", "held_slices")

    return dealt(asked, "query_slice", "asked_slices", "slice", "held_slices"), dealt(held, "slice", "held_slices", "query_slice", "asked_slices")


def best_of(asked: DataFrame, held: DataFrame, k: int, slice_rows: int, asked_parts: DataFrame | None = None) -> DataFrame:
    """The ``k`` best vectors for each query among those of the cells that it visits.

    ``held`` has part, fine (the cell in the part), id and vector; ``asked`` the same with
    a list of cells.
    """
    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        held = held.sort_by("fine")
        q, v = (_matrix(t.column("vector").combine_chunks()) for t in (asked, held))
        q_id, v_id = (t.column("id").to_numpy() for t in (asked, held))
        cells, starts = np.unique(held.column("fine").to_numpy(), return_index=True)
        spans = list(zip(cells, starts, [*starts[1:], len(v)], strict=True))
        wanted = asked.column("fine").combine_chunks()
        visits = np.zeros((len(q), 1 + max(cells[-1], pc.max(wanted.flatten()).as_py())), bool)
        visits[np.repeat(np.arange(len(q)), wanted.value_lengths()), wanted.flatten()] = True
        found = []
        for start in range(0, len(q), 256):
            some = slice(start, start + 256)
            scores = np.full((len(q[some]), len(v)), -np.inf)
            for cell, first, end in spans:
                asking = np.flatnonzero(visits[some, cell])
                scores[asking, first:end] = q[start + asking] @ v[first:end].T
            scores[q_id[some, None] == v_id] = -np.inf
            least = np.partition(scores, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
            slack = np.where(np.isfinite(least), 1e-9 * (1 + np.abs(least)), 0)
            a, b = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
            exact = (q[start + a] * v[b]).sum(axis=1)  # equal vectors get equal scores, wherever they stand in the matrix
            order = np.lexsort((v_id[b], -exact, a))
            a, b, exact = a[order], b[order], exact[order]
            top = np.arange(len(a)) - np.searchsorted(a, a) < k
            found.append((q_id[start + a[top]], v_id[b[top]], exact[top]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))

    asked, held = deal_slices(asked, held, slice_rows, asked_parts)
    found = asked.groupBy(*_GROUP).cogroup(held.groupBy(*_GROUP)).applyInArrow(rank, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding", *,
            k: int = 20, tables: int = 8, whole_rows: int = 4096, slice_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of the largest inner product with each row that ``queries`` selects, the row itself left out.

    Each of ``tables`` tables has a cell for about CELL_ROWS vectors, and a query visits
    0.65 * cells ** 0.62 of them: the share of the table that it scores falls as the table
    grows, and recall stays above 0.9 even for vectors without clusters. Tables of fewer than
    ``whole_rows`` vectors are searched whole, as are others for queries that found fewer
    than ``k``. The vectors and the queries of a part are dealt into slices of about
    ``slice_rows`` each, and every two slices meet in a group of their own.
    Vectors that are not :func:`usable` or have another length than most take no
    part. Rows that repeat an id count as one candidate by their best score.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    # Single-precision vectors are stored and shuffled as they are; all arithmetic is in double precision.
    kind = "array<float>" if vectors.select(vector_column).dtypes[0][1] == "array<float>" else "array<double>"
    rows = vectors.where(usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"), queries.alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    asking = rows.where("asks").select("id", "vector")

    def search_whole(asking: DataFrame) -> DataFrame:
        part, cell = F.lit(0).cast("long").alias("part"), F.lit(0)
        own = [F.col(name).alias(name) for name in ("id", "vector")]  # both sides come from one table, so each names its columns anew
        return best_of(asking.select(part, F.array(cell).alias("fine"), *own), rows.select(part, cell.alias("fine"), *own), k, slice_rows)

    if sizes["count"] < whole_rows:
        return search_whole(asking)
    bits = max(2, round(log2(sizes["count"] / CELL_ROWS)))
    probes = ceil(0.65 * 2 ** (0.62 * bits))
    hashing = spark.sparkContext.broadcast(CrossPolytope(sizes["size"], tables, bits))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(n, HASHED_ROWS) for n in range(0, whole.num_rows, HASHED_ROWS)):
                x = _matrix(batch.column("vector"))
                for table in range(tables):
                    axes = [near.argmax(axis=1) for near in hashing.value.nearness(x, table)]
                    yield pa.record_batch({"part": pa.array(hashing.value.part(axes, table)), "fine": pa.array(axes[-1].astype(np.int32)),
                                           "id": batch.column("id"), "vector": batch.column("vector")})

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
        """Small batches of queries, with the place of a query in its batch, the part and the part's cells of each visit."""
        places = hashing.value.places(probes)
        at_once = max(1, min(HASHED_ROWS, (1 << 22) // len(places)))
        for whole in batches:
            for batch in (whole.slice(n, at_once) for n in range(0, whole.num_rows, at_once)):
                x = _matrix(batch.column("vector"))
                for table in range(tables):
                    near = hashing.value.nearness(x, table)
                    order = [np.argsort(-n, axis=1, kind="stable") for n in near]
                    joint = sum(np.take_along_axis(n, o, axis=1)[:, ranks] for n, o, ranks in zip(near, order, places.T, strict=True))
                    chosen = np.argsort(-joint, axis=1, kind="stable")[:, :probes]
                    query = np.repeat(np.arange(len(x)), chosen.shape[1])
                    axes = [o[query, ranks[chosen.ravel()]] for o, ranks in zip(order, places.T, strict=True)]
                    part = hashing.value.part(axes, table)
                    by_part = np.lexsort((part, query))
                    query, part, fine = query[by_part], part[by_part], axes[-1][by_part].astype(np.int32)
                    first = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (part[1:] != part[:-1])])
                    yield batch, query[first], part[first], pa.ListArray.from_arrays(pa.array(np.r_[first, len(part)].astype(np.int32)), pa.array(fine))

    def visited_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, part, _ in visits(batches):
            yield pa.record_batch({"part": pa.array(part)})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, query, part, fine in visits(batches):
            query = pa.array(query)
            yield pa.record_batch({"part": pa.array(part), "fine": fine, "id": batch.column("id").take(query), "vector": batch.column("vector").take(query)})

    placed = keep(rows.select("id", "vector").mapInArrow(place, f"part long, fine int, id long, vector {kind}"), "vector-cells")
    asked = asking.mapInArrow(ask, f"part long, fine array<int>, id long, vector {kind}")
    found = keep(best_of(asked, placed, k, slice_rows, asking.mapInArrow(visited_parts, "part long")), "nearest")
    served = found.where(F.col("rank") == k).select("query_id")
    unserved = asking.join(served.withColumnRenamed("query_id", "id"), "id", "left_anti")
    if unserved.isEmpty():
        return found
    return found.join(served, "query_id", "left_semi").select(found.columns).union(search_whole(unserved))
