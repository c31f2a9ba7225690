"""Token ids in Arrow stream files of equal-length sequences.

A folder holds one pair of files for each range of documents. ``*.tokens.arrow``
has the ids of the range's documents end to end, cut into sequences of equal
length: column ``ids`` and column ``mask`` are fixed-size lists, and ``mask`` is false
where the last sequence is padded. Ids take two bytes if the vocabulary allows it. ``*.documents.arrow`` has the id and the number
of tokens of each document. Memory-mapped, any sequence is a view of the file.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import keep
from hearth.llm.words import gather, in_slices, split_words

KNOWN_WORDS = 1_200_000
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Ids by a tokenizer that drops white space and case and keeps letters and signs apart.

    Each distinct word can so be encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.json, self.tokenizer, self.model, self.known = tokenizer_json, None, None, {}
        self.id_type = np.uint16 if max(json.loads(tokenizer_json)["model"]["vocab"].values()) < 1 << 16 else np.uint32

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "model": None, "known": {}}

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """An ASCII word in lower case, apart from the signs that end it: the tokenizer does the same."""
        if not word.isascii():
            return (word,)
        word = word.lower()
        stem = word.rstrip(".,!?;:")
        return (stem, word[len(stem):]) if stem != word and stem[-1:].isalnum() else (word,)

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Plain letters need no normalizing and go to the tokenizer's model at once."""
        plain = {p for p in parts if p.isascii() and p.isalpha()}
        coded = {p: array("I", [t.id for t in self.model.tokenize(p)]).tobytes() for p in plain}
        others = list(parts - plain)
        for start in range(0, len(others), 10_000):
            part = others[start:start + 10_000]
            for text, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                coded[text] = array("I", found.ids).tobytes()
        return coded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and where each text's ids start."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.json)
            self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
            self.model = self.tokenizer.model
        words = split_words(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        unique = words.unique.to_pylist()
        new = {w: self._parts(w.decode()) for w in unique if w not in self.known}
        parts = self._encode_parts({part for both in new.values() for part in both})
        self.known.update((w, b"".join(map(parts.__getitem__, both))) for w, both in new.items())
        coded = [*map(self.known.__getitem__, unique), np.uint32(end_id).tobytes()]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        codes = np.insert(words.codes, words.bounds[1:], len(unique))
        ids = gather(np.frombuffer(b"".join(coded), np.uint32), np.cumsum(lengths) - lengths, lengths, codes)
        bounds = words.bounds + np.arange(len(words.bounds))
        return ids, np.concatenate([[0], np.cumsum(lengths[codes])])[bounds]


def sequence_schema(length: int, id_type: type) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length))])


def open_sequences(path: str) -> pa.Table:
    """The sequences of a token file. On a local disk, the table's buffers are views of the mapped file."""
    files, name = pa.fs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(name)
    return pa.ipc.open_stream(source).read_all()


def sequence(table: pa.Table, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one sequence, without a copy, and its mask, which the file holds as bits."""
    ids, mask = (table.column(c).slice(number, 1).chunk(0).flatten() for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _writer(folder: str, encoder: Any, end_id: int, length: int, batch_rows: int):
    """A task's part: write the files of its range, return one row that names them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"  # a repeated attempt writes files of its own; only the one that ends is listed
        id_type = encoder.value.id_type
        schema, rest, total, documents = sequence_schema(length, id_type), np.zeros(0, id_type), 0, 0
        with (files.open_output_stream(f"{base}/{name}.tokens.arrow") as a, pa.ipc.new_stream(a, schema) as tokens,
              files.open_output_stream(f"{base}/{name}.documents.arrow") as b, pa.ipc.new_stream(b, _DOCUMENTS) as index):

            def put(ids: np.ndarray, mask: np.ndarray) -> None:
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
                tokens.write_batch(pa.RecordBatch.from_arrays(lists, schema=schema))

            for batch in in_slices(batches, "text"):
                ids, bounds = encoder.value.encode(batch.column("text"), end_id)
                index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds))], schema=_DOCUMENTS))
                total, documents, rest = total + len(ids), documents + batch.num_rows, np.concatenate([rest, ids.astype(id_type)])
                whole = length * batch_rows
                for start in range(0, len(rest) - whole + 1, whole):
                    put(rest[start:start + whole], np.ones(whole, bool))
                rest = rest[len(rest) // whole * whole:]
            if len(rest):
                padded = -len(rest) % length
                put(np.pad(rest, (0, padded)), np.arange(len(rest) + padded) < len(rest))
        if documents:
            yield pa.record_batch({"shard": [shard], "file": [f"{folder}/{name}"], "n_tokens": [total], "n_documents": [documents]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", *,
                      end_id: int = 1, length: int = 2048, batch_rows: int = 256) -> DataFrame:
    """Encode every whole text and write the ids, ``end_id`` after each document, in ascending order of ids.

    Null texts count as empty and give ``end_id`` alone; null ids come first; rows
    that repeat an id are ordered by text. The tokenizer must drop white space and
    encode words apart. An empty table gives no files.

    Returns the list of files in order: shard, file (without its ending), n_tokens,
    n_documents and first_token, the number of tokens in all files before it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(f.read()))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    written = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(_writer(folder, encoder, end_id, length, batch_rows), "shard long, file string, n_tokens long, n_documents long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return keep(written, "token-file-list").withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(batch.column("file").to_pylist(), batch.column("first_token").to_pylist(), strict=True):
            files, name = pa.fs.FileSystem.from_uri(f"{file}.documents.arrow")
            with files.open_input_file(name) as f:
                documents = pa.ipc.open_stream(f).read_all()
            lengths = documents.column("n_tokens").to_numpy()
            sums, n, left, crc = np.zeros(len(lengths), np.int64), 0, lengths[0], 0
            for ids, mask in zip(*(open_sequences(f"{file}.tokens.arrow").column(c).chunks for c in ("ids", "mask")), strict=True):
                data = memoryview(ids.flatten().to_numpy()[mask.flatten().to_numpy(zero_copy_only=False)].astype(np.uint32)).cast("B")
                at = 0
                while at < len(data):  # a document may go on in the next batch
                    part = min(int(left) * 4, len(data) - at)
                    crc, at, left = zlib.crc32(data[at:at + part], crc), at + part, left - part // 4
                    if not left:
                        sums[n], crc, n = crc, 0, n + 1
                        left = lengths[n] if n < len(lengths) else 0
            yield pa.record_batch({"doc_id": documents.column("doc_id").combine_chunks(), "start": pa.array(start + np.cumsum(lengths) - lengths),
                                   "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums)})


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed token files back: doc_id, start, n_tokens and the CRC-32 of each document's ids, a task for each file."""
    shards = files.agg(F.max("shard")).first()[0]
    if shards is None:
        return files.sparkSession.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return files.repartitionById(shards + 1, F.col("shard").cast("int")).select("file", "first_token") \
        .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


