"""Words of whole Arrow text columns, found with array operations.

Words are runs of bytes other than ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``). A text column repeats few distinct words many times, so tokenizers,
language models and shingle hashing work on each distinct word once and then
look the results up by code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: UTF-8 forms of the white space characters beyond ASCII.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class Words(NamedTuple):
    """``unique`` words (binary), the ``codes`` of all words in text order, and where each text's codes start.

    ``bounds`` has one entry more than there are texts.
    """

    unique: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offsets of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _encode(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> Words:
    """Pieces of ``data`` that begin at ``starts`` and reach to the next start."""
    ends = np.append(starts, len(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words without the white space between them. ``lower`` turns A-Z, and no other letters, to lower case."""
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    kept = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    letters = data[inside]
    if lower:
        letters = np.where((letters >= 65) & (letters <= 90), letters | 32, letters)
    return _encode(letters, kept[:-1][begins], kept[offsets])


def split_spaced_words(texts: pa.Array, only_at_spaces: bool = False) -> Words:
    """Words with the white space before them; white space that ends a text is a piece of its own.

    The pieces of a text, end to end, are the text. A piece never starts inside
    a run of white space, characters beyond ASCII included. ``only_at_spaces`` starts
    pieces at ``\\x20`` alone and leaves other white space inside them.
    """
    data, offsets = text_bytes(texts)
    begins = SPACE[data]
    begins[1:] &= ~begins[:-1]
    at = np.flatnonzero(begins)
    wide = at[(at > 1) & (data[at - 1] >= 0x80)]
    for form in WIDE_SPACES:
        same = np.ones(len(wide), bool)
        for back, byte in enumerate(reversed(form), 1):
            same &= data[np.maximum(wide - back, 0)] == byte
        begins[wide[same]] = False
    if only_at_spaces:
        begins &= data == 0x20
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return _encode(data, np.flatnonzero(begins), offsets)


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most_bytes`` of text each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """End to end, the runs ``flat[starts[c]:starts[c] + lengths[c]]`` of all codes ``c``."""
    each = lengths[codes]
    ends = np.cumsum(each)
    if not len(ends):
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts[codes] - (ends - each), each)]
