"""Word scores against a plain sum over every listed segmentation; all words are made up."""

import base64
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from hearth.llm.language import PART, Pieces, expected_counts, word_scores

TOKENS = ["ab", "abc", "bc", "ca", "aaaa", "abcabcabcabcabcabc", "ü", "üab", "あい", "いう", "あいうえおかきくけこさし", "has space", "-" * 90]


@pytest.fixture(scope="module")
def pieces(tmp_path_factory):
    file = tmp_path_factory.mktemp("vocabulary") / "ranks"
    file.write_bytes(b"".join(base64.b64encode(t.encode()) + f" {n}\n".encode() for n, t in enumerate(TOKENS)))
    return Pieces(str(file))


def listed(word, tokens):
    """All ways to cut a word."""
    if not word:
        return [[]]
    return [[t, *rest] for t in tokens if word.startswith(t) for rest in listed(word[len(t):], tokens)]


def test_scores_equal_the_sum_over_all_segmentations(pieces):
    rng = np.random.default_rng(5)
    tokens = [t.encode() for t in TOKENS if " " not in t] + [bytes([b]) for b in range(256)]
    p = np.vstack([rng.random((pieces.count, 2)) / 50, np.zeros((1, 2))])
    numbers = {t: int(np.searchsorted(pieces.hashes, pieces._hash(t))) for t in tokens}

    words = [b"abc", b"abcabc", b"aaaaa", "üab".encode(), "あいう".encode(), b"x"]
    for language in range(2):
        plain = [math.log(sum(math.prod(p[numbers[t], language] for t in cut) for cut in listed(word, tokens))) for word in words]
        assert word_scores(pa.array(words, pa.large_binary()), pieces, p)[:, language] == pytest.approx(plain)

    # Longer words have too many cuts to list; the same sum, from the end backwards.
    long = ["abc" * 11, "あいうえおかきくけこさしす" * 3, "-" * 300 + "ab", "üabc" * 200, "c" * (PART + 1)]
    found = word_scores(pa.array([w.encode() for w in long], pa.large_binary()), pieces, p)
    for n, word in enumerate(w.encode() for w in long):
        @lru_cache(maxsize=None)
        def rest(at, word=word):
            if at == len(word):
                return np.ones(2, np.longdouble)
            return sum(p[numbers[t]] * rest(at + len(t)) for t in tokens if word.startswith(t, at))

        for at in range(len(word), -1, -100):
            rest(at)
        assert found[n] == pytest.approx(np.log(rest(0)).astype(float), rel=1e-9), long[n][:9]


def test_expected_counts_cover_every_byte(pieces):
    p = np.vstack([np.full((pieces.count, 1), 0.01), np.zeros((1, 1))])
    words = [b"abcabc", b"abc" * 30, "あいう".encode()]
    counts = expected_counts(pa.array(words, pa.large_binary()), np.array([[2.0], [1.0], [3.0]]), pieces, p)
    sizes = np.zeros(pieces.count)
    for token in [*(t.encode() for t in TOKENS if " " not in t), *(bytes([b]) for b in range(256))]:
        sizes[np.searchsorted(pieces.hashes, pieces._hash(token))] = len(token)
    assert counts[:, 0] @ sizes == pytest.approx(2 * 6 + 90 + 3 * 9)
