"""The source audit, the tokenizer alignment and the secret scan against plain calculations."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from hearth.llm.alignment import align_documents, align_tokenizers, byte_letters
from hearth.llm.divergence import audit_sources
from hearth.llm.secrets import find_secrets

DOCS = "doc_id long, text string, lang string, source string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- source divergence --------------------------------------------------------

def plain_audit(rows, least_docs, top=10):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = term.findall(text.translate(lower))
        sources[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in names:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in names if o != s]
            own = [(t, apart(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", own, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, s, part, item, value, n) for n, (item, value) in enumerate(items[:most], 1)}
    return found


def test_source_audit_equals_a_plain_count(spark):
    rows = [(n, f"Alpha alpha, beta-{'gamma' if n % 3 else 'Δelta'} x{n % 4}y {'rare' if n < 2 else ''} (Alpha)", "en" if n % 5 else None, f"s{n % 3}")
            for n in range(40)]
    # The word stands in three documents, though its two forms make four.
    rows += [(100, "odd odd!", "en", "s0"), (101, "odd", "en", "s1"), (102, "odd!", "en", None)]
    rows += [(103, None, "fr", "s1"), (104, "", "fr", "s2"), (105, "\x00 12 _  É", "de", "s1"), (105, "x" * 100_000, "de", "s1")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("doc_id", "term")
    for least in (3, 4, 10):
        found = {tuple(r) for r in audit_sources(docs, least_docs=least).collect()}
        assert found == plain_audit(rows, least)


def test_source_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], DOCS)).count() == 0


# --- tokenizer alignment --------------------------------------------------------

def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    letters = byte_letters()
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        a = [(n, bytes(letters[c] for c in first.id_to_token(n))) for n in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(n, piece(second.id_to_piece(n))) for n in second.encode(text)] if text else []
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {b" " + text.encode()}:
            docs.append(None)
            continue
        spans = []
        for side in (a, b):
            at, placed = 0, []
            for n, token in side:
                placed.append((n, at, at + len(token)))
                at += len(token)
            spans.append(placed)
        links = [(x, y) for x, s, e in spans[0] for y, t, u in spans[1] if s < u and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(n) for n, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        docs.append((len(a), len(b), groups, links))
        counts.update(set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if doc is None else
            (doc[0], doc[1], len(doc[2]), len(doc[3]), sum(counts[k] == best[k[0]] for k in doc[3]), sum(counts[k] for k in doc[3]),
             hashlib.sha256(";".join(doc[2]).encode()).hexdigest()) for doc in docs]


def test_alignment_equals_whole_texts_compared_token_by_token(spark):
    texts = [None, "", " ", "  ", "\n", "the cat sat", "the cat sat", "The  cat\n\n sat \t on\r\n{\r\n it ", "don't   stop", "naïve Ünïcödé 日本語 テキスト", "a▁b", "▁",
             "  x  y 　", "<|endoftext|> </s> <s> <0x0A>", "é" * 50, "aaaaaaaaaaaaaaaaaaaaaaaaa aaaa aaa aa", "x\x00y \x1c z\x85 w", "12345 6789 3.14159", "internationalisation " * 30,
             " leading and trailing  ", "🙂🙃 emoji🙂", "if (x) {\r\treturn;\r}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("slice", docs_column()).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def test_aligned_slices_hold_few_megabytes(spark):
    docs = spark.range(8).selectExpr("id", "repeat(' some words', 100000) AS text").coalesce(1)
    sizes = align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).groupBy("slice").count().collect()
    assert sum(r["count"] for r in sizes) == 8 and max(r["count"] for r in sizes) <= 4  # of 1.1 MB each


def docs_column():
    from pyspark.sql import functions as F

    return F.lit("a column of the caller with a name that the operator uses")


def test_alignment_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


# --- secrets ------------------------------------------------------------------

def spans(spark, texts):
    rows = find_secrets(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    return [[text[int(s):int(e)] for _, s, e in (span.split(":") for span in row["spans"].split(",") if span)] if text else [] for text, row in zip(texts, rows)], rows


def test_known_forms_of_secrets(spark):
    # All credentials here are made up for the test.
    texts = ["é password = 'abcdefghijkl' and PASSWD: short", "AKIAABCDEFGHIJKLMN AKIASHORT", "x0123456789abcdefz deadbeef", "paſſword=abcdefghijklmnop", None, "",
             "token=0123456789abcdef0123"]
    found, rows = spans(spark, texts)
    assert found == [["password = 'abcdefghijkl"], ["AKIAABCDEFGHIJKLMN"], ["0123456789abcdef"], [], [], [], ["token=0123456789abcdef0123", "0123456789abcdef0123"]]
    assert [tuple(r)[1:4] for r in rows] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1)]
    assert rows[6]["base_sha256"] == hashlib.sha256(b"assign:0:26,hex:6:26").hexdigest()
    assert rows[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_only_strings_that_nothing_explains_are_novel(spark):
    # The keys are made up for the test.
    key = "q7Zt0Vx9LmB3kRw8YhPe5NsUa2Jd"
    texts = [f"set credential: {key} before the call",
             "set credential: authenticationRequestHandler before the call",
             f"the sample {key} is public. Use credential: {key} before the call",
             f"the number {key} has no sensitive name"]
    found, rows = spans(spark, texts)
    assert found == [[key], [], [], []]
    assert [r["n_novel"] for r in rows] == [1, 0, 0, 0]


@pytest.mark.parametrize("size", [0, 1])
def test_secrets_in_tiny_tables(spark, size):
    docs = spark.createDataFrame([(None, "key " * 200_000)][:size], "doc_id long, text string")
    assert find_secrets(docs).count() == size
