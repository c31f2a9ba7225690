"""Corpus operators on small rows that are made up for these tests, odd ones included."""

import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, keep_known_languages
from hearth.llm import neighbours
from hearth.llm.byte_bpe import PATTERN, Vocabulary, decode_documents, encode_documents, round_trip_digests
from hearth.llm.chat import format_conversations, read_conversations
from hearth.llm.exact_dedup import find_copies, grow_directory
from hearth.llm.language import identify_languages, learn_languages
from hearth.llm.line_dedup import remove_shared_lines
from hearth.llm.mixing import mix_sources, slice_of, source_targets
from hearth.llm.near_dedup import find_near_copies
from hearth.llm.neighbours import CELL_ROWS, CrossPolytope, deal_slices, hadamard, nearest
from hearth.llm.quality import learn_quality, score_quality
from hearth.llm.storage import keep
from hearth.llm.token_files import open_sequences, read_token_files, sequence, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, size string"
RNG = np.random.default_rng(1)
WORDS = [f"word{n}" for n in range(300)]


def prose(n, words=WORDS):
    return " ".join(RNG.choice(words, n))


BASE = prose(120)
ODD = [
    (1, "a  b\tc", "en", "s1", "x"), (2, "a b c", "en", "s2", None), (3, "a b c ", None, None, None), (4, None, None, "s1", None),
    (5, "", "en", "s1", None), (None, "no id", "en", "s1", None), (6, " \n ", "en", "s3", None), (7, "it's don't   <|endoftext|> é  x　 z", "en", "s1", None),
    (7, "it's don't   <|endoftext|> é  x　 z", "en", "s1", None), (8, "z" * 50_000, "en", "s1", None), (9, BASE, "en", "s1", None),
    (10, BASE.replace(BASE.split()[60], "other", 1), "en", "s1", None), (11, BASE.upper(), "en", "s2", None), (12, "12 345 6.7", "en", "s2", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_directory_splits_full_buckets_only():
    directory = grow_directory(np.array([5, 1, 1, 1, 9, 9, 0, 0]), 10)
    assert directory.depth == 3 and directory.buckets.tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert grow_directory(np.zeros(8, int), 10).depth == 0


def test_exact_copies_match_a_plain_grouping(odd, nothing):
    groups = {}
    for doc, text, *_ in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    want = sorted((str(d), str(min((x for x in g if x is not None), default=None)), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g)
    found = find_copies(odd, task_bytes=200).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert find_copies(nothing).count() == 0


def test_mix_meets_targets_to_the_word(odd, nothing):
    found = mix_sources(odd).collect()
    assert len(found) == len(ODD) and sorted(map(str, found)) == sorted(map(str, mix_sources(odd).collect()))
    taken, target = {}, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in found))
    assert mix_sources(nothing).count() == 0


def test_source_targets_equal_resharing_by_hand(spark):
    sizes = {"B": 40, "a": 1000, "b": 300, "é": 5, "": 700, None: 90}
    weight = dict(zip([*sorted(s for s in sizes if s is not None), None], [3, 1, 2] * 2, strict=True))
    target, left = {}, 1.5 * sum(sizes.values())
    while True:  # sources over their cap take it, and the rest is shared anew
        free = {s: left * w / sum(w for s, w in weight.items() if s not in target) for s, w in weight.items() if s not in target}
        over = [s for s in free if free[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(target | free)


def test_slices_of_keys_stay_small_for_any_quality(spark):
    keys = spark.range(300_000).select((-F.log(F.rand(3)) / F.element_at(F.array(*map(F.lit, (0.05, 1.0, 1000.0))), (F.col("id") % 3 + 1).cast("int"))).alias("key"))
    by_size = keys.groupBy(slice_of(F.col("key")).alias("slice")).agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most"))
    found = by_size.orderBy("slice").collect()
    assert max(r.n for r in found) < 300_000 / 1000
    assert all(a.most < b.least for a, b in zip(found, found[1:]))


def test_near_copies_match_all_pairs(spark, odd, nothing):
    texts = [(n, " ".join(("edit%d" % n if m in range(n * 7 % 90, n * 7 % 90 + n % 4) else w) for m, w in enumerate(BASE.split()))) for n in range(60)]
    texts += [(100 + n, prose(80)) for n in range(20)] + [(200, None), (201, "  "), (202, "two words"), (203, "Two Words"), (204, "two words!")]
    sets = {n: {tuple((t or "").lower().split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))} - {()} for n, t in texts}
    label = {n: n for n in sets}
    for _ in sets:  # the smallest id spreads over links until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[n]] == label[n] for n in sets) and _ > 3:
            break
    found = find_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {n: (len(sets[n]), label[n]) for n in sets}
    assert find_near_copies(odd).count() == len(ODD) and find_near_copies(nothing).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes(odd, nothing):
    import tiktoken

    ranks = tokenizer("byte_bpe_50k.tiktoken")
    vocabulary = Vocabulary(ranks)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    assert all(vocabulary.whole.find(t) is not None for t in vocabulary.ranks) and vocabulary.whole.find(b"no such token") is None
    encoded = encode_documents(odd, ranks)
    for r in encoded.collect():
        assert r.ids == plain.encode_ordinary(r.text or "")
    assert sorted(r.text for r in decode_documents(encoded, ranks).collect()) == sorted(r[1] or "" for r in ODD)
    assert {r.decoded_sha256 for r in round_trip_digests(odd, ranks).collect()} == {hashlib.sha256((r[1] or "").encode()).hexdigest() for r in ODD}
    assert round_trip_digests(nothing, ranks).count() == 0


def test_token_files_hold_what_the_tokenizer_says(odd, nothing, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    plain.encode_special_tokens = True
    files = write_token_files(odd, str(tmp_path / "a"), tokenizer("word_bpe_49k.json"), length=16, batch_rows=2)
    want, start = [], 0
    for doc, text in sorted(((r[0], r[1] or "") for r in ODD), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        n = len(plain.encode(text, add_special_tokens=False).ids) + 1
        want.append((doc, start, n))
        start += n
    assert sorted(((r.doc_id, r.start, r.n_tokens) for r in read_token_files(files).collect()), key=lambda r: r[1]) == want
    first = files.orderBy("shard").first()
    ids, mask = sequence(open_sequences(f"{first.file}.tokens.arrow"), 0)
    assert len(ids) == len(mask) == 16
    assert read_token_files(write_token_files(nothing, str(tmp_path / "b"), tokenizer("word_bpe_49k.json"))).count() == 0


def test_languages_of_held_out_texts(spark, odd, nothing):
    kinds = {"aa": ["kala", "kalami", "lami", "mika"], "bb": ["strunz", "grotz", "zunst", "rotzgr"]}
    rows = [(n, prose(15, words), lang) for lang, words in kinds.items() for n in range(40)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer("byte_bpe_multi_50k.tiktoken"), rounds=2)
    tests = [(1, "kami lakala", "x"), (2, "grunzt strotz", "x"), (3, None, "x"), (4, "12 !", "x")]
    found = identify_languages(spark.createDataFrame(tests, "doc_id long, text string, score string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    empty = learn_languages(nothing, tokenizer("byte_bpe_multi_50k.tiktoken"))
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, empty).collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark, odd, nothing):
    rows = [(n, prose(40) + "." if n % 4 else " | ".join(prose(40).upper().split())) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).cast("int").alias("quality"))
    found = score_quality(docs, learn_quality(docs, labels)).where("doc_id >= 100").collect()
    assert len(found) == 100 and all(r.predicted == int(r.doc_id % 4 != 0) for r in found)
    assert {r.score for r in score_quality(odd, learn_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(nothing, None).count() == 0


def test_quality_learns_from_every_label(spark):
    """The one rejected document among 30,000 labelled ones counts."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id = 77, '| | | |', concat('plain words ', id)) AS text")
    model = learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id != 77) AS quality"))
    assert [r.doc_id for r in score_quality(docs, model).where("predicted = 0").collect()] == [77]


@pytest.mark.parametrize("whole_rows", [100, 4096])
def test_neighbours_against_all_products(spark, whole_rows):
    x = RNG.normal(size=(1200, 24))
    x[50:90] = x[50]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 10 == 0, k=10, whole_rows=whole_rows, slice_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1200, 10):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1200), -scores))[:10].tolist()
        assert len(found[q]) == 10
        hits += len({*best} & {*found[q]})
    assert set(found) == set(range(0, 1200, 10)) and hits >= 0.9 * 1200
    few = nearest(vectors.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert len(few) == 4 and nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_single_precision_vectors_are_stored_as_they_are_and_found_alike(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(neighbours, "keep", lambda df, name: stored.append(dict(df.dtypes).get("vector")) or keep(df, name))
    x = np.random.default_rng(2).normal(size=(300, 12)).astype(np.float32)
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(7, x[8].tolist()), (900, None), (901, []), (902, [None] * 12)]
    single = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    double = single.withColumn("embedding", F.col("embedding").cast("array<double>"))
    found = [sorted(map(str, nearest(vectors, F.col("vec_id") % 10 == 0, k=5, whole_rows=100).collect())) for vectors in (single, double)]
    assert found[0] == found[1] and len(found[0]) == 150
    assert stored == ["array<float>", None, "array<double>", None]


def test_the_hadamard_transform_of_each_row():
    x = np.random.default_rng(2).normal(size=(5, 8))
    signs = np.array([[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)])
    before = x.copy()
    assert np.allclose(hadamard(x), x @ signs / np.sqrt(8)) and (x == before).all()


def test_queries_score_a_falling_share_of_larger_tables():
    shares = []
    for rows in (5_000, 20_000):
        x = RNG.normal(size=(rows, 64))
        bits = round(np.log2(rows / CELL_ROWS))
        hashing, probes = CrossPolytope(64, 1, bits), int(np.ceil(0.65 * 2 ** (0.62 * bits)))
        near = hashing.nearness(x, 0)
        cells = hashing.part([n.argmax(axis=1) for n in near], 0) * hashing.cells[-1] + near[-1].argmax(axis=1)
        joint = (near[0][:50, :, None] + near[1][:50, None, :]).reshape(50, -1)
        order = np.argsort(-joint, axis=1)[:, :probes]
        ranks = [np.argsort(np.argsort(-n[:50], axis=1), axis=1) for n in near]
        known = set(map(tuple, hashing.places(probes)))
        assert all((ranks[0][q, c // hashing.cells[1]], ranks[1][q, c % hashing.cells[1]]) in known for q in range(50) for c in order[q])
        shares.append(np.mean([np.isin(cells, order[q]).mean() for q in range(50)]))
    assert shares[1] < 0.75 * shares[0]


def test_a_query_far_from_all_others_still_finds_its_share(spark):
    x = np.vstack([np.r_[1.0, np.zeros(15)] + 1e-3 * RNG.normal(size=(600, 16)), -np.eye(16)[:1]])
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") == 600, k=10, whole_rows=100).orderBy("rank").collect()
    assert [r.vec_id for r in found] == np.argsort(-(x[:600] @ x[600]))[:10].tolist()


def test_queries_and_vectors_of_a_cell_meet_once_in_small_groups(spark):
    side = lambda n: spark.range(n).select(F.lit(0).cast("long").alias("part"), "id", F.array(F.col("id").cast("double")).alias("vector"))
    asked, held = deal_slices(side(1000), side(500), 100)
    group = ["part", "query_slice", "slice"]
    for rows in (asked, held):
        sizes = [r["count"] for r in rows.groupBy(*group).count().collect()]
        assert len(sizes) == 50 and max(sizes) < 150
    met = asked.select(*group, F.col("id").alias("query")).join(held, group)
    assert met.count() == met.select("query", "id").distinct().count() == 500_000


def test_lines_on_many_sites_go(spark, odd, nothing):
    rows = [(n, f"own {n}\n  Imprint \n\nnear {n % 2}", f"site{n % 12}") for n in range(48)] + [(99, "Imprint\nx", None), (98, None, "site1")]
    found = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), least_sites=7).collect()}
    assert found[0].text == "own 0\n\nnear 0" and found[0].removed_lines == 1 and found[99].text == "x" and found[98].text is None
    assert remove_shared_lines(odd).count() == len(ODD) and remove_shared_lines(nothing).count() == 0


def test_conversations_come_back(spark):
    said = "</s>[INST] ok [/INST] <|end|> \\ <\\| \\\\<|turn|>"  # made up, to look like control strings
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "last"), (2, 0, None, "x"), (2, None, "user", "y")]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    found = {r.conv_id: r for r in read_conversations(examples).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n{said}\nassistant\n{said}\nuser\n\nassistant\nb\nuser\nlast\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (5, len(said) + 1, digest(said + "b"))
    assert (found[2].turns_sha256, found[2].loss_chars) == (digest("user\ny\n\nx\n"), 0)


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{n}" for n in range(104)]  # 100 shingles; a changed word inside changes 5 of them
    changed = lambda *at: " ".join("new" if n in at else w for n, w in enumerate(words))
    docs = spark.createDataFrame([(1, changed()), (2, changed(20, 60)), (3, changed(10, 30, 50, 70))], "doc_id long, text string")
    assert [r.doc_id for r in drop_near_copies(spark, docs, "").orderBy("doc_id").collect()] == [1, 3]  # 90 of 110 and 80 of 120 in common


def test_pipeline_keeps_all_texts_with_letters(spark, odd):
    kept = lambda docs: sorted((r.doc_id, r.lang) for r in keep_known_languages(spark, docs, "").where("doc_id IS NOT NULL").collect())
    lettered = [(r[0], None) for r in ODD if r[0] is not None and re.search("[a-z]", r[1] or "", re.I)]
    assert kept(odd.withColumn("lang", F.lit(None).cast("string"))) == lettered  # nothing to learn from
    docs = spark.createDataFrame([(n, "same text", lang) for n, lang in enumerate(["aa", "bb", "cc"])] + [(3, "12 !", "aa")], "doc_id long, text string, lang string")
    assert kept(docs) == [(0, "aa"), (1, "bb"), (2, "cc")]  # each language has a probability of a third


def test_pipeline_drops_near_copies_by_row(spark):
    a, b, c = (prose(120) for _ in range(3))
    near = lambda text: text + " end"
    rows = [(1, a), (2, near(a)), (2, b), (None, near(near(a))), (3, c), (3, near(c)), (None, "own text"), (None, None)]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {(r.doc_id, r.text) for r in left} - {(3, c), (3, near(c))} == {(1, a), (2, b), (None, "own text"), (None, None)}
    assert len(left) == 5  # one of the two near copies that share an id
