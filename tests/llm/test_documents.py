"""Training-data operators against brute force, exact round trips and odd rows. All texts and credentials are made up."""

import hashlib
import itertools
import math
import os
import random
import re
import string
import sys
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import byte_bpe, hashed_features, language_id, mixing, ngram_join, pieces, quality, secret_scan, token_counts, token_files, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, `start` int, component_id int, features int"
WORDS = "the cat sat on a mat while rain fell over green hills near old stone walls and quiet rivers ran past".split()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, null keys and columns whose names operators use themselves."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, text(4)), (5, text(4)), (6, text(6, 60_000)), (7, "é 漢字 \x00 <|endoftext|>"),
            (8, text(8)), (8, text(8)), (None, text(9)), (10, "word")]
    return spark.createDataFrame([(i, t, None, None if not i or i % 2 else "s", None, 1, 2, 3, 4) for i, t in rows], SCHEMA)


def operators(spark, tokenizer_file):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 9)], "doc_id long, quality int, toxic int")
    ranks = os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.tiktoken")
    return {
        "mix": mixing.mix_sources,
        "counts": lambda d: token_counts.count_tokens(d, ranks),
        "secrets": secret_scan.scan_secrets,
        "redact": lambda d: secret_scan.redact(d, secret_scan.scan_secrets(d)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity_model(d, labels)),
        "quality": lambda d: quality.quality_rules(d, quality.train_quality_model(d, labels)),
        "languages": lambda d: language_id.identify_languages(d, language_id.train_language_model(d)),
        "files": lambda d: token_files.through_token_files(d, tokenizer_file, 2),
        "encode": lambda d: byte_bpe.encode_documents(d, tokenizer_file, decode=True),
        "groups": ngram_join.ngram_groups,
    }


@pytest.mark.parametrize("name", ["mix", "counts", "secrets", "redact", "toxicity", "quality", "languages", "files", "encode", "groups"])
def test_odd_rows_and_empty_tables(spark, tokenizer_file, name):
    operator, docs = operators(spark, tokenizer_file)[name], odd_docs(spark)
    found = operator(docs).select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 10]
    assert operator(docs.filter("false")).count() == 0


def test_encoding_equals_the_library(spark, tokenizer_file):
    library, pick = Tokenizer.from_file(tokenizer_file), random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", "a", "aa", "the", " in", "'s", "é", "漢", "🎉", "12", "!", "...", ".", ",", "<|endoftext|>", "\x1c", "\x85", "ab" * 9]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(2_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.encode_documents(docs, tokenizer_file, decode=True).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_document(spark, tokenizer_file, tmp_path):
    library = Tokenizer.from_file(tokenizer_file)
    texts = [text(i, 5 + i) for i in range(40)] + ["a  b \n", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_file, 2)
    start = 0
    for row in sorted(token_files.read_token_files(spark, path).collect()):
        ids = np.array(library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, path, 7).tolist() == library.encode(texts[7], add_special_tokens=False).ids + [2]
    assert token_files.read_document(spark, path, 999) is None


def test_token_files_encode_on_the_core_of_their_task(tokenizer_file, monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    with open(tokenizer_file) as description:
        encode = token_files.wide_encoder(description.read())
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
    assert encode([" the", "the"]) == [np.array(Tokenizer.from_file(tokenizer_file).encode(t).ids, "<u4").tobytes() for t in (" the", "the")]


def test_unigram_counts_are_those_of_the_cheapest_segmentation():
    ranks = {t: i for i, t in enumerate([b"a", b"ab", b"b", b"bab", b"c", b"abc", b"ca", b"aba"])}
    counter = token_counts.UnigramCounter(ranks)
    words = [bytes(w) for n in range(1, 7) for w in itertools.product(b"abc", repeat=n)]

    def cheapest(word):
        best = (math.inf, 0)
        for cuts in itertools.product([False, True], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            tokens = [word[a:b] for a, b in itertools.pairwise(at)]
            if all(t in ranks for t in tokens):
                best = min(best, (round(sum(math.log(ranks[t] + 2) for t in tokens), 9), len(tokens)))
        return best[1]

    assert counter.count_all(words) == {w: cheapest(w) for w in words}


def shingles(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_ngram_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_SHINGLES", 2_000)  # so that large groups meet in several slices
    pick, texts = random.Random(5), ["", None, "One", "one", "Two words"]
    for base in range(12):
        words = [f"w{base}x{i}" for i in range(pick.choice([8, 30, 120]))]
        for _ in range(pick.choice([1, 3, 25])):
            copy = list(words)
            for _ in range(pick.randint(0, max(1, len(words) // 40))):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.ngram_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def test_shared_passages_do_not_chain_unlike_texts_into_a_block(spark, monkeypatch, tmp_path):
    """Each made-up text has half of its words in common with the next one, and none is a near duplicate."""
    folder = str(tmp_path)

    def measured(sets, percent):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as file:
            file.write(str(len(sets)))
        return np.arange(len(sets))

    monkeypatch.setattr(ngram_join, "linked_groups", measured)
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(100 * i, 100 * i + 200))) for i in range(40)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in ngram_join.ngram_groups(docs).collect()} == {(i, i) for i in range(40)}
    assert not list(tmp_path.iterdir())


def test_crowded_signatures_lose_no_link(spark, monkeypatch):
    """Made-up texts of 300 words with a passage in common, some with a near copy."""
    monkeypatch.setattr(ngram_join, "COMPARED_SETS", 2)
    texts = [" ".join([f"w{k}" for k in range(60)] + [f"w{i // 2}x{k}" for k in range(240)] + [f"end{i}"]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in ngram_join.ngram_groups(docs).collect()} == {(i, i - i % 2) for i in range(30)}


def test_links_grow_in_proportion_to_a_group_of_near_copies(spark, monkeypatch, tmp_path):
    """Each made-up copy has two words of its own. What only the signatures need is gone afterwards."""
    pick, found, counts = random.Random(5), ngram_join.connected_components, []
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: (counts.append(links.filter("a <> b").distinct().count()), found(links))[1])
    monkeypatch.setattr("logweave.llm.storage.scratch_dir", lambda _, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    own = [pick.sample(range(150), 2) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(f"x{i}y{k}" if k in at else f"w{k}" for k in range(150))) for i, at in enumerate(own)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.ngram_groups(docs, size=5, percent=80).collect()} == {0}
    assert counts[0] < 10 * len(own)
    assert not list(tmp_path.glob("shingles-*")) and list(tmp_path.glob("nodes-*"))


def test_no_task_holds_more_than_two_slices_of_a_block(spark, monkeypatch, tmp_path):
    """Two large families of copies that share passages but are no near duplicates of each other."""
    folder, linked_groups = str(tmp_path), ngram_join.linked_groups

    def measured(sets, percent):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as file:
            file.write(str(sum(map(len, sets))))
        return linked_groups(sets, percent)

    monkeypatch.setattr(ngram_join, "SLICE_SHINGLES", 2_000)
    monkeypatch.setattr(ngram_join, "linked_groups", measured)
    base = [f"w{i}" for i in range(120)]
    families = [base, base[:50] + [f"x{i}" for i in range(18)] + base[68:]]
    docs = spark.createDataFrame([(i, " ".join([*families[i % 2], f"end{i}"])) for i in range(200)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in ngram_join.ngram_groups(docs).collect()} == {(i, i % 2) for i in range(200)}
    held = [int(p.read_text()) for p in tmp_path.iterdir()]
    assert len(held) > 12 and max(held) < 3 * 2_000  # slices are dealt by hash and so differ in size


def test_a_long_chain_of_growing_copies_is_one_group():
    labels = ngram_join.linked_groups([np.arange(n, dtype=np.uint64) for n in range(600, 1_800)], 85)
    assert len(set(labels.tolist())) == 1


def test_texts_of_a_block_are_picked_without_a_python_step(spark):
    docs = spark.range(-500, 1_500).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    picked = ngram_join.only_likely(docs, spark.range(-500, 1_500, 7).withColumnRenamed("id", "node"))
    found = {r.doc_id: r.text for r in picked.collect()}
    assert set(range(-500, 1_500, 7)) <= set(found) and len(found) < 300 and all(t == f"text {i}" for i, t in found.items())
    assert "InArrow" not in picked._jdf.queryExecution().toString()


def test_unlike_sets_of_a_block_cost_no_work_in_pairs():
    """Made-up sets with a third in common; every other one has a near copy. Work is counted in function calls."""
    def calls(count):
        sets = [np.array([*range(50), *range(1000 * (i // 2 + 1), 1000 * (i // 2 + 1) + 100), 10**9 + i], np.uint64) for i in range(count)]
        sets, found = [ngram_join.spread(s) for s in sets], []
        before = sys.getprofile()
        sys.setprofile(lambda *_: found.append(1))
        try:
            labels = ngram_join.linked_groups(sets, 85)
        finally:
            sys.setprofile(before)
        assert all((labels[i] == labels[j]) == (i // 2 == j // 2) for i in range(count) for j in range(i))
        return len(found)

    assert calls(400) < 2.5 * calls(200)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    rng = np.random.default_rng(2)
    data = [v.tolist() for v in rng.normal(size=(300, 8)).astype(np.float32)]
    data[20:60] = [data[20]] * 40
    rows = list(enumerate(data)) + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    matrix = np.array(data)
    for q in range(0, 300, 20):
        scores = (matrix * matrix[q]).sum(axis=1)
        scores[q] = -np.inf
        assert [found[q][i] for i in range(1, 11)] == np.lexsort((np.arange(300), -scores))[:10].tolist()
    assert set(found) == set(range(0, 300, 20))


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, text(i, 5 + i % 90), f"s{i % 4}" if i % 4 else None) for i in range(2_000)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    totals = mix.assign(taken=mix["copies"] * mix["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert np.allclose(totals.taken, totals.target, rtol=0.01)
    assert np.isclose(totals.target.sum(), totals.source_size.sum()) and mix["copies"].max() <= 3
    weights = totals.target / totals.target.min()
    assert np.allclose(weights.to_numpy(), [5, 2, 1, 5])  # s1, s2, s3, then null


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, source_size long")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": 646.666667, "c": 323.333333}


def test_secret_spans(spark):
    key = hashlib.sha256(b"made up").hexdigest()
    texts = [f"é password: '{key}' and AKIA{'Z9' * 8}", "token = abc, Secret=abcdef", "no secrets " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s["kind"]], texts[r.doc_id][s["start"]:s["end"]]) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {0: [("assign", f"password: '{key}"), ("hex", key), ("access", "AKIA" + "Z9" * 8)], 1: [("assign", "Secret=abcdef")], 2: []}
    redacted = {r.doc_id: r.text for r in secret_scan.redact(docs, secret_scan.scan_secrets(docs)).collect()}
    assert redacted == {0: "é [secret]' and [secret]", 1: "token = abc, [secret]", 2: texts[2]}


@pytest.mark.parametrize("characters", [string.ascii_letters + string.digits, string.ascii_letters])
def test_a_lone_random_key_is_found(spark, characters):
    """Made-up keys, with and without digits, among prose and long words."""
    key = "".join(random.Random(1).choices(characters, k=24))
    texts = [f"{text(1)} {key} {text(2)}", f"{text(3)} internationalizations {text(4)}", f"{text(5)} Donaudampfschifffahrtsgesellschaft {text(6)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s["kind"]], texts[r.doc_id][s["start"]:s["end"]]) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {0: [("random", key)], 1: [], 2: []}


def test_random_strings_are_told_from_words():
    pick, alphabet = random.Random(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strange = [secret_scan.evidence_against_randomness([pick.randrange(62) for _ in range(40)], 62) for _ in range(300)]
    prose = [secret_scan.evidence_against_randomness([alphabet.index(c) for c in text(i, 20).replace(" ", "")[:40]], 62) for i in range(300)]
    assert np.mean(np.array(strange) < 20) > 0.95 and np.mean(np.array(prose) < 20) < 0.05


def test_quality_counts():
    assert quality.text_counts("a b c a b c x\n#é $\n\n#é $") == (11, 13, 4, 1, 6)
    assert quality.text_counts("la la la la la") == (5, 10, 0, 0, 5)
    assert quality.text_counts(None) == (0, 0, 0, 0, 0)


def test_models_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    languages = language_id.identify_languages(docs.filter(held), language_id.train_language_model(docs.filter(~held)))
    assert languages.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    verdicts = quality.quality_rules(docs.filter(held), quality.train_quality_model(docs.filter(~held), labels)).join(labels, "doc_id")
    assert verdicts.filter("NOT base_failed").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.85
    scores = toxicity.score_toxicity(docs.filter(held), toxicity.train_toxicity_model(docs.filter(~held), labels)).join(labels, "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_many_special_tokens_in_one_piece(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a<|endoftext|>" * 2_000 + "b")], "doc_id long, text string")
    row = byte_bpe.encode_documents(docs, tokenizer_file).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == Tokenizer.from_file(tokenizer_file).encode("a<|endoftext|>" * 2_000 + "b", add_special_tokens=False).ids


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(5)] + [(9, "½ 12 ² Ⅷ", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.train_language_model(docs)).collect()}
    assert found == {**dict.fromkeys(range(5), "en"), 9: "und"}


def test_remembered_pieces_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 5_000)
    table = pieces.PieceTable(lambda found: [p.encode() for p in found])
    for i in range(50):
        texts = [pieces.cut(f"{i}{'x' * 2_000} then {i}.")]
        table.learn(texts)
        assert b"".join(table.values(texts[0])).decode() == " ".join(texts[0])
    assert sum(map(len, (*table.first, *table.later))) < 15_000  # the limit, and the pieces of two calls


def test_known_spans_shadow_random_strings():
    """Spans of known forms may overlap each other; the search for random strings skips what any of them covers."""
    key = hashlib.sha256(b"made up").hexdigest()
    texts = f"token={key} " * 3 + f"Q{key.upper()}x"
    known = secret_scan.known_secrets(texts)
    assert [fresh for *_, fresh in secret_scan.tested_strings(texts, known)] == [False] * 3 + [True]


def test_a_repeated_id_does_not_fill_the_sample(spark):
    docs = spark.createDataFrame([(7, f"text {i}") for i in range(20_000)], "doc_id long, text string")
    assert 500 < hashed_features.hash_sample(docs, 1_000).count() < 1_300
