"""Text operators against plain versions of themselves, on small rows built here.

All texts, credentials and chat-like lines in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_group
from demandlab.llm import byte_bpe, language_id, license_scan, secret_scan, toxicity
from demandlab.llm.decontamination import drop_leaked, find_leaks
from demandlab.llm.ngram_join import drop_similar, similar_documents

DOCS = "doc_id bigint, text string, lang string, source string, kind string"


def documents(spark, texts):
    """Documents with an extra column whose name operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)


def test_secrets_by_kind_and_checksum(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    issued = f"ghp_{body}{secret_scan.checksum(body.encode()).decode()}"  # made up
    texts = [None, "", "é Token: 'abcdefgh1' x", "token=short", "AKIA" + "Z" * 12,
             f"see {issued}.", f"see ghp_{body}000000.", "f" * 31 + " " + "f" * 32,
             "password password=longenough " * 3]
    rows = {r.doc_id: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    assert [rows[i].spans for i in range(len(texts))] == [
        "", "", "assign:2:19", "", "access:0:16", "issued:4:44", "", "hex:32:64",
        "assign:9:28,assign:38:57,assign:67:86"]
    assert rows[2].base_sha256 == hashlib.sha256(b"assign:2:19").hexdigest()
    masked = documents(spark, texts).select(secret_scan.mask_secrets("text").alias("t")).collect()
    assert masked[0].t is None and masked[2].t == "é [secret]' x"


def test_secrets_equal_plain_expressions(spark):
    """Made-up assignments and keys, whole and broken, against one expression for each kind."""
    kinds = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    draw = random.Random(11)
    bits = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", "=", ":", "AKIA", "é", "ſecret",
            "ABCD1234", "deadbeef", "0123456789abcdef", "x", "\n", "/+_.-", "toKen=", "-"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(1500)]
    rows = {r.doc_id: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = []
        for place, (kind, pattern) in enumerate(kinds.items()):
            found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}")
                      for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least[kind]]
        listed = ",".join(f[2] for f in sorted(found))
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [rows[i][f"n_{k}"] for k in kinds] == [listed.count(k) for k in kinds]


def test_encoding_equals_the_vocabularys_own_library(spark):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                             byte_bpe.VOCABULARY_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    draw = random.Random(3)
    bits = ["a", "the", "ing", "é", "漢", "🙂", "  ", "\n", "'s", "12", "!", "́", " "]
    texts = [None, "", "a" * 3000, *("".join(draw.choices(bits, k=60)) for _ in range(200))]
    rows = {r.doc_id: r for r in byte_bpe.token_digests(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_prefix_table_appends_and_edits():
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                             byte_bpe.VOCABULARY_FILE))
    coder = byte_bpe.PrefixCoder(ranks)
    table = byte_bpe.PrefixTable(coder, b"anotherthing" * 40)
    table.append(b"more")
    assert table.replace(100, 105, b"xyz") < len(table.data) // 2
    assert table.ids() == byte_bpe.PrefixTable(coder, table.data).ids()


def test_toxicity_learns_words_and_honours_exceptions(spark):
    # Made-up words stand for insults.
    draw = random.Random(5)
    calm = ["river", "stone", "cloud", "garden", "window", "trash can"]
    texts = [" ".join(draw.choices(calm, k=30) + ["glorbag trash"] * (i % 2)) for i in range(200)]
    lexicon = toxicity.fit_lexicon([(i % 2, t) for i, t in enumerate(texts)])
    rows = documents(spark, [None, "", "the gl0rbag, glorbаg!", "a trash can in the garden"])
    scores = [r.s for r in rows.select(toxicity.toxicity("text", lexicon).alias("s")).collect()]
    assert scores[2] > 0.5 > max(scores[0], scores[1], scores[3])
    assert toxicity.fit_lexicon([]).weights == {}


def test_language_by_code_length(spark):
    words = {"en": "the of and that with this from ", "de": "der und nicht auch sein über für "}
    draw = random.Random(1)
    make = lambda lang: " ".join(draw.choices(words[lang].split(), k=30))
    costs = spark.sparkContext.broadcast(language_id.ContextCosts(
        [(lang, make(lang)) for lang in words for _ in range(20)]))
    rows = documents(spark, [None, "12 !?", make("en"), make("de"), make("de") * 3000])
    told = [r.t.lang for r in rows.select(language_id.language("text", costs).alias("t")).collect()]
    assert told == ["und", "und", "en", "de", "de"]


def test_every_context_spreads_one_unit_of_chance():
    model = language_id.ContextCosts([("a", "abracadabra"), ("b", "banana band")])

    def bits(data):
        found = np.zeros((1, 2))
        model._add([b"\n\n\n" + data], [0], found)
        return found[0]

    each_class = [bytes([np.flatnonzero(model.classes == c)[0]]) for c in range(model.width)]
    for context in (b"x", b"a", b"ab", b"bra", b"ana", b"dxa", b"xyz", b"a\xff\x00"):
        chances = sum(np.exp2(bits(context) - bits(context + byte)) for byte in each_class)
        assert chances == pytest.approx([1.0, 1.0], abs=1e-5)


def test_many_scripts_need_little_memory():
    draw = random.Random(4)
    starts = (0x61, 0x3B1, 0x430, 0x561, 0x5D0, 0x627, 0x905, 0x985, 0xE01, 0x10D0, 0x1200, 0x3042, 0xAC00)
    text = lambda start: " ".join("".join(chr(start + draw.randrange(26)) for _ in range(5)) for _ in range(800))
    model = language_id.ContextCosts([(f"l{s}", text(s)) for s in starts for _ in range(10)])
    assert sum(v.nbytes for v in vars(model).values() if isinstance(v, np.ndarray)) < 100e6
    assert [model.langs[i] for i in model.bits([text(s) for s in starts])[0].argmin(1)] == [f"l{s}" for s in starts]


def test_licence_phrases_and_notices(spark):
    notice = license_scan.NOTICES[0][0]
    texts = [None, "", "Under the MIT License, under the mit license", "cc by nd nc",
             notice.upper().replace(" ", ", ", 4), "word " * 500 + "Apache License, Version 2.0"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word) == (2, 0, 4)
    assert [rows[i].labels for i in range(6)] == ["", "", "mit", "", "mit", "apache-2"]
    assert rows[4].base_labels == "" and rows[0].first_word is None


def test_license_phrases_equal_a_plain_search(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    draw = random.Random(12)
    texts = [draw.choice([" ", ", ", "-"]).join(draw.choices(
        [*phrases, "Under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "é", "CC BY"],
        k=draw.randint(0, 25))) for _ in range(600)]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(found))
        assert (rows[i].first_word, rows[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert rows[i].base_labels == ",".join(sorted({label for _, label in found}))


def test_every_block_that_holds_a_notice_is_found():
    notice, label = license_scan.NOTICES[2]
    size = len(notice.split())
    found = license_scan.Templates({}).scan(" ".join([notice, "word " * 50, notice]))["blocks"]
    whole = [(b["start"], b["end"], b["label"]) for b in found if b["share"] == 1]
    assert whole == [(0, size, label), (size + 50, 2 * size + 50, label)]


def test_leaks_are_found_in_long_documents(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    items = {i: " ".join(word() for _ in range(size)) for i, size in enumerate((3, 8, 60))}
    long = [word() for _ in range(5000)]
    changed = items[2].split()
    changed[30] = "other"
    texts = [None, "", " ".join(long), " ".join(long[:2500] + changed + long[2500:]),
             f"x {items[0].upper()}! y", items[1][: len(items[1]) // 2]]
    bench = spark.createDataFrame([*items.items(), (9, None), (10, ""), (11, "x"), (12, long[7])], "item_id long, text string")
    docs = documents(spark, texts)
    for block in (8_000_000, 1):  # one pass, and one for each item
        found = find_leaks(docs, bench, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(3, 2), (4, 0)}
    kept = drop_leaked(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 5} and kept.columns == docs.columns


def grouped(texts, percent=90):
    """Component of each text by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    found = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = [low if x == high else x for x in found]
    return found, [len(s) for s in sets]


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_groups_equal_comparing_all_pairs(spark, percent):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = [None, "", "one", "One", "two words", "a\u00a0b c d"]
    for size in (14, 45, 62, 150):
        base = [word() for _ in range(size)]
        for _ in range(40):  # more copies than a rare n-gram has
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy))
        for _ in range(3):  # near each other, but not near the original
            copy[size // 2:size // 2 + size // 8 + 1] = [f"w{n}" for n in range(size // 8 + 1)]
            texts.append(" ".join(copy))
            copy[0] = word()
    rows = {r.doc_id: r for r in similar_documents(documents(spark, texts), percent=percent).collect()}
    groups, sizes = grouped(texts, percent)
    assert [rows[i].component_id for i in range(len(texts))] == groups
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    kept = drop_similar(documents(spark, texts), percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_corpus_keeps_one_of_copies_with_a_few_changed_words(spark):
    words = [f"w{n}" for n in range(200)]
    changed = [f"x{n}" if n in (30, 80, 130, 180) else word for n, word in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(changed), " ".join(reversed(words))])
    assert sorted(r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()) == [0, 2]


@pytest.mark.parametrize("operator", [
    secret_scan.secret_report, byte_bpe.token_digests, license_scan.scan_licenses,
    language_id.identify_languages, similar_documents,
    lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")))])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(documents(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = toxicity.score_toxicity(documents(spark, ["a b"] * 20),
                                   spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows.collect())


def test_corpus_stages_get_whole_texts_in_small_batches(spark, tmp_path, monkeypatch):
    @F.arrow_udf("int")
    def rows_at_once(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    stage = lambda spark, docs, data_dir: docs.withColumn("at_once", rows_at_once("text"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", stage)])
    (spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text")).coalesce(1)
     .write.parquet(str(tmp_path / "documents.parquet")))
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.max("at_once")).first()[0] == 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
