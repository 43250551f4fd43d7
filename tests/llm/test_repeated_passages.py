"""Removal of repeated passages against a count of all windows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandlab.llm.repeated_passages import (
    SuffixAutomaton, drop_repeated_passages, repetition_report)


def plain_rest(texts, size):
    """(words, removed words, rest) of every text."""
    split = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    for words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if windows[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        yield len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_texts(draw):
    """Random words with shared passages, near and exact copies, and periodic stretches."""
    passages = [[str(draw.randrange(400)) for _ in range(draw.randint(9, 40))] for _ in range(12)]
    texts = [None, "", " \n ", "one two"]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 5)):
            words += draw.choice(passages) if draw.random() < 0.5 else [
                str(draw.randrange(400)) for _ in range(draw.randrange(30))]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    texts += draw.choices(texts, k=20) + ["a b c " * 20, "z " * 50]
    near = texts[60].split()
    return [*texts, " ".join([*near[:15], "new", *near[15:]])]


@pytest.mark.parametrize("reference_windows", [1, 60, 1 << 14])
def test_rest_equals_a_count_of_all_windows(spark, reference_windows):
    texts = made_texts(random.Random(reference_windows))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row int").repartition(3)
    got = drop_repeated_passages(docs, 12, reference_windows).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(plain_rest(texts, 12))


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = docs.select("doc_id", "text").collect()
    rest = plain_rest([r.text for r in texts], 35)
    expected = sorted((r.doc_id, n, gone, hashlib.sha256(text.encode()).hexdigest())
                      for r, (n, gone, text) in zip(texts, rest, strict=True))
    assert sorted(map(tuple, repetition_report(docs).collect())) == expected
    assert repetition_report(docs.where(F.lit(False))).count() == 0


def test_automaton_finds_the_longest_match_at_every_word():
    draw = random.Random(3)
    for _ in range(200):
        passages = [[draw.choice("ab") for _ in range(draw.randint(1, 12))] for _ in range(3)]
        words = [draw.choice("abc") for _ in range(15)]
        runs = {"".join(p[i:j]) for p in passages for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
        longest = [(min(i for i in range(end) if "".join(words[i:end]) in runs), end)
                   for end in range(1, 16) if words[end - 1] in runs]
        assert list(SuffixAutomaton(passages).spans(words, 1)) == longest
