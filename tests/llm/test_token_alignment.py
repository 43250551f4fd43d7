"""Token alignment against a plain comparison of all byte ranges."""

import hashlib
import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandlab.llm.token_alignment import _byte_letters, alignment_report

# Made up for the test: mixed scripts, marks of special tokens, odd white space, a control mark.
TEXTS = ["The quick brown fox can't jump.", "", None, "  two  spaces\n\nand\tmore ", "naïve café №42 ½",
         "日本語のテキスト と emoji 👩‍👩‍👧", "<|endoftext|> <s> </s> <unk> <0x0A>", "▁ low line", "a",
         "The quick brown fox can't jump.", " ﻿ź ﬁn", "x" * 3000, "1234567890 " * 40]


def plain_rows(texts):
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = _byte_letters()

    def spans(tokens):
        at, found = 0, []
        for token, data in tokens:
            found.append((token, at, at + len(data)))
            at += len(data)
        return found

    aligned = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = left.encode(data.decode(), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
              else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != data for side in (a, b)):
            aligned.append(([], [], []))
            continue
        a, b = spans(a), spans(b)
        aligned.append((a, b, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]))
    docs = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (i, _), n in docs.items():
        best[i] = max(n, best.get(i, 0))
    for a, b, links in aligned:
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups = ["|".join(",".join(str(i) for i, s, _ in side if first <= s < last)
                           for side in (a, b)) for first, last in zip(cuts, cuts[1:], strict=False)]
        yield (len(a), len(b), len(groups), len(links), sum(docs[p] == best[p[0]] for p in links),
               sum(docs[p] for p in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_report_equals_a_comparison_of_all_ranges(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs int").repartition(3)
    got = [tuple(r)[1:] for r in alignment_report(docs).orderBy("doc_id").collect()]
    assert got == list(plain_rows(TEXTS))
    assert alignment_report(docs.where(F.lit(False))).count() == 0


def test_documents_equal_a_comparison_of_all_ranges(spark, odd_dir):
    docs = (spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
            .orderBy(F.length("text"), "doc_id").limit(60))
    rows = docs.collect()
    got = [tuple(r)[1:] for r in alignment_report(docs).collect()]
    assert sorted(got) == sorted(plain_rows([r.text for r in rows]))
