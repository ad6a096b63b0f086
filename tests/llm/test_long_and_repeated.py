"""Very long words, repeated rows and typed end marks, on texts invented for the tests."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from packline.llm import near_duplicates, packing, personal_data
from tests.llm.test_operators import prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_end_marks_in_texts_get_their_own_id():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    encoder = packing.TextEncoder(VOCABULARY)
    for text in ("", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext| >", " x<|endoftext|>  \n"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_rows_are_packed_with_their_ids(spark):
    docs = spark.createDataFrame([(1, "same text")] * 3000 + [(2, prose(1, 900)), (None, None)], "doc_id long, text string")
    pieces = packing.cut_documents(docs.withColumn("length", F.lit("x")), VOCABULARY, keep_ids=True)
    rows = packing.pack(pieces, group_size=500).collect()
    assert Counter(r["doc_id"] for r in rows)[1] == 3000
    sequences = {}
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= sum(r["length"] for r in rows) / 1024 + 8


def test_spans_beside_very_long_words_and_runs():
    # The address and numbers are made up.
    field = personal_data.train_field(["mail ana@mail.example.com or call +1 (555) 010-9999 from 10.0.0.7"] * 3)
    start = time.monotonic()
    for filler in ("x" * 1_000_000, "(" * 1_000_000, "1" * 1_000_000):
        base, spans = personal_data.find_spans(f"{filler} ana@mail.example.com {filler}", field)
        assert ("email", 1_000_001, 1_000_021) in base and set(base) <= set(spans)
    assert time.monotonic() - start < 60


def test_near_duplicate_stage_with_missing_and_repeated_ids(spark):
    one, two = prose(21, 200, 2), prose(22, 200, 2)
    rows = [(1, one), (1, two), (None, one + " more"), (None, prose(23, 90, 2)), (None, prose(23, 90, 2)), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter(r["text"].removesuffix(" more") for r in kept.collect())
    assert texts == Counter([one, two, prose(23, 90, 2), ""])


def test_near_duplicates_in_a_large_group_equal_all_pairs(spark):
    """Copies of one text, each changed in a few words, most of them as far apart as a link allows."""
    pick, base, other = random.Random(5), prose(31, 150, 2).split(), prose(32, 150, 2)
    rows = [(k, " ".join(prose(1000 * k + j, 1, 2) if pick.random() < 0.02 else w for j, w in enumerate(base))) for k in range(10, 130)]
    rows += [(5, other), (None, other + " more"), (None, other + " again"), (None, prose(33, 60, 2)), (None, prose(33, 60, 2) + " x")]
    words = [text.split() for _, text in rows]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in words]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((i, least[g]) for (i, _), g in zip(rows, group))
    assert 2 < len(set(group)) < 120
