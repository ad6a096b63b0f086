"""Corpus operators against brute-force versions, on small rows invented for the tests."""

import collections
import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from packline.llm import (
    chat,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_text,
    secret_scan,
    urls,
)

WORDS = [a + b for a in "ka lo mi ne ru ta vo".split() for b in "ba de fi go hu la mer tion".split()]


def prose(seed: int, n: int, parts: int = 1) -> str:
    """Invented text; with two parts to a word, few words repeat."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(WORDS, k=parts)) + ("." if k % 9 == 8 else "") for k in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd and ordinary texts; the personal data and the key in them are made up."""
    base = prose(1, 120)
    return [
        (0, base), (1, base), (2, base.replace("kaba", "KABA")), (3, base + " one more"), (4, None), (5, ""), (6, " \n\t "),
        (7, prose(2, 300)), (8, prose(3, 60) + " " + prose(2, 300)), (9, "la " * 400), (10, "é" * 500 + " ß 日本"),
        (None, prose(5, 80)), (12, "mail ana.b@mail.example.com or +1 (555) 010-9999, from 10.0.0.7. " + prose(6, 60)),
        (13, 'token = "0123456789abcdef0123456789abcdef01234567" ' + prose(7, 60)), (0, base), (15, "x" * 3000),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"kept": F.lit("mine"), "source": F.lit("src1"), "node": F.lit(1)})


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_quality_measures(docs, rows):
    got = collections.Counter(
        tuple(r.q[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        for r in docs.select(quality.judge_text(F.col("text")).alias("q")).collect())
    expected = collections.Counter()
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        twice = {k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)}
        expected[len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), 0, len(twice)] += 1
    assert got == expected
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"mine"}


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    got = near_duplicates.near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == collections.Counter(
        (rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


def test_pipeline_drops_copies_from_a_similarity_of_four_fifths(spark):
    base = prose(1, 104, 2)  # 100 shingles
    rows = [(1, base), (2, f"{base} {prose(2, 22, 2)}"), (3, f"{base} {prose(3, 25, 2)}"), (4, f"{base} {prose(4, 27, 2)}")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_repeated_passages_equal_brute_force(docs, rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = collections.Counter(text[k:k + 400] for _, text in texts for k in range(len(text) - 399))
    expected = collections.Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_text.remove_repeats(docs).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in got) == expected


def test_text_without_repeated_passages_is_returned(spark, tmp_path):
    shared, own = "é" * 200 + prose(11, 80), [prose(k, 30) for k in (12, 13, 14)]
    rows = [(1, f"{own[0]}<{shared}"), (2, f"{own[1]}>{shared}"), (3, own[2]), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_text.repeats_removed(spark, str(tmp_path)).collect()}
    assert {k: r.text for k, r in found.items()} == {1: f"{own[0]}<", 2: f"{own[1]}>", 3: own[2], 4: ""}
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in found.values())


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(packing.cut_documents(
        docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), keep_ids=True)).collect()
    places = collections.defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    for doc_id in {d for d, _ in rows} - {0, None}:
        ids = [i for r in sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids == tokenizer.encode(dict(rows)[doc_id] or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]


def test_packing_keeps_every_capacity():
    lengths = np.array([500, 400, 300, 200, 100, 50, 50, 50] * 10)
    sequence, _ = packing.best_fit(lengths, packing.Capacity(1024, max_documents=4, max_attention=400_000))
    for number in set(sequence):
        inside = lengths[sequence == number]
        assert inside.sum() <= 1024 and len(inside) <= 4 and (inside**2).sum() <= 400_000


def test_personal_data(docs):
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert got[12].base == "email:5:27,ip:55:63,phone:31:48"
    assert (got[12].n_email, got[12].n_ip, got[12].n_phone, got[12].n_card) == (1, 1, 1, 0)
    assert got[4].spans == "" and got[7].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[12].startswith("mail [EMAIL] or [PHONE], from [IP].") and masked[4] is None


def test_language_model_base_score_and_held_out_gain(spark):
    rows = [(k, prose(k, 150)) for k in range(150)] + [(900, None), (901, "")]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = {k: [*(t or "").split(), None] for k, t in rows}
    counts = collections.Counter(w for k, ws in words.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for r in got:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert math.isclose(r.base_score, base) and r.train_tokens == total
        assert r.n_known == sum(w in counts for w in words[r.doc_id])
    held = [r for r in got if r.held_out]
    shuffled = language_model.score_texts(spark.createDataFrame(
        [(k, (t or "")[::-1] if zlib.crc32(str(k).encode()) % 7 == 2 else t) for k, t in rows], "doc_id long, text string"))
    assert sum(r.score for r in held) > sum(r.score for r in shuffled.where("held_out").collect())


def test_suffix_tree_equals_definition(spark):
    rows = [(k, prose(k % 9, 60)) for k in range(30)] + [(900, "quiz"), (901, None)]
    settings = language_model.TreeSettings(places=64, group=500)  # most contexts are joined
    seen = collections.defaultdict(collections.Counter)
    texts = {k: b"\xff" * 7 + (t or "").lower().encode() + b"\xfe" for k, t in rows}
    for k, t in texts.items():
        if not language_model.held_out(k):
            for at in range(7, len(t)):
                for depth in range(8):
                    seen[t[at - depth:at]][t[at]] += 1

    @functools.cache
    def chance(context, symbol):
        n, total = seen[context][symbol], seen[context].total()
        return (n + 5 * chance(context[1:], symbol)) / (total + 5) if context else (n + 1) / (total + 257)

    @functools.cache
    def kept(context):
        return not context or sum(n * math.log(chance(context, s) / chance(context[1:], s)) for s, n in seen[context].items()) >= 10

    got = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), settings).collect()}
    for k, t in texts.items():
        longest = [next(t[at - d:at] for d in range(7, -1, -1) if kept(t[at - d:at])) for at in range(7, len(t))]
        assert math.isclose(got[k], sum(math.log10(chance(c, t[at])) for at, c in enumerate(longest, 7)), rel_tol=1e-6)


def test_block_asks_for_each_context_once():
    texts = b"".join(b"\xff" * 7 + prose(k % 3, 80).encode() + b"\xfe" for k in range(60))
    codes = language_model.symbol_inside(language_model.contexts(texts, 7), 7)
    keys, n = language_model.distinct(codes)
    assert n.sum() == len(texts) - 60 * 7 and len(keys) < len(codes) / 15
    assert (language_model.symbol_last(codes, 7) == language_model.contexts(texts, 7)).all()
    logs = np.log10((np.arange(len(keys)) // 4 + 1) / len(keys))
    back = language_model.unpacked_logs(*language_model.packed_logs(logs))
    assert np.allclose(back, logs, rtol=0, atol=3e-7)
    assert (language_model.looked_up(codes, keys, back) == back[np.searchsorted(keys, codes)]).all()


def test_suffix_tree_keeps_contexts_that_other_text_makes_rare(spark):
    rows = [(k, "quartz vexed jumbo " * 3) for k in range(20)]
    more = [(100 + k, "la mi " * 40_000) for k in range(40)]
    few, many = ({r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(x, "doc_id long, text string")).collect()} for x in (rows, rows + more))
    assert many[0] > few[0] - 10


def test_pipeline_drops_contaminated_documents_without_an_id(spark, tmp_path):
    item = prose(2, 40, 2)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(8, 90, 2)} {item}"), (None, prose(9, 90, 2)), (1, item), *[(k, prose(k, 90, 2)) for k in range(10, 40)]]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"] and {tuple(r) for r in kept.collect()} == {rows[1], *rows[3:]}


def test_secret_candidates_and_filter(spark, docs):
    made_up = [(k, f'{prose(k, 9)} secret = "{hashlib.sha1(str(k).encode()).hexdigest()}" {"kalomineruta" * 3}') for k in range(40)]
    found = secret_scan.scan_secrets(spark.createDataFrame(made_up, "doc_id long, text string")).collect()
    texts = dict(made_up)
    assert {r.doc_id for r in found} == set(texts)
    assert all(texts[r.doc_id][r.start:r.end] == r.value and len(r.value) == 40 for r in found)
    assert secret_scan.find_candidates(docs).where("doc_id = 13").count() == 1


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/1?x"), (2, "https://example.org/en/12"), (3, "http://b.com/fr/2"), (4, "http://b.com/de/2#t"),
        (5, None), (6, "no scheme"), (7, "http://x.net"), (8, "http://myorg/1"), (8, "http://myorg/1"), (9, "http://é.org/ü"),
        *[(100 + k, f"http://y.net/{'good' if k % 2 else 'bad'}/{k}") for k in range(200)]], "page_id long, url string")
    labels = spark.createDataFrame([(100 + k, 1 - k % 2) for k in range(150)], "page_id long, bad int")
    rows = urls.judge_urls(pages, labels).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 210
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[2][2:] == ("example.org/en/1", "block")
    assert got[3][2:] == ("com/fr/", "allow") and got[4][2:] == ("com/de/", "block") and got[9][2:] == ("org/", "allow")
    assert got[5][:3] == ("", "", None) and got[6][:3] == ("", "", None) and got[7][:3] == ("x.net", "", None)
    assert {got[100 + k][3] for k in range(1, 200, 2)} == {"allow"} and {got[100 + k][3] for k in range(0, 200, 2)} == {"block"}


def test_rotated_dialogues(spark):
    # An invented chat of three people.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "ben", "Hello"), (1, 3, None, None), (1, 3, None, None)]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 3 * 4 and {r.as_assistant for r in rows} == {"ana", "ben", "unknown"}
    for r in rows:
        assert (r.loss_end > r.loss_start) == (r.speaker == r.as_assistant)
    assert next(r.text for r in rows if r.as_assistant == "ana" and r.speaker == "ben") == '<|user name="ben"|>\nHello<|end|>\n'
