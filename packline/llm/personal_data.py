"""Personal data: fixed patterns first, then a semi-Markov conditional random field.

The field scores whole candidate segments of up to a few words with features of the
segment's text and of the word before it.  Dynamic programming over segments chooses
boundaries and types together.  It is trained on a bounded sample of word sequences in
which the fixed patterns mark the entities; its spans are added where no pattern matched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import few_texts, id_and_text

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")

# A word with one of these characters may belong to an entity.
SIGNAL = re.compile("[0-9@]")
WORD = re.compile(r"\S+")
EDGE = "\"'`<>[]{},;:!?*%$&#|="
MAX_WORDS = 5  # of an entity
TRAINING_TEXTS = 500
CUES = {
    "email": re.compile(r"(?i)^\W*(?:e-?mail|mail|contact)\W*$"), "ip": re.compile(r"(?i)^\W*(?:ip|host|server|address)\W*$"),
    "card": re.compile(r"(?i)^\W*(?:card|visa|mastercard|payment)\W*$"), "phone": re.compile(r"(?i)^\W*(?:tel|phone|call|mobile|fax)\W*$"),
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; leftmost without overlaps per kind."""
    spans: list[Span] = []
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            spans.append(("email", start, found.end()))
            last = found.end()
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def signal_words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every word with a signal, each character seen about once."""
    last = 0
    while found := SIGNAL.search(text, last):
        start = found.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = WORD.match(text, found.start()).end()
        yield start, last


def word_sequences(text: str, around: int = 2) -> Iterator[list[tuple[int, int]]]:
    """Runs of words (as offsets) that hold signals, with a few words around them."""
    run: list[tuple[int, int]] = []
    last = 0  # end of the latest signal
    for a, b in signal_words(text):
        between = [(last + m.start(), last + m.end()) for m in WORD.finditer(text[last:a])] if a - last < 200 else None
        if run and between is not None and len(between) <= 2 * around:
            run += [*between, (a, b)]
        else:
            if run:
                yield run
            before = max(last, a - 60)
            run = [*[(before + m.start(), before + m.end()) for m in WORD.finditer(text[before:a])][-around:], (a, b)]
        last = b
    if run:
        yield run


def features(text: str, words: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """What describes the segment of words i to j (exclusive) as a whole."""
    segment = text[words[i][0]:words[j - 1][1]].strip(EDGE)
    digits = NOT_DIGIT.sub("", segment)
    letters = sum(c.isalpha() for c in segment)
    n = len(digits)
    out = ["bias", f"words{j - i}", f"digits{(n > 0) + (n > 3) + (n > 8) + (n > 12) + (n > 15) + (n > 19)}"]
    out += ["letters"] if 2 * letters > len(segment) else ["few letters"] if letters else ["no letters"]
    out += [name for name, pattern in CUES.items() if i and pattern.match(text[words[i - 1][0]:words[i - 1][1]])]
    out += ["address"] if "@" in segment and DOMAIN.search(segment) else []
    out += ["four parts"] if IP.fullmatch(segment) and all(int(p[-4:]) <= 255 for p in segment.split(".")) else []
    out += ["plus"] if segment.startswith("+") else []
    out += ["luhn"] if 13 <= n <= 19 and not letters and luhn(digits) else []
    out += ["signals at both ends"] if all(SIGNAL.search(text, *words[k]) for k in (i, j - 1)) else []
    return out


class SpanField:
    """A semi-Markov conditional random field over the words of a sequence.

    Type 0 is a word outside; types 1 to 4 are KINDS, whose segments have up to MAX_WORDS.
    """

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((5, 5))

    def score(self, text: str, words: list[tuple[int, int]], i: int, j: int) -> tuple[list[str], np.ndarray]:
        """The features of a segment and its score as each type."""
        names = features(text, words, i, j)
        score = sum((self.weights[name] for name in names if name in self.weights), np.zeros(5))
        if j > i + 1:
            score[0] = -np.inf
        return names, score

    def scores(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[list[str], np.ndarray]]:
        return {(i, j): self.score(text, words, i, j)
                for i in range(len(words)) for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1)}

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best segmentation: (first word, end, type) of every entity."""
        n = len(words)
        best, start, earlier = np.full((n + 1, 5), -np.inf), np.zeros((n + 1, 5), np.int64), np.zeros((n + 1, 5), np.int8)
        best[0, 0] = 0
        for j in range(1, n + 1):
            for i in range(max(0, j - MAX_WORDS), j):
                into = best[i][:, None] + self.follows + self.score(text, words, i, j)[1]
                before, top = into.argmax(axis=0), into.max(axis=0)
                better = top > best[j]
                best[j, better], start[j, better], earlier[j, better] = top[better], i, before[better]
        at, kind, out = n, int(np.argmax(best[n])), []
        while at:
            i, before = int(start[at, kind]), int(earlier[at, kind])
            if kind:
                out.append((i, at, kind))
            at, kind = i, before
        return out[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], truth: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log-likelihood of a segmented sequence."""
        scores, n = self.scores(text, words), len(words)
        ahead, behind = np.full((n + 1, 5), -np.inf), np.full((n + 1, 5), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        for (i, j), (_, score) in sorted(scores.items(), key=lambda x: x[0][1]):
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.follows, axis=0) + score)
        for (i, j), (_, score) in sorted(scores.items(), key=lambda x: -x[0][0]):
            behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follows + score + behind[j], axis=1))
        total = np.logaddexp.reduce(ahead[n])
        for (i, j), (names, score) in scores.items():
            pairs = np.exp(ahead[i][:, None] + self.follows + score + behind[j] - total)
            step = -pairs.sum(axis=0)
            if (i, j) in truth:
                step[truth[i, j]] += 1
            if np.abs(step).max() > 1e-3:
                for name in names:
                    self.weights[name] = self.weights.get(name, np.zeros(5)) + rate * step


def train_field(texts: list[str], rounds: int = 4, rate: float = 0.2) -> SpanField:
    """A field fitted on texts in which the fixed patterns mark the entities."""
    field, examples = SpanField(), []
    for text in texts:
        spans = pattern_spans(text)
        for words in word_sequences(text):
            words, truth, k = words[:30], {}, 0
            while k < len(words):
                a, b = words[k]
                kind, end = next(((KINDS.index(s[0]) + 1, s[2]) for s in spans if a <= s[1] < b), (0, b))
                j = k + 1
                while kind and j < len(words) and words[j][0] < end and j < k + MAX_WORDS:
                    j += 1
                truth[k, j], k = kind, j
            examples.append((text, words, truth))
    for _ in range(rounds):
        for text, words, truth in examples:
            field.learn(text, words, truth, rate)
    return field


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: those and the field's beside them."""
    base = pattern_spans(text)
    extra = []
    for words in word_sequences(text):
        for i, j, kind in field.decode(text, words):
            a, b = words[i][0], words[j - 1][1]
            a += len(text[a:b]) - len(text[a:b].lstrip(EDGE))
            b -= len(text[a:b]) - len(text[a:b].rstrip(EDGE + "."))
            if a < b and all(b <= s[1] or s[2] <= a for s in base):
                extra.append((KINDS[kind - 1], a, b))
    return base, sorted(base + extra, key=lambda s: (KINDS.index(s[0]), s[1]))


def fit_on(docs: DataFrame, max_texts: int = TRAINING_TEXTS) -> SpanField:
    """A field trained on at most max_texts texts with signals, drawn by their hash."""
    signals = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000)).select("text")
    return train_field([r.text for r in few_texts(signals, max_texts).collect()])


def _with_field(docs: DataFrame, work: Callable[[str, SpanField], tuple], column: str, schema: str) -> DataFrame:
    """docs with a struct column of what work makes of the texts that hold a signal."""
    field = docs.sparkSession.sparkContext.broadcast(fit_on(docs))  # some dozen features

    @F.pandas_udf(schema)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [work(text or "", field.value) for text in texts]
        return pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")])

    return docs.withColumn(column, run(F.when(F.col("text").rlike("[0-9@]"), F.col("text"))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id with the spans of every document: base by the patterns alone, spans with the
    field's.  A span is kind:start:end in code points, the end exclusive; they are joined by
    commas, by kind and start.  Null and empty texts have none; repeated rows are judged each.
    """
    def work(text: str, field: SpanField) -> tuple:
        base, spans = find_spans(text, field) if text else ([], [])
        said = [",".join(f"{k}:{a}:{b}" for k, a, b in found) for found in (base, spans)]
        return (*[sum(s[0] == kind for s in base) for kind in KINDS],
                hashlib.sha256(said[0].encode()).hexdigest(), *said)

    schema = ", ".join([*[f"n_{kind} long" for kind in KINDS], "base_sha256 string", "base string", "spans string"])
    found = _with_field(id_and_text(docs), work, "found", schema)
    return found.select("doc_id", "found.*")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """docs with every span replaced by its kind in brackets; all columns are kept."""
    def work(text: str, field: SpanField) -> tuple:
        out, last = [], 0
        for kind, a, b in sorted(find_spans(text, field)[1], key=lambda s: (s[1], -s[2])):
            if a >= last:
                out += [text[last:a], f"[{kind.upper()}]"]
            last = max(last, b)
        return ("".join([*out, text[last:]]),)

    masked = _with_field(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text"),
                         work, "masked", "text string")
    return masked.select(*[
        F.when(F.col("text").rlike("[0-9@]"), F.col("masked.text")).otherwise(F.col("text")).alias(c)
        if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")).drop("base")
