"""Quality rules on top of line labels: content or boilerplate, by a linear-chain conditional random field.

A line has a few measured traits. The field scores a labelling of all lines of a text by the traits of each
line and the labels of neighbouring lines; Viterbi decoding finds the best labelling, and a text is kept if
enough of it is content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.common import is_held_out, map_texts, unit_hash

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SYMBOL = re.compile("[#*$%&|<>]")
TRAITS = ("always", "length", "capitals", "symbols", "exclamations", "repeats", "seen before", "ends a sentence", "word length")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that occurs twice or more in the text."""
    n = len(words)
    if n <= WINDOW:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.uint64, n) + np.uint64(1)
    ids = (ids * np.uint64(0x9E3779B97F4A7C15)) ^ (ids * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(31))
    key = np.zeros(n - WINDOW + 1, np.uint64)
    for j in range(WINDOW):
        key = key * np.uint64(0x100000001B3) + ids[j : j + len(key)]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(n + 1, np.int64)
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    starts[at] += 1
    starts[at + WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines with a word, and words in repeated windows."""
    text = text or ""
    words = text.encode().split()  # bytes split at exactly the six white-space characters of the word rule
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line in seen:
            again += bool(line.encode().split())
        else:
            seen.add(line)
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), again, repeated_words(words)


def line_traits(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The traits of every line with a word, in the order of ``TRAITS``, and the lines' numbers of characters."""
    rows, sizes = [], []
    seen: set[str] = set()
    for line in (text or "").split("\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        letters = len(line)
        rows.append((
            1.0, min(n, 40) / 40, sum(map(str.isupper, words)) / n, min(1.0, len(_SYMBOL.findall(line)) / n), min(1.0, line.count("!") / n),
            sum(map(str.__eq__, words, words[1:])) / n, float(line in seen), float(words[-1][-1] in ".?!:;\"'"), min(1.0, letters / n / 20),
        ))
        sizes.append(letters)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(TRAITS)), np.array(sizes, np.float64)


@dataclass
class LineField:
    """A linear-chain conditional random field over the labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # score of label 1 over label 0, by trait
    steps: np.ndarray  # 2 x 2 scores of a label followed by another

    def decode(self, traits: np.ndarray) -> np.ndarray:
        """The labelling with the highest score (Viterbi); content wins ties."""
        gain = (traits @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        best0, best1, back = 0.0, gain[0], []
        for g in gain[1:]:
            from0, from1 = best1 + s10 >= best0 + s00, best1 + s11 >= best0 + s01
            best0, best1 = max(best1 + s10, best0 + s00), max(best1 + s11, best0 + s01) + g
            back.append((from0, from1))
        label = int(best1 >= best0)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])

    def content_share(self, text: str | None) -> float:
        """Share of a text's characters in content lines; 0 for a text without words."""
        traits, sizes = line_traits(text)
        return float((self.decode(traits) * sizes).sum() / sizes.sum()) if len(sizes) else 0.0


def fit_field(texts: list[tuple[np.ndarray, np.ndarray]], passes: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fits a field to traits and labels of the lines of some texts, by gradient ascent on their likelihood."""
    weights, steps = np.zeros(len(TRAITS)), np.zeros((2, 2))
    longest = max(len(y) for _, y in texts)
    x, y, real = np.zeros((len(texts), longest, len(TRAITS))), np.zeros((len(texts), longest), int), np.zeros((len(texts), longest), bool)
    for i, (t, labels) in enumerate(texts):
        x[i, : len(t)], y[i, : len(t)], real[i, : len(t)] = t, labels, True
    wanted = np.zeros((2, 2))
    np.add.at(wanted, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    lines = real.sum()
    moment = [np.zeros_like(weights), np.zeros_like(steps)], [np.zeros_like(weights), np.zeros_like(steps)]
    for turn in range(1, passes + 1):
        score = np.stack([np.zeros(real.shape), x @ weights], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            then = behind[:, t + 1] + score[:, t + 1]
            step = np.logaddexp(then[:, :1] + steps[:, 0], then[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.where(real, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total), 0)
        pairs = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, :, None, None]
        expected = np.exp(pairs[real[:, 1:]]).sum(axis=0)
        slopes = np.einsum("ij,ijk->k", np.where(real, y, 0) - content, x) / lines - decay * weights, (wanted - expected) / lines - decay * steps
        for value, slope, mean, spread in zip((weights, steps), slopes, *moment):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            value += rate * mean / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return LineField(weights, steps)


def some_lines(text: str | None, lines: int) -> np.ndarray:
    """Traits of up to ``lines`` neighbouring lines of a text, at a place that is random but the same for equal texts."""
    traits = line_traits(text)[0]
    start = crc32((text or "").encode()) % max(1, len(traits) - lines + 1)
    return traits[start : start + lines]


def train_line_field(docs: DataFrame, labels: DataFrame, sample: int = 1200, lines: int = 200) -> LineField:
    """Learns from about ``sample`` documents with a ``quality`` label outside the held-out quarter.

    There are no labels for lines, so they start with their document's and are corrected once: after a first
    fit, lines of poor documents that look like content become content. ``lines`` bounds how many lines of
    one document are learned from (see :func:`some_lines`). Without labels of both kinds the field marks everything as content.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), "quality")
    sizes = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return LineField(np.eye(len(TRAITS))[0], np.zeros((2, 2)))
    share = F.when(F.col("quality") == 1, sample / 2 / sizes[1]).otherwise(sample / 2 / sizes[0])
    chosen = usable.where(unit_hash(F.col("_id"), F.lit(9)) < share)  # bounded by ``sample``, hence the broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(F.struct("doc_id", "quality").alias("row"), "text")
    measured = map_texts(rows, lambda texts: ((some_lines(t, lines).ravel().tolist(),) for t in texts), "traits array<double>", key="row")
    found = sorted(measured.select("row.*", "traits").where("size(traits) > 0").collect(), key=lambda r: r.doc_id)
    if len({r.quality for r in found}) < 2:
        return LineField(np.eye(len(TRAITS))[0], np.zeros((2, 2)))
    traits = [np.array(r.traits).reshape(-1, len(TRAITS)) for r in found]
    marks = [np.full(len(t), r.quality) for t, r in zip(traits, found)]
    alone = [(t[i : i + 1], m[i : i + 1]) for t, m in zip(traits, marks) for i in range(len(t))]
    first = fit_field(alone)
    return fit_field([(t, np.where(m == 1, 1, t @ first.weights > 0).astype(int)) for t, m in zip(traits, marks)])


def judge_documents(docs: DataFrame, field: LineField, min_content: float = 0.5) -> DataFrame:
    """Counts, base rules and verdict for every whole text.

    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (under 20 words, or over 30% of them in repeated windows), ``kept`` (rules passed, and at least
    ``min_content`` of the text's characters in content lines), ``content_share``. NULL, empty and blank texts
    have no words and fail. Repeated rows are judged alike, an empty table gives an empty result, other
    columns are ignored.
    """

    def judge(texts):
        for text in texts:
            counts = base_counts(text)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            share = field.content_share(text)
            yield *counts, failed, not failed and share >= min_content, share

    return map_texts(
        docs, judge,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, content_share double",
    )
