"""SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is the BPE encoding of a text exactly if every two neighbours are what their joined
text encodes to. So a word is encoded from left to right with the longest piece that fits the piece before
it; where none fits, the position is marked as failed in a bitfield and the last piece is taken back. An
Aho-Corasick automaton finds the pieces at every position in one pass, and whether two pieces fit is
found once, by merging their joined text again, and remembered.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from siteledger.llm.common import map_texts

SPACE = "▁"  # how the vocabulary writes a space
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_CACHED_WORDS = 500_000


class PieceCodec:
    """Encodes and decodes with the vocabulary of one BPE model file with byte fallback.

    The model must leave texts as they are but for a space put in front, and have no piece with a space
    after another character or a line break beside one; then words are encoded one by one.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.end_id = model.eos_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id_of = {self.pieces[i]: i for i in plain}
        self.cost = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.letters = {p for p in self.id_of if len(p) == 1}
        self.length = [len(p) for p in self.pieces]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p[1:] or "\n" in p[:-1] for p in self.id_of):
            raise ValueError(f"{model_path} has pieces that reach over a space or a line break")
        self.automaton = ahocorasick.Automaton()
        for p, i in self.id_of.items():
            self.automaton.add_word(p, i)
        self.automaton.make_automaton()
        self.shown = ["" if model.is_control(i) else " ⁇ " if model.is_unknown(i) else self.pieces[i].replace(SPACE, " ") for i in ids]
        for b in range(128):
            self.shown[self.byte_ids[b]] = chr(b)
        self.partial = {i for b, i in self.byte_ids.items() if b > 127}  # show a letter only together
        after_letter = {b for p in self.id_of for a, b in zip(p, p[1:]) if a.isalpha()}
        self.signs = "".join(c for c in string.punctuation + "\n" if c not in after_letter)
        self._fits: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._gaps: dict[int, list[int]] = {}

    def merge(self, text: str) -> list[int]:
        """BPE by its definition: joins the cheapest neighbours, the leftmost of equals, until none can be joined."""
        part, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap = [(self.cost[j], i, j) for i in range(len(text) - 1) if (j := text[i : i + 2]) in self.cost]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            k = after[i]
            if not part[i] or k >= len(text) or len(part[i]) + len(part[k]) != len(joined) or part[i] + part[k] != joined:
                continue  # one of the two has been joined with another since
            part[i], part[k], after[i] = joined, "", after[k]
            if after[i] < len(text):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(text) and (j := part[a] + part[b]) in self.cost:
                    heapq.heappush(heap, (self.cost[j], a, j))
        return [self.id_of[p] for p in part if p]

    def _fit(self, last: int, piece: int) -> bool:
        """Whether the joined text of two pieces (of one, if ``last`` is -1) encodes to just them."""
        both = [last, piece] if last >= 0 else [piece]
        ok = self._fits[last << 32 | piece] = self.merge("".join([self.pieces[i] for i in both])) == both
        return ok

    def _backtrack(self, word: str) -> list[int]:
        """Encodes a word whose letters are all in the vocabulary."""
        size, fits, length = len(word), self._fits, self.length
        found: list[list[int]] = [[] for _ in word]
        for end, i in self.automaton.iter(word):
            found[end + 1 - length[i]].append(i)  # shortest first
        failed = 0
        chosen: list[int] = []
        at, last, tries = 0, -1, found[0][::-1]
        while True:
            for piece in tries:
                then = at + length[piece]
                if failed >> then & 1:
                    continue
                ok = fits.get(last << 32 | piece)
                if ok or ok is None and self._fit(last, piece):
                    chosen.append(piece)
                    if then == size:
                        return chosen
                    at, last, tries = then, piece, found[then][::-1]
                    break
            else:
                failed |= 1 << at
                back = chosen.pop()
                at -= length[back]
                last = chosen[-1] if chosen else -1
                tries = [i for i in reversed(found[at]) if length[i] < length[back]]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Encodes spaces and what follows them; signs behind the last letter on their own."""
        stem = word.rstrip(self.signs)
        if stem == word or not stem[-1:].isalpha():
            return self._remember(word, self._encode_letters)
        return (self._words.get(stem) or self._remember(stem, self._encode_letters)) + (
            self._words.get(word[len(stem) :]) or self._remember(word[len(stem) :], self._encode_known_and_bytes)
        )

    def _remember(self, word: str, encode: Callable[[str], list[int]]) -> tuple[int, ...]:
        ids = tuple(encode(word))
        if len(word) <= 40:
            if len(self._words) >= _CACHED_WORDS:
                self._words.clear()
            self._words[word] = ids
        return ids

    def _encode_known_and_bytes(self, text: str) -> list[int]:
        """Encodes a text without runs of spaces; letters outside the vocabulary become bytes."""
        if self.letters.issuperset(text):
            return self._backtrack(text)
        out: list[int] = []
        start = 0
        for i, c in enumerate(text):
            if c not in self.letters:
                out += self._backtrack(text[start:i]) if i > start else []
                out += [self.byte_ids[b] for b in c.encode()]
                start = i + 1
        return out + self._backtrack(text[start:]) if start < len(text) else out

    def _encode_letters(self, word: str) -> list[int]:
        rest = word.lstrip(SPACE)
        spaces = len(word) - len(rest)
        out = self._encode_known_and_bytes(word[-len(rest) - 1 :] if rest else SPACE)
        if spaces > 1:
            # Space pieces cost more than any other, so they form last, from the spaces that are left over.
            left = spaces - 1
            if self.id_of.get(SPACE) == out[0]:
                left, out = spaces, out[1:]
            if left not in self._gaps:
                self._gaps[left] = self.merge(SPACE * left)
            out = self._gaps[left] + out
        return out

    def encode(self, text: str | None, end: bool = False) -> list[int]:
        """Piece ids of a whole text, NULL as empty; with the end id behind them if ``end``."""
        out: list[int] = []
        if text:
            words = self._words
            for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
                out += words.get(word) or self._encode_word(word)
        if end:
            out.append(self.end_id)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some piece ids, without the space put in front."""
        if self.partial.isdisjoint(ids):
            text = "".join(map(self.shown.__getitem__, ids))
        else:
            raw = b"".join([bytes((self.byte_of[i],)) if i in self.partial else self.shown[i].encode() for i in ids])
            text = raw.decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once in each Python worker."""
    return PieceCodec(model_path)


def encode_documents(docs: DataFrame, model_path: str, end: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` for every whole text; NULL and empty texts have only the end id, if asked for.

    Repeated rows are encoded alike, an empty table gives an empty result, other columns are ignored.
    ``model_path`` must exist on every executor.
    """
    return map_texts(docs, lambda texts: ((codec(model_path).encode(t, end),) for t in texts), "ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``text`` from rows of ``doc_id`` and ``ids``; NULL ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(model_path).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [decode(np.asarray(x.values).tolist() if x.is_valid else []) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids array<int>, text string")
