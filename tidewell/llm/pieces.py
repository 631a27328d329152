"""Encoding to and decoding from a SentencePiece BPE vocabulary, one pass over the text.

At every position at most one piece can end that continues a valid encoding: one that stays
apart from the piece before it when both are merged from characters. So the search keeps one
back pointer per position, over a window no longer than the longest piece, and commits ids as
soon as the paths of all positions in the window pass through one boundary.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_table, releasing

SPACE = "▁"
#: Known pairs and ends of pieces that a worker remembers.
MAX_CACHED = 400_000
#: Words in each of the two generations that a worker remembers.
MAX_WORDS = 150_000


def unit_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches stretches of text, with plain spaces, that no piece reaches across, so each is encoded for itself.

    No piece goes on with a space after another character. Where none joins a letter to another
    kind of character either, words end before their punctuation.
    """
    joined = {piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1)}
    letters = {c for pair in joined for c in pair if c.isalpha()}
    if not letters or any((a in letters) != (b in letters) for a, b in joined if a != SPACE):
        return re.compile(" *[^ ]+| +")
    letter = "".join(sorted(letters))
    return re.compile(f" *[{letter}]+| *[^ {letter}]+| +")


class PieceCoder:
    """Encodes and decodes with the pieces of one model file (BPE with byte fallback)."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.bytes = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.longest = max(map(len, self.ids))
        self.unit = unit_pattern(self.ids)
        self.begun = {piece[:k] for piece in self.ids for k in range(1, len(piece) + 1)}
        self.followed: dict[str, tuple[str, list[str]]] = {}
        self.apart: dict[str, dict[str, bool]] = defaultdict(dict)  # by the left piece, then the right one
        self.n_pairs = 0
        # Ids as the bytes of 32-bit integers: lists of them would take more memory.
        self.units: dict[str, bytes] = {}
        self.older_units: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short string by merging, best pair first."""
        parts = list(text)
        ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < np.inf:
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            for i in (k - 1, k):  # the pairs that the merged part is in now
                if 0 <= i < len(ranks):
                    ranks[i] = self.rank.get(parts[i] + parts[i + 1], np.inf)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self.apart[left][right] = self._merged(left + right) == [left, right]
        self.n_pairs += 1
        return known

    def _piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def _follow(self, text: str) -> tuple[str, list[str]]:
        """The longest end of ``text`` that begins a piece, and the pieces it ends with, longest first."""
        ends = [text[k:] for k in range(len(text))]
        found = next((end for end in ends if end in self.begun), ""), [end for end in ends if end in self.ids or len(end) == 1]
        self.followed[text] = found
        return found

    def search(self, text: str) -> list[int]:
        """Ids of a text of any length, committed as soon as they are certain."""
        ids: list[int] = []
        back = {0: ""}  # by end, the last piece of the text up to there
        done, window = 0, 4 * self.longest
        open_text, due = "", window
        followed, apart = self.followed, self.apart
        for end, c in enumerate(text, 1):
            open_text, pieces = followed.get(open_text + c) or self._follow(open_text + c)
            for piece in pieces:
                before = back.get(end - len(piece))
                if before is None:  # begins before what is certain
                    continue
                fits = not before or apart[before].get(piece)
                if fits is None:
                    fits = self._stay_apart(before, piece)
                if fits:
                    back[end] = piece
                    break
            if end == due:
                # Later pieces begin at one of the last ends: go back until their paths share a boundary.
                ends = set(range(end - self.longest + 1, end + 1))
                while len(ends) > 1:
                    furthest = max(ends)
                    ends = ends - {furthest} | {max(done, furthest - len(back[furthest]))}
                boundary = ends.pop()
                ids += self._path(back, done, boundary)
                back = {at: piece for at, piece in back.items() if at >= boundary}
                done, due = boundary, end + window
        return ids + self._path(back, done, len(text))

    def _path(self, back: dict[int, str], start: int, end: int) -> list[int]:
        path = []
        while end > start:
            path.append(back[end])
            end -= len(back[end])
        return [i for piece in reversed(path) for i in self._piece_ids(piece)]

    def _unit_ids(self, unit: str) -> bytes:
        """Ids of a unit that the newer generation lacks; words not met for a whole generation are forgotten."""
        found = self.older_units.get(unit)
        if found is None:
            found = np.array(self.search(unit.replace(" ", SPACE)), np.int32).tobytes()
        if len(unit) <= 4 * self.longest:
            if len(self.units) >= MAX_WORDS:
                self.older_units, self.units = self.units, {}
            self.units[unit] = found
        return found

    def id_array(self, text: str | None) -> np.ndarray:
        """The ids of a text as 32-bit integers; none for a null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        if max(len(self.followed), self.n_pairs) > MAX_CACHED:
            self.followed.clear()
            self.apart.clear()
            self.n_pairs = 0
        units = self.unit.findall(" " + text.replace(SPACE, " "))
        return np.frombuffer(b"".join([self.units.get(unit) or self._unit_ids(unit) for unit in units]), np.int32)

    def encode(self, text: str | None) -> list[int]:
        return self.id_array(text).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids`` array<int>; null and empty texts have none."""
    @releasing
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(model_path)
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.iloc[at:at + 1000]
                yield part.assign(ids=[coder.id_array(t) for t in part["text"]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encoded, f"doc_id {id_type}, text string, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` stand for; without ids it is empty."""
    @releasing
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(model_path)
        for ids in batches:
            yield pd.Series([coder.decode(x) if x is not None else "" for x in ids], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decoded, "string")("ids"))


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), _model_path()), _model_path())
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
