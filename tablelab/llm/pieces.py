"""SentencePiece encoding and decoding by the best-scoring division into pieces.

An Aho-Corasick automaton over all pieces reads the text once. At each position
its output links name the pieces that end there, and each of them may improve the
best score of the text so far (Viterbi's algorithm).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column

SPACE = "▁"
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000


def read_pieces(model_file: str) -> list[tuple[str | bytes, float | None]]:
    """Pieces in the order of their ids, with scores: text, or the single byte that a piece stands for.

    Control pieces have no score and are never produced. Files of merge rules
    (BPE) hold ranks in place of scores; these become the log probabilities that
    words of such ranks usually have (Zipf's law).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    scores = [model.get_score(i) for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranks = {scores[i] for i in plain if scores[i] > -1e8}
    if len(ranks) > 1 and all(s == int(s) for s in ranks):
        scores = [-log(2 - s) for s in (max(s, -len(scores)) if s > -1e8 else -1 for s in scores)]
    known = set(plain)
    return [
        (model.id_to_piece(i).replace(SPACE, " "), scores[i]) if i in known
        else (bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"", None)
        for i in ids
    ]


class PieceCodec:
    """Turns text into ids of pieces and back.

    A space is put before the text, as SentencePiece does. Characters without a
    piece, and the character U+2581 itself, are spelled in byte pieces, so that
    decoding gives back every text exactly.
    """

    def __init__(self, pieces: list[tuple[str | bytes, float | None]]):
        self.bytes = [p.encode() if isinstance(p, str) else p for p, _ in pieces]
        self.byte_ids = {p: i for i, (p, s) in enumerate(pieces) if s is None and len(p) == 1}
        scored = [(p, s, i) for i, (p, s) in enumerate(pieces) if s is not None and p]
        self.unknown = min(s for _, s, _ in scored) - 10
        self.automaton = ahocorasick.Automaton()
        for piece, score, i in scored:
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        # No piece may reach over the place where texts are cut into units: before a space that
        # follows something else, at a line break, and between a word and a mark after it.
        self.cuts = not any("\n" in p or " " in p.lstrip(" ") for p, _, _ in scored)
        joined = "".join(sorted({m for p, _, _ in scored for m in re.findall(r"\w(?=[^\w ])", p)}))
        word = rf"[^\W{re.escape(joined)}]" if joined else r"\w"
        other = rf"(?:[^\w \n]|[{re.escape(joined)}])" if joined else r"[^\w \n]"
        self.unit = re.compile(rf" *{other}*{word}+| *{other}+| +|\n")
        self.known: dict[str, bytes] = {}

    def _divide(self, text: str) -> list[int]:
        """Ids of the best division of ``text``. For each end, the piece before it is kept by id and length."""
        n, unknown = len(text) + 1, self.unknown
        best, pieces, lengths = [0.0] * n, [-1] * n, [1] * n
        done = 0
        for at, (length, score, piece) in self.automaton.iter(text):
            end = at + 1
            while done < end:  # until a piece ends here, this character is spelled in bytes
                done += 1
                best[done] = best[done - 1] + unknown
            total = best[end - length] + score
            if total > best[end]:
                best[end], pieces[end], lengths[end] = total, piece, length
        ids, end = [], n - 1
        while end:
            if pieces[end] >= 0:
                ids.append(pieces[end])
            else:
                ids += [self.byte_ids[bytes([b])] for b in reversed(text[end - 1].encode())]
            end -= lengths[end]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of the pieces of ``text``; an empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        if not self.cuts:
            return np.array(self._divide(f" {text}"), np.int32)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, units = self.known, self.unit.findall(f" {text}")
        for unit in set(units).difference(known):
            known[unit] = array("i", self._divide(unit)).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that has these ids."""
        return b"".join([self.bytes[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def _codec(pieces: tuple) -> PieceCodec:
    return PieceCodec(list(pieces))


IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())])
TEXT = T.StructType([T.StructField("decoded", T.StringType())])


def _encode(sent: Broadcast) -> Callable[[list], dict]:
    codec = _codec(sent.value)

    def compute(texts: list) -> dict:
        ids = [codec.encode(text or "") for text in texts]
        sizes = np.array([len(x) for x in ids], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids]))), "n_tokens": pa.array(sizes)}

    return compute


def _decode(sent: Broadcast) -> Callable[[list], dict]:
    codec = _codec(sent.value)
    return lambda rows: {"decoded": [None if ids is None else codec.decode(ids) for ids in rows]}


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Each row of ``docs``: the columns ``keep``, the ``ids`` of the pieces of ``text`` and their number ``n_tokens``.

    Null and empty texts have no ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model_file)))
    return map_column(docs, text, keep, partial(_encode, sent), IDS)


def decode_ids(encoded: DataFrame, model_file: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """Each row of ``encoded``: the columns ``keep`` and the text ``decoded`` from ``ids``; null ids give null."""
    sent = encoded.sparkSession.sparkContext.broadcast(tuple(read_pieces(model_file)))
    return map_column(encoded, ids, keep, partial(_decode, sent), TEXT)
