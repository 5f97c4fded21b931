"""Scoring texts for toxicity by a weighted lexicon.

An Aho-Corasick automaton finds all terms in one reading, after look-alike letters
and digits that stand for letters are folded. A term counts where it begins a
word and is not part of an exception phrase. The weights found, for each word
of the text, give the score through a logistic curve. Terms, weights and curve
are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from math import exp, log, log1p

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import map_column

#: Terms that count as toxic until labelled texts say how much.
KNOWN_TERMS = (
    "arschloch", "asshole", "bastard", "bitch", "connard", "dumbass", "gilipollas", "idiot", "idiota", "imbecile",
    "loser", "miststück", "moron", "pathetic", "pendejo", "salaud", "scum", "scumbag", "stupid", "trottel", "worthless",
)
#: Phrases in which such terms are harmless.
EXCEPTIONS = (
    "clown fish", "clownfish", "class clown", "idiot proof", "idiot-proof", "trash bag", "trash bin", "trash can",
    "sore loser", "disgusting smell",
)
#: Letters of other scripts that look like Latin ones, then digits and signs written for letters.
_LOOK_ALIKES = {
    **dict(zip("авсԁеһіјкмнорԛѕтхуԝ", "abcdehijkmhopqstxyw", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeiknoptux", strict=True)),
    **dict(zip("013457@$", "oieastas", strict=True)),
}
_FOLD = str.maketrans(_LOOK_ALIKES)
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digits as the letters they stand for."""
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms, and the logistic curve from weight for each word to score."""

    terms: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def score(self, density: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * density + self.offset))))


class Lexicon:
    """Adds up the weights of the terms in a text."""

    def __init__(self, model: ToxicityModel):
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.terms.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in map(fold, model.exceptions):
            self.automaton.add_word(phrase, (len(phrase), None))
        self.automaton.make_automaton()
        self.empty = not len(self.automaton)

    def density(self, text: str | None) -> float:
        """log(1 + 100 times the weight for each word); 0 for a text without terms."""
        if not text or self.empty:
            return 0.0
        folded, found, harmless = fold(text), {}, []
        for at, (length, weight) in self.automaton.iter(folded):
            start = at + 1 - length
            if start and folded[start - 1].isalnum():
                continue
            if weight is None:
                harmless.append((start, at))
            else:
                found[start] = max(found.get(start, 0.0), weight)
        total = sum(w for start, w in found.items() if not any(a <= start <= b for a, b in harmless))
        return log1p(100 * total / (1 + folded.count(" "))) if total else 0.0


def learn_terms(texts: Iterable[tuple[str | None, int]], least: int = 2, shortest: int = 3, longest: int = 8) -> dict[str, float]:
    """Terms that tell toxic texts (label 1) from others, with their log odds as weights.

    Candidates are whole words and the beginnings of words, since insults are
    inflected. The term that covers most toxic texts not covered yet is taken
    next, the longest if several do, as long as it covers ``least`` of them and
    is at least five times as frequent in toxic texts as in others.
    """
    toxic: list[set[str]] = []
    clean: Counter = Counter()
    n_clean = 0
    for text, label in texts:
        words = set(_WORD.findall(fold(text or "")))
        parts = {w[:n] for w in words for n in range(shortest, longest + 1) if len(w) >= n} | words
        if label:
            toxic.append(parts)
        else:
            clean.update(parts)
            n_clean += 1
    holders: dict[str, set[int]] = defaultdict(set)
    for i, parts in enumerate(toxic):
        for part in parts:
            holders[part].add(i)

    def odds(n: int, part: str) -> float:
        return log((n + 0.5) / (len(toxic) + 1)) - log((clean[part] + 0.5) / (n_clean + 1))

    holders = {part: ids for part, ids in holders.items() if len(ids) >= least and odds(len(ids), part) > log(5)}
    terms = {term: 3.0 for term in map(fold, KNOWN_TERMS) if not clean[term]}
    terms |= {term: odds(len(holders[term]), term) for term in terms if term in holders}
    open_ = set(range(len(toxic))) - set().union(*[holders.get(term, set()) for term in terms])
    while open_ and holders:
        gain = {part: len(ids & open_) for part, ids in holders.items()}
        best = max(gain, key=lambda part: (gain[part] * min(odds(len(holders[part]), part), 6), len(part), part))
        if gain[best] < least:
            break
        terms[best] = odds(len(holders[best]), best)
        open_ -= holders[best]
        holders = {part: ids for part, ids in holders.items() if gain[part] >= least}
    return terms


def fit(texts: list[tuple[str | None, int]]) -> ToxicityModel:
    """A model learned from texts with labels 0 and 1; without toxic texts the known terms alone count."""
    terms = learn_terms(texts)
    lexicon = Lexicon(ToxicityModel(terms))
    points = [(lexicon.density(text), int(label)) for text, label in texts]
    slope, offset = 1.0, -3.0
    if 0 < sum(y for _, y in points) < len(points):
        for _ in range(50):  # Newton's method; the penalty keeps the curve finite where labels part cleanly
            p = [1 / (1 + exp(-max(-30.0, min(30.0, slope * x + offset)))) for x, _ in points]
            gs = sum((q - y) * x for q, (x, y) in zip(p, points, strict=True)) + 0.1 * slope
            go = sum(q - y for q, (_, y) in zip(p, points, strict=True)) + 0.1 * offset
            ss = sum(q * (1 - q) * x * x for q, (x, _) in zip(p, points, strict=True)) + 0.1
            so = sum(q * (1 - q) * x for q, (x, _) in zip(p, points, strict=True))
            oo = sum(q * (1 - q) for q in p) + 0.1
            det = ss * oo - so * so
            slope, offset = slope - (oo * gs - so * go) / det, offset - (ss * go - so * gs) / det
    return ToxicityModel(terms, max(slope, 0.0), offset)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, usable: Callable[[Column], Column], key: str = "doc_id", text: str = "text",
    label: str = "toxic", most: int = 8000,
) -> list[tuple[str | None, int]]:
    """At most ``most`` texts with labels, picked by a hash of their keys from the rows where ``usable(key)``.

    Rows that share a key give one text, the one with the least hash.
    More labelled texts hardly change a lexicon, and this many fit into the
    driver's memory; the ids picked are few enough to broadcast.
    """
    rows = labels.where(F.col(label).isin(0, 1) & usable(F.col(key))).select(F.col(key).alias("key_"), F.col(label).alias("label_"))
    picked = rows.distinct().orderBy(F.xxhash64("key_"), "key_").limit(most)
    found = docs.select(F.col(key).alias("key_"), F.col(text).alias("text_")).join(F.broadcast(picked), "key_")
    texts = found.groupBy("key_", "label_").agg(F.min_by("text_", F.xxhash64("text_")).alias("text_"))
    return [(row["text_"], row["label_"]) for row in texts.select("text_", "label_").toLocalIterator()]


SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def _score(sent: Broadcast) -> Callable[[list], dict]:
    model = sent.value
    lexicon = Lexicon(model)
    return lambda texts: {"score": [model.score(lexicon.density(text)) for text in texts]}


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Each row of ``docs``: the columns ``keep`` and ``score``, from 0 to 1, of the whole ``text``.

    Null and empty texts get the score of a text without any term.
    """
    return map_column(docs, text, keep, partial(_score, docs.sparkSession.sparkContext.broadcast(model)), SCORE)
