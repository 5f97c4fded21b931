"""Drawing documents that resemble a target collection (importance resampling).

Every run of words counts in a bucket, the CRC-32 of its bytes modulo the number
of buckets. Buckets that are more frequent in the target than in the documents
have a gain above zero, and the mean gain of a document's runs is its weight. Each
document adds a random number of its own to the weight (a Gumbel draw), and the
highest scores are drawn: a sample without replacement in which the odds of a
document follow its weight.

A CRC without its constant part is the XOR of one term for each byte, which depends
on that byte and on its distance from the end. The terms stand in a table, so all
runs of a batch are hashed by one lookup and one XOR over their spans; spans longer
than the table are hashed in blocks that are then folded in pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.arrow_rows import unused_name
from tablelab.operators.ranking import with_position

#: Bytes of a block; the position table has a row for each distance from its end.
BLOCK = 64
#: Bytes hashed at once, so that very long texts take no more memory than this needs.
BYTES_AT_ONCE = 1 << 18

#: TERMS[d, b]: what byte ``b`` adds to the CRC-32 of a text with ``d`` bytes after it.
TERMS = np.array(
    [[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32
)


def _moved(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRCs after as many zero bytes as the table ``shift`` stands for."""
    return shift[0, crc & 255] ^ shift[1, crc >> 8 & 255] ^ shift[2, crc >> 16 & 255] ^ shift[3, crc >> 24]


def _doubled(shift: np.ndarray) -> np.ndarray:
    return _moved(shift, shift)


def _shifts() -> list[np.ndarray]:
    """Tables for 1, 2, 4 ... zero bytes, enough for texts of 2 GB."""
    by_byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([TERMS[0], *(by_byte << (8 * k) >> 8 for k in range(1, 4))]).astype(np.uint32)]
    while len(tables) < 32:
        tables.append(_doubled(tables[-1]))
    return tables


SHIFTS = _shifts()


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of as many zero bytes: the part of a CRC that depends on the length only."""
    crc = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        longer = (lengths >> bit & 1).astype(bool)
        crc[longer] = _moved(SHIFTS[bit], crc[longer])
    return ~crc


def _span_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the table's terms over spans of 1 to ``BLOCK`` bytes."""
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1])
    from_end = np.repeat(ends - 1, lengths) - place
    at = place + np.repeat(starts + lengths - ends, lengths)
    return np.bitwise_xor.reduceat(TERMS.ravel().take(from_end << 8 | data.take(at)), ends - lengths)


def _long_span_terms(data: np.ndarray, start: int, length: int) -> np.uint32:
    """The same for one longer span: blocks counted from its end, folded in pairs until one is left."""
    first = length % BLOCK or BLOCK
    starts = np.concatenate([[start], np.arange(start + first, start + length, BLOCK)])
    lengths = np.full(len(starts), BLOCK)
    lengths[0] = first
    per_step = BYTES_AT_ONCE // BLOCK
    crc = np.concatenate([_span_terms(data, starts[i : i + per_step], lengths[i : i + per_step]) for i in range(0, len(starts), per_step)])
    level = BLOCK.bit_length() - 1
    while len(crc) > 1:
        if len(crc) % 2:
            crc = np.concatenate([np.zeros(1, np.uint32), crc])
        crc, level = _moved(SHIFTS[level], crc[::2]) ^ crc[1::2], level + 1
    return crc[0]


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span; spans are not empty and may overlap."""
    lengths = ends - starts
    crc = np.empty(len(starts), np.uint32)
    short = np.flatnonzero(lengths <= BLOCK)
    per_step = BYTES_AT_ONCE // BLOCK
    for i in range(0, len(short), per_step):
        some = short[i : i + per_step]
        crc[some] = _span_terms(data, starts[some], lengths[some])
    for i in np.flatnonzero(lengths > BLOCK):
        crc[i] = _long_span_terms(data, int(starts[i]), int(lengths[i]))
    constants = _length_constants(np.arange(BLOCK + 1))[np.minimum(lengths, BLOCK)]
    constants[lengths > BLOCK] = _length_constants(lengths[lengths > BLOCK])
    return crc ^ constants


#: Bytes as words see them: A-Z in lower case; digits, letters and all bytes of other scripts belong to words.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after the other, and the offsets between which each stands; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs_of_words(column: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``: the text each run of words is from, and its CRC-32; and the words of each text.

    Words are runs of digits, letters and characters outside ASCII; those of a run are joined by one space.
    """
    raw, offsets = _texts(column)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _IN_WORD[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    words = np.diff(np.searchsorted(starts, offsets))
    owner = np.repeat(np.arange(len(column)), words)
    lengths = ends - starts
    data = np.full(lengths.sum() + len(lengths), 32, np.uint8)
    new_starts = np.cumsum(lengths + 1) - lengths - 1
    data[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = _LOWER[raw[inside[1:-1]]]
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(starts))
        last = last[owner[last] == owner[last - n + 1]]
        yield owner[last], crc32_of_spans(data, new_starts[last - n + 1], new_starts[last] + lengths[last]), words


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``bucket`` and ``n``, the runs of words in it. Each task adds up its own, so at most ``buckets`` rows leave it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _small(batches):
            for _, crc, _ in runs_of_words(part.column(0), longest):
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, 256) for at in range(0, batch.num_rows, 256))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, target_text: str, longest: int, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the documents, one added to each count."""
    there = _bucket_counts(target.select(target_text), longest, buckets).select("bucket", F.col("n").alias("t"))
    both = _bucket_counts(docs.select(text), longest, buckets).join(there, "bucket", "full").na.fill(0).toPandas()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[both["bucket"]], t[both["bucket"]] = both["n"], both["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def chance(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw, fixed by ``seed`` and ``key``."""
    first = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((first + 0.5) / 4294967296.0)))


def resemble_target(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Per row of ``docs``: its key (as ``doc_id``), ``n_features``, ``weight``, ``score`` and ``rank``.

    Features are all runs of 1 to ``longest`` words. Of the rows with ``min_words``
    words or more, the ``percent`` percent with the highest scores (rounded down)
    are drawn and ranked from 1; ties go to the smaller key. Other rows have a null
    rank. A text without words has the weight 0. Rows without a key have neither a
    score nor a rank and do not count towards the percentage; rows that repeat are
    drawn one by one. An empty target gives every document the weight that it
    has by its own frequencies, and an empty table an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, text, target_text, longest, buckets))
    value = unused_name(docs, "text_")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = sent.value
        for part in _small(batches):
            total, count = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            words = count
            for owner, crc, words in runs_of_words(part.column(1), longest):
                np.add.at(total, owner, gains[crc % np.uint32(buckets)])
                count = count + np.bincount(owner, minlength=part.num_rows)
            weight = total // np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (words, count, weight))], names=["doc_id", "words", "n_features", "weight"])

    fields = [T.StructField(name, T.LongType()) for name in ("words", "n_features", "weight")]
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias(value))
    weighed = source.mapInArrow(weigh, T.StructType([source.schema["doc_id"], *fields]))
    may = F.col("doc_id").isNotNull() & (F.col("words") >= min_words)
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + chance(F.col("doc_id"), seed)).alias("score"), may.alias("may"))
    placed = with_position(scored, [F.desc("may"), F.desc("score"), F.asc("doc_id")], "place")
    drawn = placed.agg(F.count_if("may")).first()[0] * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
