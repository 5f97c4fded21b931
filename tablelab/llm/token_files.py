"""Token ids of a corpus as compressed blocks, in document order.

The ids of a block are turned into byte planes: first the lowest byte of every id,
then the next, and so on. The high planes of a vocabulary of some ten thousand ids
are nearly constant, so zstandard packs them far better than whole ids. Blocks
are rows of a Parquet table, which Spark commits as a whole also if executors are
lost, on any store; the other columns are the index that finds a document's block.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids whose bytes are transposed together.
IDS_IN_BLOCK = 1 << 16
#: A row is closed once it holds so many ids.
IDS_IN_ROW = 1 << 20
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters with at most one mark after them.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level tokenizers write printable bytes as they are and the others, in order, as characters from 256 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_LETTERS[32])

ROWS = (
    "part int, first_in_part long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such tokenizers never join a space and what follows it with what stands
    before it, unless the space is inside a run of white space. So the ids of the
    pieces between spaces, each with its space, are the ids of the text. Texts
    with runs of white space are cut elsewhere only, and texts that hold one of
    the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Ids of a piece with a space before it; None if it begins with white space itself.
        self.known: dict[str, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces: words by the tokenizer's model alone, which is what the tokenizer gives it."""
        known, model, others = self.known, self.tokenizer.model, []
        for piece in pieces:
            if word := _WORD.fullmatch(piece):
                letters, mark = word.groups()
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
                tokens = model.tokenize(_SPACE + letters)
                if mark:
                    tokens += model.tokenize(mark)
                known[piece] = array("I", [token.id for token in tokens]).tobytes()
            elif not piece or piece[0].isspace():
                known[piece] = None
            else:
                others.append(piece)
        known.update(zip(others, self._whole([f" {piece}" for piece in others]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [[text] if any(token in text for token in self.added) else text.split(" ") for text in texts]
        firsts, ids_of = self._whole([pieces[0] for pieces in cut]), self.known.__getitem__
        self._learn(set().union(*[set(pieces[1:]).difference(self.known) for pieces in cut]))
        found = []
        for text, first, pieces in zip(texts, firsts, cut, strict=True):
            try:
                found.append(first + b"".join(map(ids_of, pieces[1:])))
            except TypeError:
                found.append(self._with_runs(text))
        return found

    def _with_runs(self, text: str) -> bytes:
        first, *rest = _SAFE_CUT.split(text)
        return b"".join(self._whole([first, *[f" {piece}" for piece in rest]]))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def to_planes(ids: bytes) -> list[bytes]:
    """Four compressed byte planes for every ``IDS_IN_BLOCK`` ids, lowest byte first."""
    pack, array = zstandard.ZstdCompressor(level=1), np.frombuffer(ids, np.uint8).reshape(-1, 4)
    blocks = (array[at : at + IDS_IN_BLOCK] for at in range(0, len(array), IDS_IN_BLOCK))
    return [pack.compress(np.ascontiguousarray(plane)) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor()
    plain = [np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes]
    return b"".join(np.stack(plain[at : at + 4], axis=1).tobytes() for at in range(0, len(plain), 4))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Writes the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    ``tokenizer_json`` is the content of the tokenizer's file. Null and empty
    texts have the end id alone. Null keys come first; rows that share a key
    stay separate, in either order. An empty table gives a table without rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows(batches, sent, end)

    ordered.mapInArrow(run, ROWS).write.parquet(path)


def _rows(batches: Iterator[pa.RecordBatch], sent: Broadcast, end: bytes) -> Iterator[pa.RecordBatch]:
    encoder, part, before = _encoder(sent.value), TaskContext.get().partitionId(), 0
    keys: list = []
    found: list[bytes] = []
    size = 0

    def row() -> pa.RecordBatch:
        lengths = [len(ids) // 4 for ids in found]
        values = [part, before, size, keys, lengths, to_planes(b"".join(found))]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)],
            names=["part", "first_in_part", "n_ids", "doc_ids", "lengths", "planes"],
        )

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = batch.slice(at, 256)
            texts = [text or "" for text in some.column(1).to_pylist()]
            for key, ids in zip(some.column(0).to_pylist(), encoder.encode(texts), strict=True):
                keys.append(key)
                found.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= IDS_IN_ROW:
                    yield row()
                    before, keys, found, size = before + size, [], [], 0
    if keys:
        yield row()


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each row of the files starts: ``part``, ``first_in_part``, ``start`` (ids of all rows before it)."""
    files = spark.read.schema(ROWS).parquet(path).select("part", "first_in_part", "n_ids")
    # One row for each file that was written.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(offsets, "part").select("part", "first_in_part", (F.col("before") + F.col("first_in_part")).alias("start"))


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` (array) is left out on request. The checksum is that of the ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(ROWS).parquet(path).join(token_index(spark, path), ["part", "first_in_part"])
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                plain, lengths = from_planes(row["planes"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                texts = [plain[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if ids:
                    offsets = np.concatenate([[0], ends]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(plain, "<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return files.select("start", "doc_ids", "lengths", "planes").mapInArrow(run, schema)
