"""Token files: one compressed frame per document, with a shared dictionary.

A store is a folder with ``dictionary`` (trained on id arrays of a sample), shard
files in ascending document order, and ``shards.parquet``, which lists the shards
that count.  A shard is::

    "TOKS1\\n", SHA-256 of the dictionary, bytes per id (1 byte)
    one zstandard frame per document
    index: document ids, frame offsets, token counts (64-bit each, one array after another)
    number of documents, offset of the index (64-bit each)

so one short document can be read with two small reads.  All numbers are
little-endian.  Null texts hold the end id alone.  A null document id is kept.
"""

from __future__ import annotations

import hashlib
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm import files
from daytally.llm.columns import chunks
from daytally.llm.tokens import WordEncoder

MAGIC = b"TOKS1\n"
NO_ID = -(2**63)
SAMPLE_DOCUMENTS = 1000
SAMPLE_MAX_CHARS = 20_000
DICTIONARY_BYTES = 65_536


def _id_type(encoder: WordEncoder) -> np.dtype:
    return np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 65536 else "<u4")


def train_dictionary(
    docs: DataFrame, tokenizer: str, sample: int = SAMPLE_DOCUMENTS, max_chars: int = SAMPLE_MAX_CHARS
) -> bytes:
    """A dictionary from at most ``sample`` documents, picked by a hash of their id, of
    at most ``max_chars`` characters.  Empty when there is too little to learn from."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = (
        docs.select("doc_id", "text").where(F.length("text") <= max_chars)
        .join(F.broadcast(picked), "doc_id").limit(sample).collect()  # at most `sample` ids
    )
    encoder = WordEncoder.load(tokenizer)
    kind = _id_type(encoder)
    arrays = [np.frombuffer(raw, "<u4").astype(kind).tobytes() for raw in encoder.encode([r.text for r in texts])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Writes ``docs`` (``doc_id``, ``text``) to a new store in ``folder``."""
    dictionary = train_dictionary(docs, tokenizer)
    with files.create(f"{folder}/dictionary") as out:
        out.write(dictionary)

    def write(batches):
        encoder = WordEncoder.load(tokenizer)
        kind = _id_type(encoder)
        end = np.array([end_id], dtype=kind).tobytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary), write_content_size=True)
        part = TaskContext.get().partitionId()
        path = files.own_name(folder, "shard", part, ".toks")
        index: list[np.ndarray] = []
        at = 0
        out = None
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1).to_pylist()):
                if out is None:
                    out = files.create(path)
                    head = MAGIC + hashlib.sha256(dictionary).digest() + bytes([kind.itemsize])
                    out.write(head)
                    at = len(head)
                arrays = [np.frombuffer(raw, "<u4").astype(kind).tobytes() + end for raw in encoder.encode(texts)]
                frames = [packer.compress(raw) for raw in arrays]
                names = batch.column(0).slice(done, len(texts)).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                sizes = np.array([len(frame) for frame in frames])
                index.append(np.stack([names, at + np.cumsum(sizes) - sizes,
                                       [len(raw) // kind.itemsize for raw in arrays]]).astype("<i8"))
                out.write(b"".join(frames))
                at += int(sizes.sum())
                done += len(texts)
        if out is not None:
            table = np.concatenate(index, axis=1)
            out.write(table.tobytes() + struct.pack("<qq", table.shape[1], at))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (part, path, table.shape[1], int(table[2].sum()))],
                ["part", "path", "n_docs", "n_ids"])

    (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part long, path string, n_docs long, n_ids long")
        .write.parquet(f"{folder}/shards.parquet")
    )


@lru_cache(maxsize=4)
def _stored_dictionary(folder: str) -> bytes:
    with files.open_seekable(f"{folder}/dictionary") as source:
        return source.read()


class Shard:
    """A shard file opened for reading."""

    def __init__(self, folder: str, path: str):
        dictionary = _stored_dictionary(folder)
        self.file = files.open_seekable(path)
        head = self.file.read(len(MAGIC) + 33)
        if head[: len(MAGIC)] != MAGIC or head[len(MAGIC) : -1] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a shard of this store")
        self.kind = f"<u{head[-1]}"
        self.unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        self.file.seek(self.file.size() - 16)
        count, self.end = struct.unpack("<qq", self.file.read(16))
        self.file.seek(self.end)
        self.names, self.offsets, self.counts = np.frombuffer(self.file.read(24 * count), "<i8").reshape(3, count)

    def ids(self, first: int, last: int) -> list[bytes]:
        """The ids of documents ``first`` to ``last - 1`` of the shard, 32 bits each."""
        ends = np.append(self.offsets[1:], self.end)
        start = int(self.offsets[first])
        self.file.seek(start)
        raw = memoryview(self.file.read(int(ends[last - 1]) - start))
        return [
            np.frombuffer(self.unpacker.decompress(raw[a - start : b - start]), self.kind).astype("<u4").tobytes()
            for a, b in zip(self.offsets[first:last].tolist(), ends[first:last].tolist(), strict=True)
        ]

    def document(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, or None if the shard does not hold it."""
        at = int(np.searchsorted(self.names, doc_id))
        if at == len(self.names) or self.names[at] != doc_id:
            return None
        return np.frombuffer(self.ids(at, at + 1)[0], "<u4")


def read_store(spark: SparkSession, folder: str, batch_ids: int = 2_000_000) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian, unsigned 32-bit)."""
    shards = spark.read.parquet(f"{folder}/shards.parquet")
    # One row per shard file, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(folder, path)
                starts = base + np.cumsum(shard.counts) - shard.counts
                first = 0
                while first < len(starts):
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + batch_ids)))
                    names = shard.names[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(starts[first:last]),
                         pa.array(shard.counts[first:last]), pa.array(shard.ids(first, last), pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last
                shard.file.close()

    return placed.repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
