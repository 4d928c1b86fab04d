"""Near-duplicate documents by HyperMinHash registers and exact confirmation.

1. Every document gets one register per hash bucket: the leading zeros of the
   smallest hash in it and the mantissa bits that follow, 16 bits in all.  Documents
   with equal shingle sets are one from here on.
2. Registers are cut into bands.  Per band, documents with equal registers are
   compared with one of them, picked by hash, by the Jaccard similarity that their
   registers suggest, corrected for registers that agree by chance.  Pairs that may
   belong together form loose families.  A link of similarity 0.8 is missed only if
   all bands differ (about 1 in 10,000).
3. Within a family the full shingle sets are compared, and documents that reach the
   similarity are linked.  Large families are split into blocks, and each pair of
   blocks is one piece of work, so no task gathers a whole family.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of
fewer words than a shingle has is one shingle; a text without words, or null, has
none and is linked with nothing.  ``doc_id`` must be unique.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import chunks
from daytally.llm.components import connected_components
from daytally.sources.tables import TemporaryTables, persist_table, temporary_tables

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 24, 5
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
#: Register similarity from which two documents may be of one family.
FAMILY = 0.4
#: Shingles per block of a family (some 30 bytes each while they are compared).
BLOCK_SHINGLES = 1_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = x + np.uint64((_BASE + salt) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_hashes(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all shingles in order, shingles per text), repeats included."""
    raw = [b" " + text.encode("utf-8", "surrogatepass").translate(_LOWER) for text in texts]
    data = np.frombuffer(b"".join(raw) + b" ", dtype=np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A polynomial over the bytes: differences of running sums give every word's hash.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = _mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(data))[starts])
    limits = np.cumsum([len(r) for r in raw])
    per_text = np.diff(np.searchsorted(starts, limits), prepend=0)

    combined = np.zeros(len(hashes), dtype=np.uint64)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    left = np.repeat(per_text, per_text) - place
    for k in range(words):
        inside = np.flatnonzero(left > k)
        combined[inside] = combined[inside] * np.uint64(_BASE) + hashes[inside + k]
    whole = (left >= words) | (place == 0)
    combined = _mix(combined + np.minimum(left, words).astype(np.uint64))
    return combined[whole], np.where(per_text >= words, per_text - words + 1, np.minimum(per_text, 1))


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per text; 0 where a bucket is empty."""
    least = np.full(len(counts) * BUCKETS, _MASK, dtype=np.uint64)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, np.repeat(np.arange(len(counts)) * BUCKETS, counts) + bucket, _mix(hashes, 1))
    fraction, bits = np.frexp((least >> np.uint64(11)).astype(np.float64))
    zeros = np.minimum(53 - bits, 61).astype(np.uint16)
    mantissa = ((2 * fraction - 1).clip(0) * 2**MANTISSA_BITS).astype(np.uint16)
    out = ((zeros + np.uint16(1)) << np.uint16(MANTISSA_BITS)) | mantissa
    return np.where(least == _MASK, np.uint16(0), out).reshape(-1, BUCKETS)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers.  Different minima agree in
    their leading zeros a third of the time and then in their mantissa by chance."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    chance = 2.0**-MANTISSA_BITS / 3
    return (((a == b) & (a != 0)).sum(axis=1) / used - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``content`` (digest of the shingle set,
    null if empty), ``registers`` and ``bands`` (a hash per band, null if all its
    registers are empty)."""

    def run(batches):
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1).to_pylist()):
                hashes, counts = shingle_hashes(texts, words)
                marks = registers(hashes, counts)
                ends = np.cumsum(counts)
                sets = [np.unique(hashes[e - c : e]) for e, c in zip(ends, counts, strict=True)]
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    bands = _mix(bands ^ marks[:, k::ROWS].astype(np.uint64), k)
                empty = np.stack([marks[:, k::ROWS] == 0 for k in range(ROWS)]).all(axis=0)
                flat = pa.array(bands.view(np.int64).ravel(), mask=empty.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array([row.tobytes() for row in marks], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), flat)],
                    ["doc_id", "n_shingles", "content", "registers", "bands"])
                at += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, content binary, registers binary, bands array<long>"
    )


def _families(distinct: DataFrame) -> DataFrame:
    """``(node, component)`` of documents that may have a near duplicate."""
    spark = distinct.sparkSession
    # A document is in one bucket per band; the bucket's first by hash stands for it.
    buckets = distinct.select("doc_id", F.posexplode("bands").alias("band", "key")).where("key is not null")
    heads = buckets.groupBy("band", "key").agg(
        F.min(F.struct(F.xxhash64("band", "doc_id").alias("order"), "doc_id"))["doc_id"].alias("head"),
        F.count("*").alias("n"),
    ).where("n > 1").drop("n")
    pairs = buckets.join(heads, ["band", "key"]).where("doc_id <> head").select("doc_id", "head").distinct()
    marks = distinct.select("doc_id", "registers")
    compared = pairs.join(marks, "doc_id").join(
        marks.select(F.col("doc_id").alias("head"), F.col("registers").alias("others")), "head"
    ).select("doc_id", "head", "registers", "others")

    def close(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BUCKETS) for k in (2, 3))
                chosen = batch.filter(pa.array(similarity(a, b) >= FAMILY))
                yield pa.RecordBatch.from_arrays([chosen.column(0), chosen.column(1)], ["a", "b"])

    id_type = distinct.schema["doc_id"].dataType.simpleString()
    return persist_table(spark, connected_components(compared.mapInArrow(close, f"a {id_type}, b {id_type}")), "families")


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A link for each set but the first of every group of sets that hang together by
    Jaccard similarities of ``percent`` or more."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    own = np.split(codes, starts[1:])
    found: list[tuple[int, int]] = []
    waiting = np.arange(len(sets))
    member = np.zeros(int(codes.max()) + 1, dtype=bool)
    while len(waiting) > 1:
        reached, waiting = [int(waiting[0])], waiting[1:]
        for at in reached:  # grows while it is walked
            if not len(waiting):
                break
            near = waiting[(100 * sizes[waiting] >= percent * sizes[at]) & (100 * sizes[at] >= percent * sizes[waiting])]
            if not len(near):
                continue
            member[own[at]] = True
            edges = np.cumsum(sizes[near]) - sizes[near]
            shared = np.add.reduceat(member[np.concatenate([own[k] for k in near])], edges, dtype=np.int64)
            member[own[at]] = False
            linked = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            found += [(at, int(k)) for k in linked]
            reached += linked.tolist()
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return found


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document
    that links lead to, itself included) and ``kept`` (it is that document), as a stored
    table."""
    with temporary_tables(docs.sparkSession) as keep:
        return persist_table(docs.sparkSession, _grouped(docs, words, percent, keep), "near-duplicates")


def _grouped(docs: DataFrame, words: int, percent: int, keep: TemporaryTables) -> DataFrame:
    marked = keep(signatures(docs, words), "signatures")
    distinct = keep(marked.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"), F.first("bands").alias("bands"),
    ), "distinct-sets")

    placed = _families(distinct).withColumnRenamed("node", "doc_id").join(distinct.select("doc_id", "n_shingles"), "doc_id")
    blocks = placed.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # With several blocks, a document meets every other block, in the pair's own task.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    ))
    work = placed.join(blocks, "component").withColumn("block", block).withColumn("other", other).select(
        "doc_id", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("doc_id")
        sets = []
        for texts in chunks(table.column("text").to_pylist()):
            hashes, counts = shingle_hashes(texts, words)
            ends = np.cumsum(counts)
            sets += [np.unique(hashes[e - c : e]) for e, c in zip(ends, counts, strict=True)]
        links = np.array(exact_links(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": names.take(pa.array(links[:, 0])), "b": names.take(pa.array(links[:, 1]))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = docs.select("doc_id", "text").join(work, "doc_id").groupBy("component", "one", "two").applyInArrow(
        compare, f"a {id_type}, b {id_type}"
    )
    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    classes = distinct.select("content", "doc_id").join(joined, "doc_id", "left").select(
        "content", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
