"""Training sequences with a controlled mixture, by deficit round-robin.

Every source has a queue of tokens.  Each round fills one sequence and gives every
queue its quantum, which is its target share of the round's tokens; what is left of a
token is carried to the next round as a deficit.  A queue that has run empty is skipped,
and the others share its part.  The rounds in a row form one stream, cut into sequences
of fixed length, so only the last sequence can be short.  Deficits shift the cuts
against the rounds by less than one token per queue; the largest quantum comes first
and takes up the shift.

The place of a token in the stream follows from its place in its queue and the totals
of all queues.  So tasks need no state from each other, and deficits carry over between
partitions too.

Null texts are empty; every document ends with ``end_id``, so each has a token.
Null sources share one queue.  An empty table gives no pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.columns import chunks
from daytally.llm.tokens import WordEncoder
from daytally.sources.tables import persist_table

SEQUENCE_TOKENS = 1024
ROUND_SEQUENCES = 1
#: Numbers per table of rounds and queues, and tables that a task keeps.
TABLE_CELLS, TABLES = 1 << 17, 16
#: Tokens whose pieces are returned together.
BATCH_TOKENS = 4_000_000


class Rounds:
    """What each queue sends in each round.  In a unit of time a queue sends as many
    tokens as its share, until it is empty; a round lasts until all queues together
    have sent ``size`` tokens."""

    def __init__(self, totals: list[int], shares: list[int], size: int):
        self.totals, self.shares, self.size = totals, np.array(shares, np.float64), size
        self.empty_at = np.array(totals, np.float64) / self.shares
        # The stream grows evenly between the times at which queues run empty.
        order = np.argsort(self.empty_at, kind="stable")
        self.times = np.concatenate([[0.0], self.empty_at[order]])
        active = np.cumsum(self.shares[order][::-1])[::-1]
        self.grown = np.concatenate([[0.0], np.cumsum(np.diff(self.times) * active)])
        self.grown = np.minimum(self.grown, sum(totals))
        self.grown[-1] = sum(totals)
        self.per_table = max(1, TABLE_CELLS // max(1, len(totals)))
        self._tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens sent after so many rounds, one row per queue.  Never falls."""
        length = rounds.astype(np.float64) * self.size
        at = np.searchsorted(self.grown, length, side="right") - 1
        after = np.minimum(at + 1, len(self.times) - 1)
        growth = np.where(after > at, self.grown[after] - self.grown[at], 1.0)
        time = self.times[at] + (length - self.grown[at]) * ((self.times[after] - self.times[at]) / growth)
        time = np.minimum(time, self.times[after])
        totals = np.array(self.totals, np.int64)[:, None]
        sent = np.minimum((self.shares[:, None] * time).astype(np.int64), totals)
        return np.where(time >= self.empty_at[:, None], totals, sent)

    def sent(self, queue: int, rounds: int) -> int:
        """Tokens that a queue has sent after so many rounds."""
        return int(self._sent(np.array([rounds]))[queue, 0])

    def _table(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """(tokens sent before each round and after the last, where each queue's tokens
        begin in the stream) for ``per_table`` rounds, one row per queue."""
        if number not in self._tables:
            if len(self._tables) >= TABLES:
                del self._tables[next(iter(self._tables))]
            sent = self._sent(np.arange(self.per_table + 1) + number * self.per_table)
            new = np.diff(sent, axis=1)
            self._tables[number] = sent, sent[:, :-1].sum(axis=0) + np.cumsum(new, axis=0) - new
        return self._tables[number]

    def pieces(self, queue: int, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(lengths, places in the stream) of the pieces, one per round, of ``count``
        tokens that begin at ``first`` in their queue."""
        lengths, places = [], []
        time = (first + 1) / self.shares[queue]
        number = int(np.interp(time, self.times, self.grown) / self.size) // self.per_table
        while number and self._table(number)[0][queue, 0] > first:
            number -= 1
        at, end = first, first + count
        while at < end:
            sent, starts = (table[queue] for table in self._table(number))
            if sent[-1] > at:
                low, high = np.searchsorted(sent, at, side="right") - 1, np.searchsorted(sent, end)
                edges = np.clip(sent[low : high + 1], at, end)
                length = np.diff(edges)
                lengths.append(length[length > 0])
                places.append((starts[low:high] + edges[:-1] - sent[low : low + len(length)])[length > 0])
                at = int(edges[-1])
            number += 1
        return np.concatenate(lengths), np.concatenate(places)


def split_at_sequences(lengths: np.ndarray, places: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece that each part is from, lengths, places) with no part in two sequences."""
    parts = (places + lengths - 1) // sequence - places // sequence + 1
    owner = np.repeat(np.arange(len(parts)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.where(nth == 0, places[owner], (places[owner] // sequence + nth) * sequence)
    end = np.minimum((places + lengths)[owner], (begin // sequence + 1) * sequence)
    return owner, end - begin, begin


def tokenize_queues(docs: DataFrame, tokenizer: str, end_id: int, queue_col: str) -> DataFrame:
    """Per document: its queue, partition, tokens of the same queue earlier in the
    partition, its token count and ids (16 bits each if the vocabulary allows)."""

    def run(batches):
        encoder = WordEncoder.load(tokenizer)
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 65536 else "<u4"
        end = np.array([end_id], dtype=kind).tobytes()
        part = TaskContext.get().partitionId()
        sent: dict[str | None, int] = {}
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1).to_pylist()):
                own = batch.slice(at, len(texts))
                at += len(texts)
                ids = [np.frombuffer(raw, "<u4").astype(kind).tobytes() + end for raw in encoder.encode(texts)]
                sizes = [len(raw) // np.dtype(kind).itemsize for raw in ids]
                before = []
                for queue, size in zip(own.column(2).to_pylist(), sizes, strict=True):
                    before.append(sent.get(queue, 0))
                    sent[queue] = before[-1] + size
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), pa.array([part] * len(ids), pa.int64()),
                     pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "queue", "part", "before", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.col(queue_col).cast("string").alias("queue")).mapInArrow(
        run, f"doc_id {id_type}, queue string, part long, before long, doc_tokens long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    weights: dict[str, int] | None = None,
    sequence: int = SEQUENCE_TOKENS,
    round_sequences: int = ROUND_SEQUENCES,
    end_id: int = 0,
    queue_col: str = "source",
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``queue``, ``start`` and ``length``
    in the document's tokens, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian, unsigned 32-bit).

    ``weights`` are the target proportions per queue.  Without them every queue's
    share is its share of all tokens, so all queues last to the end.  A queue
    without a weight gets weight 1.
    """
    tokens = persist_table(docs.sparkSession, tokenize_queues(docs, tokenizer, end_id, queue_col), "tokens")
    group = F.coalesce("queue", F.lit("\0"))
    # Per partition and source: bounded by partitions times sources, never by rows.
    parts = tokens.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("size")).withColumn("group", group)
    totals = {r.group: r.size for r in parts.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    share = {name: max(1, weights.get(name, 1)) for name in totals} if weights else totals
    names = sorted(totals, key=lambda name: (-share[name], name))
    number = {name: k for k, name in enumerate(names)}
    sizes, shares = [totals[name] for name in names], [share[name] for name in names]
    size = sequence * round_sequences

    earlier = Window.partitionBy("group").orderBy("part", "queue").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0))).select(
        F.col("part").alias("_part"), F.col("queue").alias("_queue"), "group", "base"
    )
    placed = tokens.join(offsets, (F.col("part") == F.col("_part")) & F.col("queue").eqNullSafe(F.col("_queue")))

    def cut(batches):
        rounds = Rounds(sizes, shares, size)
        for whole in batches:
            ends = np.cumsum(whole.column(2).to_numpy())
            edges = [0, *(np.flatnonzero(np.diff(ends // BATCH_TOKENS)) + 1).tolist(), whole.num_rows]
            for low, high in zip(edges, edges[1:], strict=False):
                if low < high:
                    yield pieces_of(whole.slice(low, high - low), rounds)

    def pieces_of(batch, rounds):
        counts = batch.column(2).to_numpy()
        found = [rounds.pieces(number[group], first, count) for group, first, count in zip(
            batch.column(1).to_pylist(), batch.column(3).to_pylist(), counts.tolist(), strict=True)]
        doc = np.repeat(np.arange(len(found)), [len(lengths) for lengths, _ in found])
        piece, length, place = split_at_sequences(*(np.concatenate(column) for column in zip(*found, strict=True)), sequence)
        owner = doc[piece]
        # The pieces in a row are all tokens of the documents in a row.
        ends = np.cumsum(length)
        start = ends - length - (np.cumsum(counts) - counts)[owner]
        raw = [value.as_buffer() for value in batch.column(4)]
        ids = np.concatenate([
            np.frombuffer(r, "<u2" if len(r) == 2 * n else "<u4") for r, n in zip(raw, counts.tolist(), strict=True)
        ]).astype("<u4")
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        rows = pa.array(owner)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(5).take(rows), pa.array(start), pa.array(length),
             batch.column(2).take(rows), pa.array(place // sequence), pa.array(place % sequence), values],
            ["doc_id", "queue", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.select(
        "doc_id", "group", "doc_tokens", (F.col("base") + F.col("before")).alias("first"), "ids", "queue"
    ).mapInArrow(
        cut, f"doc_id {id_type}, queue string, start long, length long, doc_tokens long, "
             "sequence_id long, offset long, ids binary"
    )
