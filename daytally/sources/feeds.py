"""Raw feed readers.

Feeds arrive as text exports.  Every cell is read as a string: type inference
would turn ``6.0`` or ``1e1`` into doubles and silently change what the cleaning
rules see.  Headers are lower-cased, the mis-decoded byte-order mark is removed
from every cell, and missing-value tokens become null.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.functions.text import (
    MISDECODED_BOM,
    lowercase_columns,
    null_na_tokens,
    strip_misdecoded_bom,
)
from daytally.sources.tables import persist_table


def normalize_feed(df: DataFrame, strip_bom: bool = True) -> DataFrame:
    """Lower-cased headers (a collision is an error); for every text cell the
    mis-decoded BOM removed (optional) and missing-value tokens nulled.
    Non-text columns, such as a line number, pass through."""
    df = lowercase_columns(df)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            if strip_bom:
                c = strip_misdecoded_bom(c)
            c = null_na_tokens(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _quotes_before(batch: pa.RecordBatch, carried: dict) -> Iterator[tuple[tuple, slice, np.ndarray, np.ndarray]]:
    """For the lines of each split in a batch of (file, block, text): the split, its rows,
    the number of quotes between its start and each line, and which lines are not empty.
    ``carried`` keeps the count of each split between batches."""
    values = batch.column("value")
    quotes = pc.count_substring(values, '"').to_numpy()
    filled = pc.greater(pc.binary_length(pc.utf8_rtrim(values, "\r")), 0).to_numpy(zero_copy_only=False)
    files, blocks = batch.column("_file").dictionary_encode(), batch.column("_block").to_numpy()
    codes = files.indices.to_numpy()
    edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(codes) != 0)) + 1
    for low, high in itertools.pairwise([0, *edges.tolist(), batch.num_rows]):
        if low < high:
            split = files.dictionary[int(codes[low])].as_py(), int(blocks[low])
            total = carried.get(split, 0) + np.cumsum(quotes[low:high])
            carried[split] = int(total[-1])
            yield split, slice(low, high), total - quotes[low:high], filled[low:high]


def _count_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split its quotes, and its records if it starts outside or inside quotes."""
    carried: dict[tuple, int] = {}
    records: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for split, _, before, filled in _quotes_before(batch, carried):
            odd = before % 2 == 1
            records[split] = records.get(split, 0) + np.array([(filled & ~odd).sum(), (filled & odd).sum()])
    rows = [(*split, carried[split], *map(int, found)) for split, found in records.items()]
    if rows:
        names = ["_file", "_block", "quotes", "if_outside", "if_inside"]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives each line the number of its record in the file and its place in the split, and
    tells whether it is a whole record."""
    carried: dict[tuple, int] = {}
    seen: dict[tuple, tuple[int, int]] = {}
    for batch in batches:
        starts_inside = batch.column("inside").to_numpy()
        earlier = batch.column("earlier").to_numpy()
        ends = pc.count_substring(batch.column("value"), '"').to_numpy()
        record, place = np.zeros((2, batch.num_rows), np.int64)
        whole, kept = np.zeros((2, batch.num_rows), bool)
        for split, rows, before, filled in _quotes_before(batch, carried):
            outside = (before + starts_inside[rows]) % 2 == 0
            begins = outside & filled
            records, lines = seen.get(split, (0, 0))
            found = records + np.cumsum(begins)
            record[rows] = earlier[rows] + found
            place[rows] = lines + np.arange(len(found))
            whole[rows] = begins & (ends[rows] % 2 == 0)
            kept[rows] = begins | ~outside
            seen[split] = int(found[-1]), lines + len(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("_file"), batch.column("_block"), pa.array(place), pa.array(record), pa.array(whole),
             batch.column("skipped"), batch.column("value")],
            ["_file", "_block", "place", "record", "whole", "skipped", "value"]).filter(pa.array(kept))


def read_feed_csv(spark: SparkSession, path: str, order_column: str = "line_no") -> DataFrame:
    """Reads a CSV export with a header row, every column as text, and numbers
    its records 1..N in file order as ``order_column``.

    Quoted fields may hold commas, doubled quotes and line breaks, and large files are
    still read in splits: a first pass counts the quotes of every split, so the sum over
    the earlier ones tells whether a split starts inside quotes, and how many records
    precede it.  Then every line knows its record where it is; only lines of records with
    line breaks are brought together.  Lines end in LF or CRLF; empty ones are no records.

    Every file starts with a header record.  Header names lose any BOM, real or
    mis-decoded.  Spaces around values are kept: a trailing space can tell two names apart.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = [n.replace(MISDECODED_BOM, "").replace("\ufeff", "")
             for n in spark.read.options(header=True, **options).csv(path).columns]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), "value")
    counts = persist_table(spark, lines.mapInArrow(
        _count_splits, "_file string, _block bigint, quotes bigint, if_outside bigint, if_inside bigint"), "csv-splits")

    # One row per split from here on.  A file's first record is its header.
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    records = F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    splits = inside.withColumn("records", records).withColumn("earlier", F.coalesce(F.sum("records").over(before), F.lit(0)))
    earlier_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = splits.groupBy("_file").agg((F.sum("records") - 1).alias("rows")).select(
        "_file", F.coalesce(F.sum("rows").over(earlier_files), F.lit(0)).alias("skipped"))
    known = splits.join(files, "_file").select("_file", "_block", "inside", "earlier", "skipped")

    # A broadcast join, as it leaves the lines of a split in their order.
    numbered = lines.join(F.broadcast(known), ["_file", "_block"]).mapInArrow(
        _number_lines, "_file string, _block bigint, place bigint, record bigint, whole boolean, skipped bigint, value string")
    broken = numbered.where("not whole").groupBy("_file", "record").agg(
        F.first("skipped").alias("skipped"), F.sort_array(F.collect_list(F.struct("_block", "place", "value"))).alias("parts"))
    whole = numbered.where("whole").select("record", "skipped", "value").unionByName(
        broken.select("record", "skipped", F.array_join("parts.value", "\n").alias("value")))
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = F.from_csv(F.regexp_replace("value", r"\r\z", ""), fields, options | {"multiLine": "true"})
    # Stored, as every later use would number and parse the whole text again.
    return persist_table(spark, whole.where("record > 1").select(
        (F.col("skipped") + F.col("record") - 1).alias(order_column), parsed.alias("row")
    ).select(order_column, *[F.col(f"row.c{i}").alias(name) for i, name in enumerate(names)]), "csv-records")


#: One CSV record: everything up to a line break outside quotes.
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'


def read_feed_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Reads whole CSV exports, one file per record set, every field as text:
    the folders' partition columns, ``record_no`` (from 1, after the file's header)
    and ``columns``, found by their lower-cased header names (null where a file lacks one).

    Made for exports that were concatenated: byte-order marks, real at the start or
    mis-decoded anywhere, go before the text is split, so a quoted field behind a mark
    is still quoted.  Quoted fields may hold commas, doubled quotes and line breaks.
    Empty lines are no records; missing-value tokens become null; header names that
    collide fail the query.  Files are parsed in parallel, each by one task, so a file
    must fit in a task's memory; :func:`read_feed_csv` splits large ones.
    """
    files = spark.read.text(path, wholetext=True)
    keys = [c for c in files.columns if c != "value"]
    text = F.regexp_replace(F.replace("value", F.lit(MISDECODED_BOM), F.lit("")), "^\ufeff", "")
    found = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))
    records = F.filter(F.transform(found, lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")
    fields = ", ".join(f"c{i} string" for i in range(len(columns)))

    def parsed(record: str) -> Column:
        row = F.from_csv(F.col(record), fields, {"escape": '"', "multiLine": "true"})
        return F.array(*[row[f"c{i}"] for i in range(len(columns))])

    headers = files.select(*keys, records.alias("_records")).where(F.size("_records") > 1).select(
        *keys, F.col("_records")[0].alias("_header"), F.expr("slice(_records, 2, size(_records))").alias("_records")
    ).withColumn("_names", F.transform(parsed("_header"), F.lower))
    checked = headers.withColumn("_names", F.when(
        F.size(F.array_distinct("_names")) < F.size("_names"), F.raise_error(F.lit("header names collide"))
    ).otherwise(F.col("_names")))
    rows = checked.select(*keys, "_names", F.posexplode("_records").alias("_at", "_record")).select(
        *keys, "_names", (F.col("_at") + 1).cast("bigint").alias("record_no"), parsed("_record").alias("_fields"))
    return rows.select(*keys, "record_no", *[
        null_na_tokens(F.get("_fields", F.array_position("_names", name).cast("int") - 1)).alias(name)
        for name in columns])
