"""Shared pieces of the text operators: columns computed from text in Python,
the training split, and the table folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_CHARS = 2_000_000


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of all rows that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def chunks(texts: list[str | None], max_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_chars`` characters; null
    becomes empty.  Keeps the arrays built per list small when texts are long."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1]) + 1
        if size >= max_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def with_text_columns(
    df: DataFrame, text_col: str, compute: Callable[[list[str | None]], list], added: str
) -> DataFrame:
    """``df`` with the columns of the DDL schema ``added``, which ``compute``
    returns as one sequence per column for a list of texts.  An input column
    that has the name of an added one is replaced; all others pass through."""
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names]
    text_at = df.columns.index(text_col)
    kept_at = [i for i, f in enumerate(df.schema) if f.name not in new.names]
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch.column(text_at).to_pylist())
            arrays = [batch.column(i) for i in kept_at]
            arrays += [pa.array(v, type=t) for v, t in zip(values, arrow.types, strict=True)]
            names = [batch.schema.names[i] for i in kept_at] + new.names
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, StructType(kept + new.fields))
