"""Whole rows that travel through Python tasks with their text, which is sent only once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SLICE_ROWS = 1000


def carried(docs: DataFrame, keep: list[str] | None, text_column: str) -> tuple[Column, Column, int | None]:
    """``row`` with the columns of ``keep`` (all by default), ``text``, and the text's place in ``row``.

    Where ``row`` holds the text already, ``text`` is null.
    """
    names = keep or docs.columns
    inside = text_column in names and isinstance(docs.schema[text_column].dataType, StringType)
    text = F.lit(None).cast("string") if inside else F.col(text_column).cast("string")
    return F.struct(*names).alias("row"), text.alias("text"), names.index(text_column) if inside else None


def sliced(batches: Iterator[pa.RecordBatch], place: int | None) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batches, small enough to be copied, each with its texts."""
    for batch in batches:
        for k in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(k, SLICE_ROWS)
            yield part, part.column("text") if place is None else part.column("row").field(place)
