"""Moving text columns between Arrow batches and Python inside map tasks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts of one Arrow batch handled at a time, so that a few very long texts never meet in memory as Python objects.
CHUNK_CHARS = 8_000_000


def strings(column: pa.Array) -> list[str]:
    """The column as Python strings, null as the empty string."""
    return [x or "" for x in column.to_pylist()]


def text_chunks(batches, text_position: int = -1):
    """Splits each Arrow batch into slices of bounded text size and yields (slice, its texts)."""
    for batch in batches:
        column = batch.column(text_position if text_position >= 0 else batch.num_columns + text_position)
        whole = column.nbytes
        step = max(1, int(batch.num_rows * min(1.0, CHUNK_CHARS / max(1, whole))))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, strings(column.slice(start, step))


def field(df: DataFrame, column: str, name: str | None = None) -> T.StructField:
    """The type of one input column, for the schema of a map's output."""
    return T.StructField(name or column, df.schema[column].dataType, True)


def keep_rows(df: DataFrame, text_col: str, make_test) -> DataFrame:
    """The rows whose text passes a test, every column unchanged and no row moved.

    ``make_test()`` runs once per task and returns a function from a list of texts to a list of booleans. Rows are
    judged one by one, so null or repeated keys and other columns play no part.
    """
    position = df.columns.index(text_col)

    def run(batches):
        test = make_test()
        for part, texts in text_chunks(batches, position):
            yield part.filter(pa.array(test(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)
