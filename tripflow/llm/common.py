"""Steps that several text operators share: reading tables, and cutting batches to size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Texts are worked on in pieces of about this many bytes, so a task's memory does not follow its partition.
PIECE_BYTES = 4 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.cast(pc.fill_null(pc.binary_length(batch.column(column)), 0), pa.int64())).to_numpy()
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(ends.searchsorted(before + most, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
