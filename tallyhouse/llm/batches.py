"""Helpers for applying Python functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_arrow_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a small batch size limit, unless the session already sets one.

    By default, a text batch can reach tens of megabytes, and both the JVM and Python hold several
    off-heap copies of it. The limit can only be set for the whole session.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, PIECE_BYTES)
    return rows.mapInArrow(func, schema)


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches on row boundaries into chunks of at most PIECE_BYTES of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // PIECE_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_text_column(
    rows: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Sequence]],
    results: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column with the columns that ``func`` computes from it.

    ``func`` returns values keyed by column name, matching the DDL schema in ``results``. The other
    columns pass through, and no shuffle is needed.
    """
    result_schema = StructType.fromDDL(results)
    passthrough_fields = [field for field in rows.schema if field.name != column]
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, column):
            result_batch = pa.RecordBatch.from_pydict(func(chunk[column]), arrow_schema)
            passthrough = chunk.drop_columns([column])
            names = passthrough.column_names + result_batch.column_names
            yield pa.RecordBatch.from_arrays(
                passthrough.columns + result_batch.columns, names
            )

    return map_arrow_batches(
        rows, process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, where ``lower`` and ``split`` only recognize ASCII."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
