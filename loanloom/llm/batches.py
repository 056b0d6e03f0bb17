"""Apply NumPy functions to the texts of a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19

# Fixed per-row overhead, so that a chunk of empty strings is also bounded.
_ROW_BYTES = 128
_SPACE = ord(" ")

# Each task holds several copies of a batch off-heap, which is costly at Spark's default of 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `max_size`. An oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            cumulative_sizes, cumulative_sizes[start] - sizes[start] + max_size, "right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def map_values(
    df: DataFrame,
    values: Column,
    batch_fn: BatchFunction,
    output_ddl: str,
    keep_columns: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to `values` and return `keep_columns` plus the columns in `output_ddl`.

    `values` is a string or array column. `batch_fn` receives chunks of whole values, about
    `chunk_size` bytes or elements in total, and returns one sequence per output column. Output
    columns replace kept columns of the same name. If the session has no Arrow batch size limit
    configured, this sets a small one.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types
    passthrough_schema = df.drop(
        *(set(df.columns) - set(keep_columns)), *output_schema.names
    ).schema
    column_names = [*passthrough_schema.names, *output_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch[0].type)
                else pc.binary_length
            )
            for chunk_slice in iter_chunk_slices(
                length_fn(batch[0]).fill_null(0).to_numpy() + _ROW_BYTES, chunk_size
            ):
                input_array, *passthrough_arrays = batch[chunk_slice].columns
                output_arrays = [
                    (
                        column.cast(dtype)
                        if isinstance(column, pa.Array)
                        else pa.array(column, dtype)
                    )
                    for column, dtype in zip(
                        batch_fn(input_array), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *output_arrays], names=column_names
                )
            pa.default_memory_pool().release_unused()

    input_df = df.select(
        values, *(f"`{name.replace('`', '``')}`" for name in passthrough_schema.names)
    )
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    return positional_df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *output_schema])
    )


def map_texts(
    docs: DataFrame,
    batch_fn: BatchFunction,
    output_ddl: str,
    keep_columns: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `map_values` to the `text` column, replacing invalid UTF-8 bytes with U+FFFD."""
    return map_values(
        docs, F.make_valid_utf8("text"), batch_fn, output_ddl, keep_columns, chunk_size
    )


def padded(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add the prefix `before` and the suffix `after` to each text, treating null as empty."""
    before, after, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    non_null_texts = texts.cast(pa.large_string()).fill_null("")
    return pc.binary_join_element_wise(before, non_null_texts, after, separator)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each text's start, then the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    """All words as bytes, each followed by one space."""
    offsets: np.ndarray
    """The start offset of each word in `data`, followed by the end offset of the last space."""
    counts: np.ndarray
    """The number of words in each text."""

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    data, offsets = to_byte_buffer(padded(texts, after=" "))
    is_whitespace = (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_word_end = np.zeros_like(is_whitespace)
    is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
    keep_mask = is_word_end | ~is_whitespace
    packed = data[keep_mask]
    separator_offsets = np.flatnonzero(is_word_end[keep_mask])
    packed[separator_offsets] = _SPACE
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_end), offsets))
    return Words(packed, np.concatenate([[0], separator_offsets + 1]), counts)
