"""Compute document lengths in flat, unindexed token files delimited by an end-of-document id.

Files are read in blocks, so one large file parallelises as well as many small ones. Each task finds
the separators in a block with one vectorised comparison. A prefix sum of the separator counts gives
the ordinal of each block's first document, and segment lengths are summed for documents that span
multiple blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import truncating_divide
from loanloom.operators.ordering import with_running_totals
from loanloom.sources import folders
from loanloom.sources.objects import to_arrow_uri
from loanloom.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22

_TOKENS_PER_TASK = 1 << 26
_BLOCK_SCHEMA = "file_path string, first long, tokens long"


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], uri: str, separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Read each block and append a `separators` column with its separator offsets."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{block['file_path']}") as file:
                raw_bytes = file.read_at(
                    block["tokens"] * dtype.itemsize, block["first"] * dtype.itemsize
                )
            offsets = np.flatnonzero(
                np.frombuffer(raw_bytes, dtype, block["tokens"]) == separator
            )
            separators = pa.array([offsets.astype(np.int32)], pa.list_(pa.int32()))
            yield batch.slice(row_index, 1).append_column("separators", separators)


def _split_into_blocks(
    files_df: DataFrame, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, with the partition count scaled to the total number of tokens."""
    length = F.col("length")
    block_start = F.col("first")
    truncation_error = F.raise_error(
        F.concat("file_path", F.lit(" ends in the middle of a token"))
    )
    size_bytes = F.col("size_bytes")
    token_count = F.when(
        size_bytes % bytes_per_token == 0,
        truncating_divide(size_bytes, bytes_per_token),
    )
    files_df = (
        files_df.select("file_path", size_bytes)
        .dropna()
        .filter(size_bytes > 0)
        .distinct()
    )
    files_df = materialize(
        files_df.withColumn("length", token_count.otherwise(truncation_error)),
        "token_files",
    )
    num_tasks = (files_df.agg(F.sum(length)).first()[0] or 0) // _TOKENS_PER_TASK
    return (
        files_df.withColumn(
            "first", F.explode(F.sequence(F.lit(0), length - 1, F.lit(block_tokens)))
        )
        .withColumn("tokens", F.least(length - block_start, F.lit(block_tokens)))
        .select("file_path", "first", "tokens")
        .repartition(
            num_tasks + files_df.sparkSession.sparkContext.defaultParallelism,
            "file_path",
            block_start,
        )
    )


def _split_into_segments(blocks_df: DataFrame) -> DataFrame:
    """Split each block at its separators and assign each segment its document ordinal."""
    separator_count = F.size("separators")
    cumulative_df = with_running_totals(
        blocks_df, ["file_path"], ["first"], seen=separator_count.cast("long")
    )
    segment_index = F.col("place")
    segment_start = F.coalesce(F.get("separators", segment_index - 1) + 1, F.lit(0))
    segment_ends = F.posexplode(
        F.array_append("separators", F.col("tokens").cast("int"))
    )
    return cumulative_df.select("*", segment_ends.alias("place", "stop")).select(
        "file_path",
        (F.col("seen") - separator_count + segment_index).alias("ordinal"),
        (F.col("first") + segment_start).alias("start"),
        (F.col("stop") - segment_start).cast("long").alias("n_tokens"),
        (segment_index < separator_count).alias("terminated"),
        segment_index.between(1, separator_count - 1).alias("enclosed"),
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list matching files as `file_path` (relative to `folder`) and `size_bytes`."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        full_path, F.lit(len(folders.qualify_path(spark, folder)) + 2)
    )
    return files_df.select(
        relative_path.alias("file_path"), F.col("length").alias("size_bytes")
    )


def scan_token_files(
    folder: str,
    files_df: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Scan token files and return one row per document.

    `files_df` must have `file_path` (relative to `folder`) and `size_bytes`. Other columns are
    ignored.

    The result has `file_path`, `ordinal` (zero-based document index within the file), `start`
    (offset of the first token), `n_tokens` (excluding the separator) and `terminated` (whether the
    document ends with a separator). Consecutive separators produce an empty document, and tokens
    after the last separator form an unterminated document.

    Empty files and rows with a null path or size are skipped, and duplicate file entries are read
    once. A file that ends mid-token fails the job.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"blocks must hold a token, and the separator must fit {dtype}"
        )
    scan = partial(
        _scan_blocks,
        uri=to_arrow_uri(files_df.sparkSession, folder),
        separator=separator,
    )
    blocks_df = _split_into_blocks(files_df, token_dtype.itemsize, block_tokens)
    scanned_df = blocks_df.mapInArrow(
        partial(scan, dtype=token_dtype), f"{_BLOCK_SCHEMA}, separators array<int>"
    )

    segments_df = _split_into_segments(materialize(scanned_df, "separators"))
    boundary_docs_df = (
        segments_df.filter(~F.col("enclosed"))
        .groupBy("file_path", "ordinal")
        .agg(
            F.min("start").alias("start"),
            F.sum("n_tokens").alias("n_tokens"),
            F.bool_or("terminated").alias("terminated"),
        )
        .filter("terminated OR n_tokens > 0")
    )
    return boundary_docs_df.unionByName(segments_df.filter("enclosed").drop("enclosed"))
