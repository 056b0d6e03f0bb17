"""List, read and write individual files on the executors.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, which a document
audit must include, and Spark has no sink that writes a named file per row. This module uses Arrow
file systems for both, so a folder must be a path shared by all executors or a URI such as `s3://`.
"""

import os
import sys
from collections.abc import Iterator
from hashlib import md5
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.reshape import union_all
from loanloom.sources import folders
from loanloom.sources.scratch import materialize
from loanloom.sources.versions import VersionStore

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "is_folder": pa.bool_()})
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "md5": pa.string(),
        "micros": pa.int64(),
    }
)
_ENTRIES_PER_PAGE = 10_000
_FILES_PER_TASK = 2_000
_READ_CHUNK_BYTES = 1 << 20


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_folder)` for each entry. Locally mounted folders are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_dir()) for entry in entries)
    else:
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        yield from (
            (entry.base_name, entry.type == fs.FileType.Directory) for entry in entries
        )


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for subfolder in batch["file_path"].to_pylist():
            entries = _iter_folder_entries(
                filesystem, f"{root}/{subfolder}".rstrip("/")
            )
            while page := list(islice(entries, _ENTRIES_PER_PAGE)):
                paths = [f"{subfolder}/{name}".lstrip("/") for name, _ in page]
                yield pa.record_batch(
                    [paths, [is_folder for _, is_folder in page]],
                    schema=_LISTING_SCHEMA,
                )


def _read_file_metadata(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def compute_md5(path: str) -> str:
        hasher = md5(usedforsecurity=False)
        with filesystem.open_input_file(path) as file:
            while chunk := file.read(_READ_CHUNK_BYTES):
                hasher.update(chunk)
        return hasher.hexdigest()

    for batch in batches:
        files = filesystem.get_file_info(
            [f"{root}/{path}" for path in batch["file_path"].to_pylist()]
        )
        sizes = [file.size for file in files]
        digests = [compute_md5(file.path) for file in files]
        mtimes_us = [(file.mtime_ns or 0) // 1000 for file in files]
        yield pa.record_batch(
            [batch["file_path"], sizes, digests, mtimes_us],
            schema=_FILE_METADATA_SCHEMA,
        )


def _write_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    for batch in batches:
        for name, content in zip(*(column.to_pylist() for column in batch.columns)):
            with filesystem.open_output_stream(
                f"{root}/{quote(name, safe='')}", None
            ) as file:
                file.write(content)
        yield pa.record_batch({"written": [len(batch)]})


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark path to the equivalent Arrow file system URI."""
    return quote(folders.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative `file_path`, `size_bytes`, `md5` and `updated_at` of each file.

    The recursive listing collects only names. Files are then repartitioned across tasks, which
    hash them in chunks.
    """
    uri = to_arrow_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    level_dfs = []
    pending_df = spark.range(1).select(F.lit("").alias("file_path"))
    while not pending_df.isEmpty():
        entries_df = pending_df.repartition(parallelism).mapInArrow(
            lambda batches: _list_entries(uri, batches),
            "file_path string, is_folder boolean",
        )
        level_dfs.append(materialize(entries_df, "listing"))
        pending_df = level_dfs[-1].filter("is_folder").select("file_path")
    files_df = union_all(level_dfs).filter("NOT is_folder").drop("is_folder")
    num_partitions = max(parallelism, files_df.count() // _FILES_PER_TASK)
    metadata_df = files_df.repartition(num_partitions).mapInArrow(
        lambda batches: _read_file_metadata(uri, batches),
        "file_path string, size_bytes bigint, md5 string, micros bigint",
    )
    return metadata_df.withColumn("updated_at", F.timestamp_micros("micros")).drop(
        "micros"
    )


def write_files(documents: DataFrame, content: str, folder: str) -> int:
    """Write the column named by `content` to one file per `file_name` and return the file count.

    Names are percent-encoded to prevent path traversal. Duplicate names are resolved by taking
    the maximum content value, so task retries write the same bytes.
    """
    uri = to_arrow_uri(documents.sparkSession, folder)
    deduped_df = documents.groupBy("file_name").agg(
        F.max(F.col(content).cast("binary")).alias(content)
    )
    counts_df = deduped_df.mapInArrow(
        lambda batches: _write_contents(uri, batches), "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def publish_files(documents: DataFrame, content: str, store: str) -> str:
    """Write documents to a new version in `store` using `write_files`, and return its folder.

    The latest committed version contains exactly the last run's files, and none from earlier runs.
    """
    version_store = VersionStore(documents.sparkSession, store)
    folder = version_store.begin(version := version_store.unused())
    version_store.finish(version, f"{write_files(documents, content, folder)} files")
    return folder
