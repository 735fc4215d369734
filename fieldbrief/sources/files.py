"""Distributed listing, reading and writing of many small named files.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, collect the
full listing on the driver, and offer no control over output file names. Users keep prompts,
benchmarks and summaries in exactly such files, so these functions do the I/O on executors instead.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbrief.session import get_parallelism
from fieldbrief.sources.store import qualify_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_tree(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """Recursively list ``root`` as ``file_path`` (relative), ``is_folder`` and ``modified_at``.

    Top-level directories are traversed in parallel across the cluster. If ``folders`` supplies
    their names in a single column, only those are traversed and ``root`` itself is never listed;
    names that don't exist are skipped. Otherwise a single task lists ``root`` first, which on an
    object store loads all top-level names into memory.
    """
    uri = qualify_path(spark, root)

    def to_batches(
        base_path: str, entries: Iterable[fs.FileInfo]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (entry.path[len(base_path) + 1 :], not entry.is_file, entry.mtime)
            for entry in entries
        )
        while batch := list(islice(rows, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch, pa.struct(_LISTING_SCHEMA))
            )

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _connect(uri)
        for _ in batches:
            yield from to_batches(base_path, _iter_dir_entries(filesystem, base_path))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _connect(uri)
        for batch in batches:
            yield batch.cast(_LISTING_SCHEMA)
            subdirs = batch.filter(batch["is_folder"])["file_path"].to_pylist()
            selectors = (
                fs.FileSelector(f"{base_path}/{subdir}", recursive=True)
                for subdir in subdirs
            )
            yield from to_batches(
                base_path, chain.from_iterable(map(filesystem.get_file_info, selectors))
            )

    def find_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _connect(uri)
        for batch in batches:
            entries = filesystem.get_file_info(
                [
                    f"{base_path}/{_normalize_path(name)}"
                    for name in batch[0].to_pylist()
                ]
            )
            yield from to_batches(
                base_path,
                (entry for entry in entries if entry.type == fs.FileType.Directory),
            )

    if folders is not None:
        names_df = folders.select(folders[0].cast("string").alias("file_path")).dropna()
        schema = from_arrow_schema(_LISTING_SCHEMA)
        return (
            _spread(names_df)
            .distinct()
            .mapInArrow(lambda batches: walk(find_dirs(batches)), schema)
        )
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, from_arrow_schema(_LISTING_SCHEMA)
    )
    return _spread(top_level_df).mapInArrow(walk, top_level_df.schema)


def read_contents(listing: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` into a ``content`` column, replacing invalid UTF-8 with U+FFFD."""
    uri = qualify_path(listing.sparkSession, root)

    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = _connect(uri)
        for paths in batches:
            contents = []
            for path in paths.to_pylist():
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    contents.append(stream.read().decode(errors="replace"))
            yield pa.array(contents, pa.string())

    return _spread(listing).withColumn(
        "content", read.asNondeterministic()("file_path")
    )


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each ``content`` to its ``file_path`` under ``root`` and return the file count.

    Writes are idempotent, so tasks can safely be retried after an executor is lost.
    """
    uri = qualify_path(files_df.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _connect(uri)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["content"].to_pylist()
            ):
                target = f"{base_path}/{_normalize_path(path)}"
                filesystem.create_dir(target.rpartition("/")[0])
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(content.encode())
            yield pa.record_batch({"written": [batch.num_rows]})

    filesystem, base_path = _connect(uri)
    filesystem.create_dir(base_path)
    counts = _spread(files_df.select("file_path", "content")).mapInArrow(
        write, "written long"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def _normalize_path(path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"Not a plain relative path: {path!r}")
    return path


def _iter_dir_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Arrow lists eagerly, so local paths use ``os.scandir``."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(directory))
        return
    with os.scandir(directory) as entries:
        yield from (filesystem.get_file_info(entry.path) for entry in entries)


def _spread(paths_df: DataFrame) -> DataFrame:
    """Repartition paths evenly across all cores: rows are tiny, but each costs an I/O round trip."""
    return paths_df.repartition(get_parallelism(paths_df.sparkSession), "file_path")


def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and the path within it."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )
