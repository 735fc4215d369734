"""Versioned storage with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new ``version=N`` subdirectory and is committed by a ``_SUCCESS`` marker.
Versions are never overwritten or deleted, so readers see a consistent snapshot while the next one
is being written. Cleanup of superseded versions is left to the storage retention policy. Each
directory supports only one writer at a time.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbrief.session import new_scratch_path

BUCKET_BYTES = 32 * 1024 * 1024
MAX_BUCKETS = 1 << 16

_SIZE_RATIO_THRESHOLD = 4
_VERSION_COLUMN = "version"
_BUCKET_COLUMN = "key_bucket"
_SUCCESS = "_SUCCESS"
_MANIFEST_FILE = "_manifest.json"


class VersionedFolder:
    """A directory of numbered versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._files = _get_file_system(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.finished_versions())

    def finished_versions(self) -> Iterator[int]:
        """Yield the committed versions, newest first."""
        for version in sorted(self._started_versions(), reverse=True):
            if self._files.exists(self._file(version, _SUCCESS)):
                yield version

    def latest_version(self) -> int:
        """Return the latest committed version."""
        for version in self.finished_versions():
            return version
        raise FileNotFoundError(f"Nothing finished at {self.path}")

    def latest_path(self) -> str:
        """Return the directory of :meth:`latest_version`."""
        return self._version_path(self.latest_version())

    @contextmanager
    def new_version(self, **manifest: object) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version = max(self._started_versions(), default=0) + 1
        with closing(
            self._files.create(self._file(version, _MANIFEST_FILE), False)
        ) as stream:
            stream.write(json.dumps(manifest).encode())
        yield self._version_path(version)
        self._files.createNewFile(self._file(version, _SUCCESS))

    def manifest(self, version: int) -> dict:
        """Return the metadata that was passed to :meth:`new_version` for ``version``."""
        with closing(self._files.open(self._file(version, _MANIFEST_FILE))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _file(self, version: int, name: str) -> JavaObject:
        return _to_hadoop_path(self.spark, f"{self._version_path(version)}/{name}")

    def _started_versions(self) -> list[int]:
        return self._numbered_folders(self.path, _VERSION_COLUMN)

    def _numbered_folders(self, path: str, column: str) -> list[int]:
        root = _to_hadoop_path(self.spark, path)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        name_parts = (entry.getPath().getName().partition("=") for entry in entries)
        return [
            int(value)
            for key, _, value in name_parts
            if key == column and value.isdecimal()
        ]


class StoredTable(VersionedFolder):
    """A versioned table in which each write atomically replaces the previous contents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self._partition_by = list(partition_by)
        self._file_format = file_format

    def write(self, frame: DataFrame, notes: dict | None = None) -> DataFrame:
        """Write ``frame`` and return the stored copy, so that reusing it avoids recomputation."""
        return self._commit(frame, notes, extends=[])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan(*self._parts(version)).drop(_VERSION_COLUMN)

    def notes(self) -> dict:
        """Return the ``notes`` metadata committed with the latest write."""
        return self.manifest(self.latest_version())["notes"]

    def _commit(
        self, frame: DataFrame, notes: dict | None, extends: list[int]
    ) -> DataFrame:
        schema = frame.schema
        with self.new_version(
            schema=schema.jsonValue(), extends=extends, notes=notes
        ) as version_path:
            frame.write.save(
                version_path, self._file_format, "append", self._partition_by
            )
        return self._scan([self.latest_version()], schema).drop(_VERSION_COLUMN)

    def _parts(self, version: int | None = None) -> tuple[list[int], StructType]:
        """Return the versions that make up the table snapshot, and its schema."""
        version = version or self.latest_version()
        manifest = self.manifest(version)
        return [*manifest["extends"], version], StructType.fromJson(manifest["schema"])

    def _scan(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        return self._load([self._version_path(version) for version in versions], schema)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        versioned_schema = StructType([*schema]).add(_VERSION_COLUMN, "integer")
        df = self.spark.read.load(
            paths, self._file_format, versioned_schema, basePath=self.path
        )
        return df.select(versioned_schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads take each key's row from the newest version that contains it. The newest versions are
    compacted into one once there are ``fold_at`` of them and the oldest is no larger than the rest
    combined. A row is thus rewritten only when its version doubles in size, and small merges never
    rewrite a large table.

    A version larger than ``bucket_bytes`` is hash-partitioned on the first key column into buckets
    of about that size, so lookup I/O scales with the number of keys regardless of their
    distribution. Bucketing shuffles and rewrites every row, so pass None for a table that is only
    read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_at: int = 8,
        bucket_bytes: int | None = BUCKET_BYTES,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._fold_at = fold_at
        self._bucket_bytes = bucket_bytes

    def merge(self, changes: DataFrame, notes: dict | None = None) -> DataFrame:
        """Upsert ``changes``, which must have one row per key, and return the stored copy.

        Rows are committed before they are bucketed, so that losing shuffle data never repeats the
        model calls that produced them.
        """
        versions = self._fold_newest(*self._parts()) if self.exists() else []
        stored_df = self._commit(changes, notes, extends=versions)
        committed_version = self.latest_version()
        if self._buckets_for([committed_version]) > 1:
            self._rewrite(versions, [committed_version], stored_df.schema)
        return stored_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest row for each key as of ``version``, defaulting to the latest version.

        A base version that is much larger than its deltas is anti-joined against their keys. If
        those keys are small enough to broadcast, a read after a small merge avoids shuffling the base.
        """
        versions, schema = self._parts(version)
        base, *deltas = versions
        if not deltas or self._size(base) < _SIZE_RATIO_THRESHOLD * sum(
            map(self._size, deltas)
        ):
            return self._latest(self._scan_buckets(versions, schema), len(versions))
        base_df = self._scan_buckets([base], schema)
        delta_df = self._scan_buckets(deltas, schema)
        join_condition = [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys]
        unchanged_df = base_df.join(delta_df, join_condition, "anti").drop(
            _VERSION_COLUMN
        )
        return unchanged_df.unionByName(self._latest(delta_df, len(deltas)))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``.

        Only the buckets containing those keys are listed and read. If the keys are small enough to
        broadcast, non-matching rows are not shuffled.
        """
        versions, schema = self._parts()
        keys_df = lookup_df.select(
            *(F.col(key).cast(schema[key].dataType) for key in self.keys)
        )
        bucket_ids = None
        if (max_bucket_count := max(map(self._bucket_count, versions))) > 1:
            keys_df = materialized(keys_df.distinct())
            bucket_ids = [
                row[0]
                for row in keys_df.select(self._bucket(max_bucket_count))
                .distinct()
                .collect()
            ]
        candidates_df = self._scan_buckets(versions, schema, bucket_ids)
        return self._latest(
            candidates_df.join(keys_df, self.keys, "semi"), len(versions)
        )

    def _latest(self, df: DataFrame, version_count: int) -> DataFrame:
        columns = df.drop(_VERSION_COLUMN).columns
        if version_count > 1:
            value_columns = [name for name in columns if name not in self.keys]
            df = df.groupBy(self.keys).agg(
                *(F.max_by(c, _VERSION_COLUMN).alias(c) for c in value_columns)
            )
        return df.select(columns)

    def _bucket(self, bucket_count: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(bucket_count))

    def _bucket_count(self, version: int) -> int:
        return self.manifest(version).get("buckets", 1)

    def _buckets_for(self, versions: Sequence[int]) -> int:
        if self._bucket_bytes is None:
            return 1
        min_buckets = math.ceil(sum(map(self._size, versions)) / self._bucket_bytes)
        return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)

    def _size(self, version: int) -> int:
        version_path = _to_hadoop_path(self.spark, self._version_path(version))
        return self._files.getContentSummary(version_path).getLength()

    def _scan_buckets(
        self,
        versions: Sequence[int],
        schema: StructType,
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Scan ``versions``, pruning to ``bucket_ids`` if given.

        The IDs refer to the version with the most buckets. Bucket counts are powers of two, so each
        ID maps to exactly one bucket in a version that has fewer.
        """
        bucket_counts = {version: self._bucket_count(version) for version in versions}
        unbucketed = [version for version in versions if bucket_counts[version] == 1]
        bucket_paths = []
        for version in (version for version in versions if bucket_counts[version] > 1):
            buckets = set(
                self._numbered_folders(self._version_path(version), _BUCKET_COLUMN)
            )
            if bucket_ids is not None:
                buckets &= {
                    bucket_id % bucket_counts[version] for bucket_id in bucket_ids
                }
            bucket_paths += [
                f"{self._version_path(version)}/{_BUCKET_COLUMN}={bucket}"
                for bucket in sorted(buckets)
            ]
        df = self._scan(unbucketed, schema)
        return df.unionByName(self._load(bucket_paths, schema)) if bucket_paths else df

    def _fold_newest(self, versions: list[int], schema: StructType) -> list[int]:
        """Compact the newest versions if needed, and return the versions that then form the table."""
        if len(versions) < self._fold_at:
            return versions
        sizes = [self._size(version) for version in versions]
        for start in range(len(versions) - self._fold_at + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._rewrite(versions[:start], versions[start:], schema)
                return [*versions[:start], self.latest_version()]
        return versions

    def _rewrite(
        self,
        retained_versions: list[int],
        versions_to_compact: list[int],
        schema: StructType,
    ) -> None:
        """Rewrite ``versions_to_compact`` as one version, bucketed according to their total size."""
        bucket_count = self._buckets_for(versions_to_compact)
        df = self._latest(
            self._scan_buckets(versions_to_compact, schema), len(versions_to_compact)
        )
        manifest = {
            "schema": schema.jsonValue(),
            "extends": retained_versions,
            "notes": self.notes(),
        }
        if bucket_count > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(bucket_count)).hint(
                "rebalance", _BUCKET_COLUMN
            )
        with self.new_version(**manifest, buckets=bucket_count) as version_path:
            df.write.parquet(
                version_path,
                "append",
                partitionBy=[_BUCKET_COLUMN] if bucket_count > 1 else None,
            )


class ScratchTable:
    """A temporary table, materialized under the shared directory and exposed as ``rows``."""

    def __init__(self, frame: DataFrame, partition_by: Sequence[str] = ()):
        self._spark = frame.sparkSession
        self._folder = new_scratch_path(self._spark, "table")
        self.rows = StoredTable(self._spark, self._folder, partition_by).write(frame)

    def release(self) -> None:
        """Delete the table's files. DataFrames derived from ``rows`` can no longer be evaluated."""
        path = _to_hadoop_path(self._spark, self._folder)
        _get_file_system(self._spark, self._folder).delete(path, True)


def materialized(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` as a table in the shared directory.

    Unlike a checkpoint, this gives Spark accurate size statistics for choosing broadcast joins.
    """
    return ScratchTable(frame, partition_by).rows


def pin_settings(spark: SparkSession, output: str, **settings: object) -> None:
    """Record an output's settings on the first run, and raise if a later run uses different ones."""
    settings_store = VersionedFolder(spark, f"{output}/_settings")
    if not settings_store.exists():
        with settings_store.new_version(**settings):
            return
    pinned_settings = settings_store.manifest(settings_store.latest_version())
    if pinned_settings != settings:
        raise ValueError(
            f"{output} was begun with {pinned_settings}; use a new output for {settings}."
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return _get_file_system(spark, path).exists(_to_hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme Spark uses."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_to_hadoop_path(spark, path))
        .toString()
    )


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
