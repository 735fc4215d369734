"""Readers and writers for user-maintained folders of page configs, benchmarks and summaries.

Each reader returns the same schema as the corresponding input table, so every job accepts either.
Files are materialized once in the shared directory, so later edits don't affect a running job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import COHORT_KEYS, FOLDER_KEYS
from fieldbrief.sources.files import list_tree, read_contents, write_files
from fieldbrief.sources.store import VersionedFolder, materialized


def read_config_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read ``file_path`` and ``content`` for every file in a folder with one subfolder per page."""
    files_df = list_tree(spark, root).filter(~F.col("is_folder")).select("file_path")
    return materialized(read_contents(files_df, root))


def read_cohort_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<state>/<crop>/<file>`` as ``state``, ``crop``, ``file_name`` and ``content``.

    ``root`` may be maintained manually or written by :func:`publish_cohort_folders`, in which case
    the latest version is read.
    """
    versioned_folder = VersionedFolder(spark, root)
    is_published = versioned_folder.exists()
    if is_published:
        root = versioned_folder.latest_path()

    def parse_partition_value(folder: Column) -> Column:
        return (
            F.url_decode(F.substring_index(folder, "=", -1)) if is_published else folder
        )

    parts = F.split("file_path", "/")
    files_df = list_tree(spark, root).filter(~F.col("is_folder") & (F.size(parts) == 3))
    return materialized(read_contents(files_df, root)).select(
        parse_partition_value(parts[0]).alias("state"),
        parse_partition_value(parts[1]).alias("crop"),
        parts[2].alias("file_name"),
        "content",
    )


def publish_cohort_folders(files_df: DataFrame, root: str, **manifest: object) -> str:
    """Publish files by ``state``, ``crop`` and ``file_name``, and return the new version's path.

    The new version atomically replaces the previous one. Partition folders are named
    ``state=<value>/crop=<value>`` and percent-encoded, so any string value round-trips.
    """

    def build_partition_dir(key: str) -> Column:
        return F.concat(
            F.lit(f"{key}="), F.replace(F.url_encode(key), F.lit("+"), F.lit("%20"))
        )

    path = F.concat_ws("/", *map(build_partition_dir, COHORT_KEYS), "file_name")
    with VersionedFolder(files_df.sparkSession, root).new_version(
        **manifest
    ) as version_path:
        write_files(files_df.withColumn("file_path", path), version_path)
    return version_path


def list_summary_folders(
    spark: SparkSession, root: str, trials: DataFrame | None = None
) -> DataFrame:
    """List ``<root>/<trial>/<kind>/<file>`` as ``trial_id``, ``kind``, ``file_name``, ``file_path``.

    Each folder also gets a row with a null ``file_name``, so that empty folders are included. If
    ``trials`` is given, the listing is parallelized by trial ID and limited to those trials.
    """
    parts = F.split("file_path", "/")
    expected_depth = F.when(F.col("is_folder"), len(FOLDER_KEYS)).otherwise(
        len(FOLDER_KEYS) + 1
    )
    trial_ids = None if trials is None else trials.select("trial_id")
    listing = list_tree(spark, root, trial_ids).filter(F.size(parts) == expected_depth)
    return materialized(
        listing.select(
            parts[0].try_cast("long").alias("trial_id"),
            parts[1].alias("kind"),
            F.get(parts, 2).alias("file_name"),
            "file_path",
            "modified_at",
        ).dropna(subset="trial_id")
    )


def read_summary_folders(
    spark: SparkSession, root: str, trials: DataFrame | None = None
) -> DataFrame:
    """Read the files from :func:`list_summary_folders`, adding ``content`` and a unique ``file_id``."""
    listing = list_summary_folders(spark, root, trials)
    files_df = read_contents(listing.dropna(subset="file_name"), root)
    file_id = F.monotonically_increasing_id().alias("file_id")
    return materialized(
        files_df.select(file_id, *FOLDER_KEYS, "file_name", "content", "modified_at")
    )


def write_summary_folders(files_df: DataFrame, root: str) -> int:
    """Write summaries to ``<root>/<trial_id>/<kind>/<file_name>`` for users to read and edit."""
    path = F.concat_ws("/", *FOLDER_KEYS, "file_name")
    return write_files(files_df.withColumn("file_path", path), root)
