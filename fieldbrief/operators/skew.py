"""Skew-resistant joins and row numbering."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.session import checkpoint_df, get_parallelism

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
LOOKUP_SALT_BUCKETS = 16

# Maximum number of rows from one group to process in a single task.
MAX_GROUP_ROWS = 200_000

RANGE_COLUMN = "_range"


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a manually maintained lookup table if its files are small enough.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits the hot keys.
    """
    return (
        F.broadcast(lookup_df)
        if _estimate_size_bytes(lookup_df) <= max_bytes
        else lookup_df
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits to use all cores, before expensive per-row work.

    Text compresses so well that one split can hold minutes of work. Large tables are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores // 2 else df
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "trial_id",
    salts: int | None = None,
) -> DataFrame:
    """Join each row to its group's single row using a salt, e.g. a trial to its regional average.

    A window would send a whole group to one task. So would a plain join, because AQE does not split
    a skewed join whose input comes directly from an aggregate. Salting distributes each group and
    still lets Spark split it further, or broadcast ``groups`` if it turns out to be small at
    runtime. The default number of ``salts`` scales with the cluster. If ``groups`` is too large to
    replicate that many times, pass a small value, which leaves more of the splitting to Spark.
    """
    salts = salts or 4 * math.isqrt(get_parallelism(df.sparkSession))
    salted_df, replicated_df = _add_salt(df, groups, spread_by, salts)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a stored, typically small lookup table on ``keys`` and an optional extra ``condition``.

    The lookup table is broadcast if its files are small enough. Otherwise a salted shuffle join is
    used, since most rows are likely to share a few hot keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in [*keys, "_salt"]}
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        lookup_df = F.broadcast(lookup_df)
    else:
        df, lookup_df = _add_salt(df, lookup_df, "trial_id", LOOKUP_SALT_BUCKETS)
        keys = list(key_aliases)
    join_conditions = [F.col(key) == F.col(key_aliases[key]) for key in keys]
    join_conditions += [] if condition is None else [condition]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())


def has_skewed_group(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any group is too large for one task. Triggers a count over the key columns."""
    return not df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def split_into_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``RANGE_COLUMN``, a partition id that increases with ``order`` and splits large groups."""
    ranged_df = df.repartitionByRange(*keys, *order).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )
    return checkpoint_df(ranged_df)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    split_groups: bool,
) -> DataFrame:
    """Add a 1-based row number within each group. Keys must not be null.

    With ``split_groups``, groups are range-partitioned and the ranges are numbered in parallel.
    Each range is then offset by the row count of the preceding ranges.
    """
    partition_cols = [*keys, RANGE_COLUMN] if split_groups else list(keys)
    local_row_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(*order)
    )
    if not split_groups:
        return df.withColumn(name, local_row_number)

    ranged_df = split_into_ranges(df, keys, order)
    offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    ) - F.col("count")
    offsets_df = (
        ranged_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, offset.alias("_before"))
    )
    numbered_df = ranged_df.join(offsets_df, partition_cols).withColumn(
        name, F.col("_before") + local_row_number
    )
    return numbered_df.select(*df.columns, name)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _add_salt(
    df: DataFrame, groups: DataFrame, spread_by: str, salts: int
) -> tuple[DataFrame, DataFrame]:
    # A nullable salt would push a filter down into the scan of ``df`` only, which would prevent
    # Spark from reusing that scan for ``groups``.
    salted_df = df.selectExpr(
        "*", f"coalesce(pmod(hash({spread_by}), {salts:d}), 0) AS _salt"
    )
    return salted_df, groups.selectExpr(
        "*", f"explode(sequence(0, {salts - 1:d})) AS _salt"
    )
