"""Outlier-robust regional means using iterative sigma clipping."""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.domain import COHORT_METRIC_KEYS
from fieldbrief.functions.numeric import TOLERANCE
from fieldbrief.operators.skew import MAX_GROUP_ROWS, has_skewed_group, join_groups
from fieldbrief.session import checkpoint_df

_CLIP_RESULT_TYPE = pa.struct(
    {"kept": pa.int64(), "rounds": pa.int32(), "robust_mean": pa.float64()}
)


def compute_sigma_clipped_means(
    trial_means: DataFrame,
    max_stddevs: float = 3.0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Average each cohort's trial means after iteratively removing outliers.

    An outlier is more than ``max_stddevs`` standard deviations from the mean. ``rounds`` counts the
    iterations that removed at least one trial. Cohorts of up to ``max_group_rows`` trials are
    processed in a single task; larger ones require a distributed aggregation per iteration.
    """
    if max_stddevs < 1:
        raise ValueError(
            "A limit below one standard deviation could remove every trial."
        )
    df = checkpoint_df(
        trial_means.select("trial_id", *COHORT_METRIC_KEYS, "trial_mean")
    )
    if not has_skewed_group(df, COHORT_METRIC_KEYS, max_group_rows):
        return _clip_in_tasks(df, max_stddevs)
    group_sizes = df.groupBy(COHORT_METRIC_KEYS).agg(F.count("*").alias("trials"))
    sized_df = checkpoint_df(join_groups(df, group_sizes, COHORT_METRIC_KEYS))
    is_skewed = F.col("trials") > max_group_rows
    small_group_means = _clip_in_tasks(sized_df.where(~is_skewed), max_stddevs)
    return reduce(
        DataFrame.unionByName,
        _clip_distributed(sized_df.where(is_skewed), max_stddevs),
        small_group_means,
    )


def _clip_in_tasks(df: DataFrame, max_stddevs: float) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple[int, int, float]:
        iterations = 0
        while len(values) > 1:
            is_outlier = (
                np.abs(values - values.mean()) - max_stddevs * values.std(ddof=1)
                > TOLERANCE
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            iterations = iterations + 1
        return len(values), iterations, values.mean()

    @F.arrow_udf(from_arrow_type(_CLIP_RESULT_TYPE))
    def clip_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [sigma_clip(group.values.to_numpy()) for group in groups], _CLIP_RESULT_TYPE
        )

    return (
        df.groupBy(COHORT_METRIC_KEYS)
        .agg(F.count("*").alias("trials"), F.collect_list("trial_mean").alias("values"))
        .withColumn("clipped", clip_groups("values"))
        .select(*COHORT_METRIC_KEYS, "trials", "clipped.*")
    )


def _clip_distributed(df: DataFrame, max_stddevs: float) -> Iterator[DataFrame]:
    """After each iteration, yield the groups that have no remaining outliers."""

    def is_outlier(col_name: str) -> Column:
        excess = F.abs(F.col(col_name) - F.col("robust_mean")) - max_stddevs * F.col(
            "sd"
        )
        return (F.nanvl(excess, F.lit(0.0)) > TOLERANCE).eqNullSafe(True)

    group_keys = [*COHORT_METRIC_KEYS, "trials"]
    has_outliers = is_outlier("lowest") | is_outlier("highest")
    for iteration in itertools.count():
        group_stats = checkpoint_df(
            df.groupBy(group_keys).agg(
                F.count("*").alias("kept"),
                F.lit(iteration).alias("rounds"),
                F.avg("trial_mean").alias("robust_mean"),
                F.stddev_samp("trial_mean").alias("sd"),
                F.min("trial_mean").alias("lowest"),
                F.max("trial_mean").alias("highest"),
            )
        )
        yield group_stats.where(~has_outliers).select(
            *group_keys, *_CLIP_RESULT_TYPE.names
        )
        unconverged_groups = group_stats.where(has_outliers)
        if unconverged_groups.isEmpty():
            return
        inliers_df = join_groups(df, unconverged_groups, group_keys).where(
            ~is_outlier("trial_mean")
        )
        df = checkpoint_df(inliers_df.select(df.columns))
