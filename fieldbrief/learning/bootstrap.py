"""Confidence intervals by redrawing whole trials with replacement."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.functions.numeric import snap_to_zero
from fieldbrief.operators.readings import get_trial_crops
from fieldbrief.operators.skew import join_groups
from fieldbrief.session import checkpoint_df

_PRODUCT_CROP_KEYS = ["product", "crop"]


def bootstrap_lift(
    margins: DataFrame,
    trials: DataFrame,
    redraws: int = 1_000,
    confidence: float = 0.95,
    shard_trials: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """The mean margin of each product on each crop, with its percentile bootstrap interval.

    A product's trials are dealt into shards of about ``shard_trials``. In each redraw, one seeded
    multinomial says how many of the draws fall into each shard, and the shard makes that many. This
    is the exact bootstrap over all trials for any shard size, and reruns agree.
    """

    @F.arrow_udf("array<double>")
    def redrawn_sums(shards: pa.Array, places: pa.Array) -> pa.Array:
        sums = []
        for shard, (start, total, group_seed) in zip(shards, places.to_pylist()):
            values = shard.values.to_numpy()
            group_seed = group_seed % 2**64
            counts = count_draws_below(start + len(values), total, redraws, group_seed)
            counts -= count_draws_below(start, total, redraws, group_seed)
            drawn = np.random.default_rng([group_seed, 1, start]).choice(
                values, counts.sum()
            )
            sums.append(np.bincount(np.arange(redraws).repeat(counts), drawn, redraws))
        return pa.array(sums, pa.list_(pa.float64()))

    observed = checkpoint_df(
        margins.join(get_trial_crops(trials), "trial_id").select(
            *_PRODUCT_CROP_KEYS, "trial_id", "margin"
        )
    )
    sizes = observed.groupBy(_PRODUCT_CROP_KEYS).agg(F.count("*").alias("trials"))
    group = [*_PRODUCT_CROP_KEYS, "trials"]
    shard = F.pmod(F.xxhash64("trial_id"), F.ceil(F.col("trials") / shard_trials))
    in_trial_order = F.sort_array(F.collect_list(F.struct("trial_id", "margin")))
    shards = checkpoint_df(
        join_groups(observed, sizes, _PRODUCT_CROP_KEYS)
        .groupBy(*group, shard.alias("shard"))
        .agg(in_trial_order["margin"].alias("margins"), F.sum("margin").alias("total"))
    )
    start = F.sum("size").over(Window.partitionBy(group).orderBy("shard")) - F.col(
        "size"
    )
    starts = shards.selectExpr(*group, "shard", "size(margins) AS size").withColumn(
        "start", start
    )

    place = F.array("start", "trials", F.xxhash64(*_PRODUCT_CROP_KEYS, F.lit(seed)))
    sums = redrawn_sums("margins", place)
    tail = (1 - confidence) / 2
    return (
        shards.join(starts, [*group, "shard"])
        .select(*group, "total", F.posexplode(sums).alias("redraw", "drawn"))
        .groupBy(*group, "redraw")
        .agg(
            F.expr("sum(total) / trials AS observed"),
            F.expr("sum(drawn) / trials AS redrawn"),
        )
        .groupBy(group)
        .agg(
            snap_to_zero(F.min("observed")).alias("mean_margin"),
            F.percentile("redrawn", tail).alias("ci_low"),
            F.percentile("redrawn", 1 - tail).alias("ci_high"),
        )
    )


def count_draws_below(place: int, total: int, redraws: int, seed: int) -> np.ndarray:
    """For each redraw, how many of ``total`` draws from as many places fall before ``place``.

    The draws are split between halves of the places again and again, by binomials that are seeded
    by the halves. All shards therefore see the same multinomial without exchanging anything.
    """
    low, high = 0, total
    below = np.zeros(redraws, np.int64)
    within = np.full(redraws, total)
    while low < place < high:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, 0, low, high])
        left = random.binomial(within, (middle - low) / (high - low))
        if place < middle:
            high, within = middle, left
        else:
            low = middle
            below = below + left
            within = within - left
    return below + within if place == high else below
