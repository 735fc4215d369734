"""Approximate k-nearest-neighbour search over soil profiles, avoiding an all-pairs comparison.

Each crop's trials are sorted along a Z-order curve, which mostly preserves locality, and split into
equal-sized blocks that are searched exhaustively. Several randomly rotated and shifted curves
recover neighbours separated by a block boundary (Zhang, Li and Jestes, 2012). The cost is linear
in the number of trials, even when profiles are dense or duplicated.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.learning.soil import SOIL_FEATURES, SoilProfiles
from fieldbrief.operators.readings import get_trial_crops
from fieldbrief.operators.skew import MAX_GROUP_ROWS, number_rows

_AXIS_BITS = 40


def find_nearest_neighbours(
    profiles: SoilProfiles,
    trials: DataFrame,
    k: int = 5,
    num_curves: int = 5,
    block_size: int = 512,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return up to ``k`` nearest trials of the same crop for each trial, with exact distances.

    The search is exact for crops with at most ``block_size`` trials. For larger crops the defaults
    give about 98% recall, which improves with a higher ``num_curves``.
    """

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("trial_id")
        trial_ids = block["trial_id"].to_numpy()
        features = (block[name].to_numpy() for name in SOIL_FEATURES)
        squared_distances = sum(
            np.subtract.outer(feature, feature) ** 2 for feature in features
        )
        np.fill_diagonal(squared_distances, np.inf)
        num_neighbours = min(k, len(trial_ids) - 1)
        nearest_indices = np.argpartition(
            squared_distances, num_neighbours - 1, axis=1
        )[:, :num_neighbours]
        distances = np.sqrt(
            np.take_along_axis(squared_distances, nearest_indices, axis=1)
        )
        return pa.table(
            [
                trial_ids.repeat(num_neighbours),
                trial_ids[nearest_indices].ravel(),
                distances.ravel(),
            ],
            names=["trial_id", "peer_trial_id", "distance"],
        )

    # Upper bound on the distance of any standardized profile from the origin.
    radius = math.sqrt(len(SOIL_FEATURES) * profiles.count) + 1
    keyed_df = (
        profiles.rows.join(get_trial_crops(trials), "trial_id")
        .withColumn("curve", F.explode(F.sequence(F.lit(0), F.lit(num_curves - 1))))
        .withColumn("place", _z_order_key(num_curves, radius))
    )
    partition_keys = ["crop", "curve"]
    ranked_df = number_rows(
        keyed_df,
        partition_keys,
        ["place", "trial_id"],
        "rank",
        split_groups=profiles.count > max_group_rows,
    )
    # Overlap consecutive blocks by k trials so that a short final block has enough candidates.
    block_range = (
        F.floor((F.col("rank") - 1 + offset) / block_size) for offset in (0, k)
    )
    sorted_candidates = F.sort_array(
        F.collect_set(F.struct("distance", "peer_trial_id"))
    )
    return (
        ranked_df.select(
            *partition_keys,
            "trial_id",
            *SOIL_FEATURES,
            F.explode(F.sequence(*block_range)).alias("block")
        )
        .groupBy(*partition_keys, "block")
        .applyInArrow(
            search_block, "trial_id bigint, peer_trial_id bigint, distance double"
        )
        .groupBy("trial_id")
        .agg(F.slice(sorted_candidates, 1, k).alias("found"))
        .select("trial_id", F.posexplode("found").alias("index", "peer"))
        .selectExpr(
            "trial_id", "index + 1 AS peer_no", "peer.peer_trial_id", "peer.distance"
        )
    )


def _z_order_key(num_curves: int, radius: float) -> Column:
    """Build a binary Z-order sort key for the row's ``curve``; points must be within ``radius`` of the origin."""
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(
        rng.normal(size=(num_curves, len(SOIL_FEATURES), len(SOIL_FEATURES)))
    )[0]
    shifts = rng.uniform(0.25, 0.75, size=(num_curves, len(SOIL_FEATURES)))

    @F.arrow_udf("binary")
    def interleave_bits(curve_ids: pa.Array, features: pa.Array) -> pa.Array:
        curve_indices = curve_ids.to_numpy()
        points = np.column_stack(
            [features.field(name).to_numpy() for name in SOIL_FEATURES]
        )
        unit_coords = (
            np.einsum("nij,nj->ni", rotations[curve_indices], points) / (4 * radius)
            + shifts[curve_indices]
        )
        grid_coords = (unit_coords * 2**_AXIS_BITS).astype(">u8")
        bits = np.unpackbits(grid_coords[..., None].view(np.uint8), axis=2)[
            ..., -_AXIS_BITS:
        ]
        keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
        return pa.array([key.tobytes() for key in keys], pa.binary())

    return interleave_bits("curve", F.struct(*SOIL_FEATURES))
