"""Tests for the statistical models against brute-force NumPy reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from fieldbrief.learning.effects import estimate_adjusted_effects
from fieldbrief.learning.forecast import YieldForecast, prepare_forecast_inputs
from fieldbrief.learning.neighbours import find_nearest_neighbours
from fieldbrief.learning.regression import YIELD_PREDICTORS
from fieldbrief.learning.robust import compute_sigma_clipped_means
from fieldbrief.learning.soil import SOIL_KEYS, build_soil_profiles
from fieldbrief.operators.readings import arm_means, compute_cohort_trial_means
from fieldbrief.plans import learning
from fieldbrief.plans.sql import sql_for
from fieldbrief.sources.store import StoredTable
from fieldbrief.sources.tables import TrialData
from tests.builders import REGIMES, build_dataframe, plot, record, trial
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql

parametrize_networks = pytest.mark.parametrize(
    "network", ["typical_source", "awkward_source"]
)


def table(source: str, query_name: str, where_clause: str = "") -> pd.DataFrame:
    """Run the named SQL query and join each trial's registered crop as ``trial_crop``."""
    crops_subquery = "(SELECT trial_id, crop AS trial_crop FROM trials)"
    query = f"SELECT * FROM ({sql_for(query_name)}) LEFT JOIN {crops_subquery} USING (trial_id) {where_clause}"
    return run_sql(query, source).to_pandas()


def load_standardized_soils(source: str) -> pd.DataFrame:
    entries = table(source, "record_entries", "WHERE page = 3")
    soils = entries.pivot(index="trial_id", columns="record_key", values="number")
    soils = soils[list(SOIL_KEYS.values())].dropna()
    return ((soils - soils.mean()) / soils.std(ddof=0)).fillna(0)


def make_soil_record(trial_id: int, *values: float) -> dict:
    return record(trial_id, 3, dict(zip(SOIL_KEYS.values(), values)))


@pytest.mark.parametrize("max_group_rows", [1_000, 10])
def test_sigma_clipping_iterates_until_convergence(spark, source_of, max_group_rows):
    yields = [200 + n % 5 for n in range(40)] + [300, 1_000, 10_000]
    trials = [trial(n) for n in range(len(yields))] + [trial(99, "IA")]
    plots = [plot(n, grain=grain, stand=5) for n, grain in enumerate(yields)] + [
        plot(99, grain=1)
    ]
    data = TrialData(spark, source_of(plots=plots, trials=trials))
    clipped_df = compute_sigma_clipped_means(
        compute_cohort_trial_means(data.plots, data.trials), 3, max_group_rows
    )
    assert ("MN", "Corn", "yield", 43, 40, 3, 202.0) in collect_rows(clipped_df)
    assert_matches_sql(clipped_df, sql_for("robust_regional_benchmarks"), data.source)


@parametrize_networks
def test_adjusted_effects_match_least_squares_solution(spark, request, network):
    source = request.getfixturevalue(network)
    expected = []
    for crop, arms in table(source, "arm_means", "WHERE metric = 'yield'").groupby(
        "trial_crop"
    ):
        treatment = arms["product"] + "|" + arms["regime"]
        is_connected = treatment == "NTC|full"
        for _ in set(treatment):
            shares_trial = arms["trial_id"].isin(arms["trial_id"][is_connected])
            is_connected = treatment.isin(treatment[shares_trial])
        if is_connected.any():
            dummies = pd.get_dummies(treatment[is_connected]).drop(columns="NTC|full")
            design = np.hstack(
                [dummies, pd.get_dummies(arms["trial_id"][is_connected])]
            ).astype(float)
            effects = dict(
                zip(dummies, np.linalg.lstsq(design, arms["arm_mean"][is_connected])[0])
            )
            for name, count in treatment[is_connected].value_counts().items():
                expected.append((crop, *name.split("|"), count, effects.get(name, 0.0)))
    assert_rows_equal(learning.adjusted_product_effects(spark, source), expected)


@pytest.mark.parametrize("max_task_rows", [1_000, 2])
def test_effects_span_connected_trials_regardless_of_baseline_yield(max_task_rows):
    yields = {
        1: {"NTC": 100, "A": 103},
        2: {"A": 900, "B": 904},
        3: {"C": 1, "D": 2},
        4: {"A": 5},
    }
    plots = [
        plot(n, name, grain=grain) for n in yields for name, grain in yields[n].items()
    ]
    trials_df = build_dataframe(
        "trials", [trial(1), trial(2), trial(3), trial(4, crop="Wheat")]
    )
    arms_df = arm_means(build_dataframe("plots", plots), REGIMES, ["yield"])
    assert_rows_equal(
        estimate_adjusted_effects(arms_df, trials_df, max_task_rows).select(
            "product", "trials", "effect"
        ),
        [("NTC", 1, 0), ("A", 2, 3), ("B", 1, 7)],
    )


@parametrize_networks
def test_response_curves_match_polynomial_fit(spark, request, network):
    source = request.getfixturevalue(network)
    readings = table(
        source, "plot_readings", "WHERE product = 'NTC' AND state || crop NOT NULL"
    )
    keys = ["state", "crop", "trial_id", "plot_id"]
    wide = readings.pivot(index=keys, columns="metric", values="reading")[
        ["n_rate", "yield"]
    ]
    expected = []
    for cohort, plots in wide.dropna().reset_index().groupby(["state", "crop"]):
        rate = plots["n_rate"]
        if plots["trial_id"].nunique() >= 5 and rate.nunique() >= 3:
            c, b, a = np.polyfit(rate - rate.mean(), plots["yield"], 2)
            expected.append(
                (*cohort, len(plots), rate.mean(), a, b, c, 1600 * c - 40 * b)
            )
    assert expected
    assert_rows_equal(learning.nitrogen_response_curves(spark, source), expected)


@parametrize_networks
def test_yield_coefficients_match_standardized_regression(spark, request, network):
    source = request.getfixturevalue(network)
    expected = []
    for crop, means in table(source, "trial_means").groupby("trial_crop"):
        wide = means.pivot(index="trial_id", columns="metric", values="trial_mean")
        wide = wide.reindex(columns=[*YIELD_PREDICTORS, "yield"]).dropna()
        if len(wide) >= 12:
            z_scores = ((wide - wide.mean()) / wide.std(ddof=0)).to_numpy()
            coefficients, (residual,), *_ = np.linalg.lstsq(
                z_scores[:, :-1], z_scores[:, -1]
            )
            for name, coefficient in zip(YIELD_PREDICTORS, coefficients):
                expected.append(
                    (crop, name, len(wide), coefficient, 1 - residual / len(wide))
                )
    assert expected
    assert_rows_equal(learning.yield_drivers(spark, source), expected)


def test_rank_deficient_crops_produce_no_coefficients(spark, source_of):
    rng = np.random.default_rng(1)
    crops = ["sound", "constant", "collinear"] * 15
    plots = []
    for trial_id, crop in enumerate(crops):
        values = dict(zip([*YIELD_PREDICTORS, "grain"], rng.uniform(1, 9, 7)))
        stand_by_crop = {
            "constant": 0.1,
            "collinear": 3 * values["n_rate"] - values["tissue_n"],
        }
        plots.append(
            plot(
                trial_id,
                **{**values, "stand": stand_by_crop.get(crop, values["stand"])},
            )
        )
    source = source_of(
        plots=plots, trials=[trial(n, crop=crop) for n, crop in enumerate(crops)]
    )
    assert set(collect_rows(learning.yield_drivers(spark, source), "crop")) == {
        ("sound",)
    }


def validate_and_compute_recall(neighbours_df: DataFrame, source: str) -> float:
    """Validate neighbour ranks and distances, and return recall against the exact five nearest."""
    soils = load_standardized_soils(source)
    crops = dict(collect_rows(run_sql("SELECT trial_id, crop FROM trials", source)))
    neighbours_by_trial = defaultdict(list)
    for trial_id, *neighbour in sorted(collect_rows(neighbours_df)):
        neighbours_by_trial[trial_id].append(neighbour)

    hits = []
    for _, crop_soils in soils.groupby(soils.index.map(crops)):
        points, index_by_id = crop_soils.to_numpy(), {
            key: i for i, key in enumerate(crop_soils.index)
        }
        k = min(5, len(points) - 1)
        for trial_id in index_by_id if k else ():
            exact_distances = np.linalg.norm(
                points - points[index_by_id[trial_id]], axis=1
            )
            ranks, neighbour_ids, distances = zip(*neighbours_by_trial.pop(trial_id))
            assert (
                ranks == tuple(range(1, k + 1))
                and len({trial_id, *neighbour_ids}) == k + 1
            )
            assert list(zip(distances, neighbour_ids)) == sorted(
                zip(distances, neighbour_ids)
            )
            assert np.allclose(
                distances,
                exact_distances[
                    [index_by_id[neighbour] for neighbour in neighbour_ids]
                ],
            )
            hits.extend(
                np.array(distances) <= np.partition(exact_distances, k)[k] + 1e-9
            )
    assert not neighbours_by_trial
    return np.mean(hits)


def test_neighbours_are_exact_for_small_crops(spark, awkward_source):
    neighbours_df = learning.similar_trials(spark, awkward_source)
    assert validate_and_compute_recall(neighbours_df, awkward_source) == 1


def test_neighbours_have_high_recall_for_large_crops(spark, large_source):
    neighbours_df = learning.similar_trials(spark, large_source)
    assert validate_and_compute_recall(neighbours_df, large_source) > 0.98


def test_neighbours_are_robust_to_duplicate_points_and_an_extreme_outlier(
    spark, source_of
):
    rng = np.random.default_rng(2)
    soils = [*rng.normal(size=(2_048, 5)), *np.zeros((1_024, 5)), np.full(5, 1e6)]
    records = [make_soil_record(n, *soil) for n, soil in enumerate(soils)]
    data = TrialData(
        spark, source_of(page_records=records, trials=map(trial, range(len(soils))))
    )
    neighbours_df = find_nearest_neighbours(
        build_soil_profiles(data.page_records), data.trials, max_group_rows=100
    )
    assert validate_and_compute_recall(neighbours_df, data.source) > 0.97


def test_soil_clusters_are_deterministic_compact_and_converged(spark, large_source):
    clusters_df = learning.soil_peer_groups(spark, large_source)
    assert_rows_equal(
        learning.soil_peer_groups(spark, large_source), collect_rows(clusters_df)
    )

    soils = load_standardized_soils(large_source)
    assignments = clusters_df.toPandas().set_index("trial_id").loc[soils.index]
    centroids = soils.groupby(assignments["group_id"]).mean()
    assert len(centroids) == 6
    assert all(
        members.index.min() == group_id
        for group_id, members in assignments.groupby("group_id")
    )
    assigned_distances = np.linalg.norm(
        soils.values - centroids.loc[assignments["group_id"]].values, axis=1
    )
    min_distances = np.linalg.norm(
        soils.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.allclose(assignments["distance"], assigned_distances)
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.997
    assert (assigned_distances**2).sum() <= 0.3 * (soils.values**2).sum()


def test_identical_soil_profiles_share_a_cluster(spark, source_of):
    records = [make_soil_record(n, n % 2, 1, 1, 1, 1) for n in range(3, 9)] + [
        make_soil_record(1, 1, 1)
    ]
    clusters_df = learning.soil_peer_groups(spark, source_of(page_records=records))
    assert_rows_equal(clusters_df, [(n, 4 - n % 2, 0) for n in range(3, 9)])


def test_forecast_beats_crop_mean_baseline_on_held_out_trials(
    spark, large_source, output
):
    predictions = learning.predict_plot_yield(spark, large_source, output).toPandas()
    crops = dict(
        collect_rows(
            run_sql("SELECT plot__id, protocol__crop FROM plots", large_source)
        )
    )
    assert sorted(predictions["plot_id"]) == sorted(crops)
    assert np.isfinite(predictions["predicted_yield"]).all()

    predictions["crop"] = predictions["plot_id"].map(crops)
    harvested = predictions.dropna(subset="actual_yield")
    train = harvested[~harvested["held_out"]]
    holdout = harvested[harvested["held_out"]]
    crop_mean = holdout["crop"].map(train.groupby("crop")["actual_yield"].mean())
    estimates = (
        holdout["predicted_yield"],
        crop_mean.fillna(train["actual_yield"].mean()),
    )
    model_rmse, baseline_rmse = (
        ((y_pred - holdout["actual_yield"]) ** 2).mean() ** 0.5 for y_pred in estimates
    )
    assert model_rmse <= 0.8 * baseline_rmse
    assert StoredTable(
        spark, f"{output}/errors"
    ).read().first().model_rmse == pytest.approx(model_rmse)


def test_held_out_yields_do_not_leak_into_forecast(spark, output):
    training_plots = [
        plot(n, grain=150 + 10 * n, tissue_k=1 + n / 10) for n in (1, 2, 3, 4, 6, 7)
    ]
    edge_case_plot = plot(
        10, "New", None, None, "Rye", tissue_k=math.inf, stand=1e300, grain=math.nan
    )

    def fit_and_predict(held_out_yield: float) -> list[tuple]:
        held_out_plot = plot(
            5, grain=held_out_yield, moisture=held_out_yield, tissue_k=1.5
        )
        inputs_df = prepare_forecast_inputs(
            build_dataframe("plots", [*training_plots, edge_case_plot, held_out_plot])
        )
        YieldForecast.fit(inputs_df).save(output)
        scored_df = YieldForecast.load(spark, output).predict(inputs_df)
        return collect_rows(scored_df, "trial_id", "predicted_yield")

    predictions = fit_and_predict(1.0)
    assert_rows_equal(fit_and_predict(9_999.0), predictions)
    assert dict(predictions)[5] == pytest.approx(200, abs=1) and math.isfinite(
        dict(predictions)[10]
    )


@pytest.mark.parametrize("grain", [0.0, 200.0])
def test_single_training_plot_gives_constant_forecast(spark, source_of, grain):
    source = source_of(plots=[plot(1, grain=grain), plot(5, crop=None, stand=3)])
    assert (
        collect_rows(learning.predict_plot_yield(spark, source), "predicted_yield")
        == [(grain,)] * 2
    )


def test_forecast_is_null_without_training_labels(spark, source_of):
    source = source_of(plots=[plot(1), plot(5, grain=200)])
    assert (
        collect_rows(learning.predict_plot_yield(spark, source), "predicted_yield")
        == [(None,)] * 2
    )
