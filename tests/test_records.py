"""Tests for extracting facts from page records and deriving findings from them."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import FULL_RATE_FIELD, REPORT_PAGES
from fieldbrief.domain import REPLICATE_PREFIX as REPLICATE
from fieldbrief.operators import skew
from fieldbrief.operators.pivot import pivot_records, pivot_wide
from fieldbrief.operators.records import extract_page_facts
from fieldbrief.plans import findings, pages, records, treatments
from fieldbrief.plans.sql import sql_for
from fieldbrief.sources.store import StoredTable
from fieldbrief.sources.tables import TrialData
from tests.builders import (
    REGIMES,
    make_application,
    make_config_files,
    build_dataframe,
    plot,
    record,
    trial,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.mark.parametrize("spellings", ["regimes", "regime_aliases"])
def test_record_keys_are_parsed_into_arm_replicate_and_metric(
    spark, source_of, spellings
):
    regimes = getattr(TrialData(spark, source_of()), spellings)
    expected = {
        "NTC: 100%N": ("NTC", "full", None, "stand"),
        "A_1: 100%N_-BMP_Percent_Diff": ("A_1", "reduced", None, "Percent_Diff"),
        "A: 100%N_-BMPx": ("A", "full", None, "-BMPx"),
        "A: N Reduced_yeild": ("A", "reduced", None, "yield"),
        f"{REPLICATE}12_C_N_Ratio": (None, None, 12, "C_N_Ratio"),
        f"{REPLICATE}1_A: 100%N": (f"{REPLICATE}1_A", "full", None, "stand"),
    }
    plain_keys = ["A: Half N_yield", "A: 100%N_", ": 100%N", "C:N Ratio"]
    plain_keys += [f"{REPLICATE}01_ID", f"{REPLICATE}1_"]
    expected |= {key: (None, None, None, key) for key in plain_keys}
    facts_df = extract_page_facts(
        build_dataframe("page_records", [record(1, 7, dict.fromkeys(expected, 1))]),
        regimes,
    )
    parsed = collect_rows(
        facts_df, "record_key", "product", "regime", "replicate_no", "metric"
    )
    assert {row[0]: row[1:] for row in parsed} == expected


def test_missing_markers_are_distinguished_from_non_numeric_values():
    values = {"a": " 4.40", "b": " N/A", "c": None, "d": "", "e": "30,983 ", "f": True}
    facts_df = extract_page_facts(
        build_dataframe("page_records", [record(1, 4, values)]), REGIMES
    )
    assert_rows_equal(
        facts_df.select("parse_status", "value", "text_value"),
        [("number", 4.4, None), ("text", None, "30,983"), ("text", None, "true")]
        + [("missing", None, None)] * 3,
    )


def test_invalid_latest_version_supersedes_valid_older_version():
    versions = [record(1, 4, {"N%": 4}), record(1, 4, None)]
    assert extract_page_facts(
        build_dataframe("page_records", versions), REGIMES
    ).isEmpty()


def test_records_built_from_plots_round_trip_arm_means(spark, typical_source):
    pivoted_df = records.pivot_page_record(spark, typical_source)
    for row in pivoted_df.collect():
        assert "|".join(json.loads(row.record_json)) == row.record_keys

    records_df = pivoted_df.selectExpr(
        "1 AS record_id", "trial_id", "page", "record_json"
    )
    key_cols = ["trial_id", "product", "regime", "metric"]
    means_df = treatments.delta_vs_control(spark, typical_source)
    expected = collect_rows(
        means_df.filter("metric IN ('stand', 'yield', 'moisture')"),
        *key_cols,
        "arm_mean",
    )
    assert_rows_equal(
        extract_page_facts(records_df, REGIMES).select(*key_cols, "value"), expected
    )


def test_soil_replicate_mean_is_reconciled_with_reported_value(spark, source_of):
    levels = (58.1, 58.5, 63.9, 57.8)
    replicates = {
        f"{REPLICATE}{n}_Total_Nitrate_lbs": level for n, level in enumerate(levels, 1)
    }
    soil_records = [
        record(n, 6, {**replicates, f"{REPLICATE}1_ID": "0866"}) for n in (1, 2)
    ]
    soil_records += [
        record(1, 3, {"Nitrate (lbs)": 59.6}),
        record(2, 3, {"Nitrate (lbs)": 59.7}),
    ]
    source = source_of(page_records=soil_records, trials=[trial(1)])

    checks_df = records.reconcile_pages(spark, source)
    assert_rows_equal(
        checks_df,
        [(1, "nitrate", 59.6, 59.575, True), (2, "nitrate", 59.7, 59.575, False)],
    )
    findings_df = findings.soil_replicate_spread(spark, source)
    spreads_df = findings_df.select("replicates", "spread", "region_pct_gap")
    assert_rows_equal(spreads_df, [(4, 6.1, 0), (4, 6.1, None)])
    first_replicate_df = records.unpivot_replicates(spark, source).filter(
        "trial_id = 1 AND replicate_no = 1"
    )
    assert collect_rows(first_replicate_df, "replicate_id", "value") == [("0866", 58.1)]


def test_early_vigor_skips_arms_without_fresh_weight(spark, source_of):
    gains = {
        "NTC: 100%N": 0,
        "NTC: 100%N_-BMP": 14,
        "A: 100%N": 11,
        "A: 100%N_-BMP": 19,
    }
    page = {f"{arm}_Fresh_Weight_Diff_g": str(gain) for arm, gain in gains.items()}
    page |= {"A: 100%N_-BMP_Percent_Diff": "6", "B: 100%N_-BMP_Percent_Diff": "9"}
    source = source_of(page_records=[record(1, 9, page)], trials=[trial(1)])
    assert_rows_equal(
        findings.early_vigor_findings(spark, source), [(1, "A", "reduced", 19, 6, 0, 5)]
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_large_regime_alias_table_is_resolved_by_join(
    spark, awkward_source, output, monkeypatch, broadcast_bytes
):
    extra_aliases_df = spark.range(100_000).selectExpr("'100%N_v' || id", "'reduced'")
    TrialData(spark, awkward_source).regime_aliases.union(
        extra_aliases_df
    ).write.parquet(output)
    source = {"*": awkward_source, "regime_aliases": output}
    assert isinstance(TrialData(spark, source).regimes, DataFrame)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for job in (
        records.treatment_arms,
        records.ingest_page_facts,
        treatments.best_product_margin,
    ):
        assert_matches_sql(job(spark, source), sql_for(job.__name__), awkward_source)
    source["page_records"] = build_dataframe(
        "page_records", [record(1, 9, {"A: 100%N_v99999_x_y": 1})]
    )
    facts_df = records.ingest_page_facts(spark, source)
    assert collect_rows(facts_df, "regime", "metric") == [("reduced", "x_y")]


def test_facts_round_trip_through_records_for_all_report_pages(spark, typical_source):
    facts_df = extract_page_facts(
        TrialData(spark, typical_source).page_records, REGIMES
    )
    records_df = pivot_records(facts_df).selectExpr(
        "1 AS record_id", "trial_id", "page", "record_json"
    )
    key_cols = facts_df.drop(
        "record_key", "raw", "value", "text_value", "parse_status"
    ).columns
    text_value = F.when(F.count("value") == 0, F.min("text_value"))
    expected = collect_rows(facts_df.groupBy(key_cols).agg(F.avg("value"), text_value))
    assert {row[1] for row in expected} >= set(REPORT_PAGES)
    assert_rows_equal(
        extract_page_facts(records_df, REGIMES).select(
            *key_cols, "value", "text_value"
        ),
        expected,
    )


def test_pivot_normalizes_arm_labels_and_averages_duplicate_keys():
    page = {
        "A: 100%N_yeild": 200,
        "A: N 100%_yield": "210",
        "B: 100%N_-BMP_note": ' "wet" ',
    }
    page |= {f"{REPLICATE}2_pH": 6, "OM": "N/A"}
    facts_df = extract_page_facts(
        build_dataframe("page_records", [record(1, 16, page)]), REGIMES
    )
    assert json.loads(pivot_records(facts_df).first().record_json) == {
        "A: N 100%_yield": 205,
        "B: N Reduced_note": '"wet"',
        f"{REPLICATE}2_pH": 6,
        "OM": None,
    }
    columns = {"grain": (16, "yield"), "ph": (16, "pH"), "soil_ph": (3, "pH")}
    wide_df = pivot_wide(facts_df, ["product"], columns)
    assert_rows_equal(
        wide_df,
        [("A", 205, None, None), ("B", None, None, None), (None, None, 6, None)],
    )
    with pytest.raises(ValueError, match="same page and metric"):
        pivot_wide(facts_df, ["product"], {"a": (3, "pH"), "b": (3, "pH")})


def test_built_records_cover_all_report_pages_and_can_be_summarized(
    spark, source_of, output
):
    setup = {"experiment__name": "007", FULL_RATE_FIELD: 170.0}
    plots = [
        plot(
            1,
            plot__block=1,
            soil_nitrate=10,
            fresh_weight=200,
            tissue_n=4,
            stand=3e4,
            **setup,
        ),
        plot(
            1, plot__block=2, soil_nitrate=20, fresh_weight=200, tissue_n=float("nan")
        ),
        plot(
            1,
            "A",
            "reduced",
            plot__block=1,
            soil_nitrate=45,
            fresh_weight=210,
            grain=0.1,
        ),
        plot(1, "A", "unknown label", plot__block=3, soil_nitrate=99),
    ]
    applications = [make_application(1, "NTC", "full", "Urea", "N", 160)]
    applications += [make_application(1, "A", "reduced", "Urea", "N", 120)]
    source = source_of(
        plots=plots,
        fertilizer_applications=applications,
        config_files=make_config_files(3),
    )
    entries_df = records.build_page_records(spark, source, output)
    assert (1, 1, "experiment__name", None, "007") in collect_rows(entries_df)

    def expected_totals(arm: str, nitrogen: float, percent_diff: float) -> dict:
        levels = {
            f"{nutrient}_Total_lb_ac": nitrogen * (nutrient == "N")
            for nutrient in "NPKS"
        }
        levels |= {"N_Diff_from_Full": nitrogen - 160, "N_Percent_Diff": percent_diff}
        return {f"{arm}_{key}": level for key, level in levels.items()}

    first_run_rows = StoredTable(spark, output).read().collect()
    assert {row.page: json.loads(row.record_json) for row in first_run_rows} == {
        1: {**setup, "location__state": "MN", "protocol__crop": "Corn"},
        3: {"Nitrate (lbs)": 30},
        4: {"N%": 4},
        5: {
            **expected_totals("NTC: 100%N", 160, 0),
            **expected_totals("A: 100%N -BMP", 120, -25),
            "Max_Urea_N_lb_ac_applied": 160,
            "Min_Urea_N_lb_ac_applied": 120,
            "Urea_N_lb_ac_Reduction": -40,
        },
        6: {
            f"{REPLICATE}1_Total_Nitrate_lbs": 27.5,
            f"{REPLICATE}2_Total_Nitrate_lbs": 20,
        },
        7: {"NTC: 100%N": 30_000},
        9: {
            "NTC: 100%N_Fresh_Weight_Diff_g": 0,
            "NTC: 100%N_Percent_Diff": 0,
            "A: 100%N -BMP_Fresh_Weight_Diff_g": 10,
            "A: 100%N -BMP_Percent_Diff": 5,
        },
        10: {"NTC: 100%N_N_Percent": 4, "N_Site_Average": 4},
        16: {"A: N Reduced_yield": 0.1},
    }

    records.build_page_records(
        spark, source_of(plots=[plot(2, soil_nitrate=5)]), output
    )
    summaries_df = pages.summarize_pages(
        spark, {"*": source, "page_records": f"stored:{output}"}
    )
    statuses_df = summaries_df.select("trial_id", "page", "status")
    assert_rows_equal(statuses_df, [(2, 1, "bad_config"), (2, 3, "ok")])
    assert min(collect_rows(summaries_df, "record_id")) > (
        max(row.record_id for row in first_run_rows),
    )


def test_arm_aliases_across_pages_resolve_to_one_row(spark, source_of):
    contents = {
        5: {
            "A: 100%N -BMP_N_Total_lb_ac": 130,
            "A: 100%N -BMP_N_Diff_from_Full": 1e-12,
        },
        7: {"A: 100%N -BMP": " 31000", "B: 100%N": "31,000"},
        16: {"A: N Reduced_yeild": 200, "A: 100%N_-BMP_yield": 203, "A: N Reduced": 5},
    }
    source = source_of(page_records=[record(1, *page) for page in contents.items()])
    results_df = records.arm_results_sheet(spark, source)
    assert_rows_equal(
        results_df.select(
            "product", "regime", "n_total", "n_diff", "stand", "grain_yield", "moisture"
        ),
        [("A", "reduced", 130, 0, 31_000, 201.5, None), ("B", "full", *[None] * 5)],
    )
    arms_df = records.treatment_arms(spark, source)
    assert_rows_equal(
        arms_df, [(1, "A", "reduced", False, 3, 5, 3), (1, "B", "full", False, 1, 7, 1)]
    )
