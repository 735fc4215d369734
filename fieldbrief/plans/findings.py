"""Jobs that compute the findings for each of the nine report pages."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fieldbrief import domain
from fieldbrief.operators import findings, prompts
from fieldbrief.operators.benchmarks import nitrogen_benchmarks
from fieldbrief.plans.standings import limiting_factor
from fieldbrief.plans.treatments import nutrient_totals
from fieldbrief.session import checkpoint_df, run_concurrently
from fieldbrief.sources.tables import Source, TrialData


def trial_setup_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the nitrogen reduction on the setup page with the regional benchmark."""
    data = TrialData(spark, source)
    return findings.trial_setup(data.page_records, data.trials)


def soil_fertility_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare soil fertility with the saved regional averages and identify the weakest nutrient."""
    data = TrialData(spark, source)
    return findings.analyze_soil_fertility(
        data.page_records, data.trials, data.comparative_files
    )


def tissue_status_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tissue nutrient's sufficiency band and gap from the regional average."""
    data = TrialData(spark, source)
    return findings.analyze_tissue_status(
        data.page_records, data.trials, data.metric_catalog
    )


def fertilizer_program_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fertilizer program with the region's and check whether only nitrogen varies."""
    data = TrialData(spark, source)
    return findings.analyze_fertilizer_program(
        data.page_records, data.trials, data.regimes
    )


def soil_replicate_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trial's soil replicate mean and spread, and compare with the saved averages."""
    data = TrialData(spark, source)
    files = data.comparative_files
    return findings.analyze_soil_replicates(
        data.page_records, data.trials, files, data.regimes
    )


def soil_replicate_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trial's soil variability and deviation from its peers, as percentages."""
    data = TrialData(spark, source)
    return findings.analyze_soil_spread(data.page_records, data.trials, data.regimes)


def stand_count_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each trial's stand uniformity and its gaps from the target, region and control."""
    data = TrialData(spark, source)
    return findings.analyze_stand_count(data.page_records, data.trials, data.regimes)


def early_vigor_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the arm with the highest early vigor and its margins over the region and control."""
    data = TrialData(spark, source)
    return findings.analyze_early_vigor(data.page_records, data.trials, data.regimes)


def tissue_treatment_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare tissue N and P across a trial's arms and against its region."""
    data = TrialData(spark, source)
    return findings.analyze_tissue_treatment(
        data.page_records, data.trials, data.regimes
    )


def harvest_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each arm's yield and moisture with the trial and regional controls."""
    data = TrialData(spark, source)
    return findings.analyze_harvest(data.page_records, data.trials, data.regimes)


def page_findings(
    spark: SparkSession, source: Source, plot_benchmark: bool = False
) -> DataFrame:
    """Combine the relevant analyses into one JSON object per trial and page, for use in prompts.

    If ``plot_benchmark`` is set, the regional nitrogen reduction is computed from the plot table.
    """
    data = TrialData(spark, source)
    n_benchmarks = nitrogen_benchmarks(data.plots) if plot_benchmark else None

    def bind_job(
        job: Callable[[SparkSession, Source], DataFrame],
    ) -> Callable[[], DataFrame]:
        return partial(job, spark, source)

    analyze_strategy = partial(
        findings.trial_setup, data.page_records, data.trials, n_benchmarks
    )
    harvest = harvest_findings(spark, source)
    analyses = {
        "nitrogen_strategy": (
            analyze_strategy,
            [domain.SETUP_PAGE, domain.TISSUE_PAGE],
        ),
        "fertility": (bind_job(soil_fertility_findings), [domain.SOIL_PAGE]),
        "tissue": (bind_job(tissue_status_findings), [domain.TISSUE_PAGE]),
        "program": (bind_job(fertilizer_program_findings), [domain.FERTILIZER_PAGE]),
        "sources_and_timings": (bind_job(nutrient_totals), [domain.FERTILIZER_PAGE]),
        "replicates": (
            bind_job(soil_replicate_findings),
            [domain.SOIL_REPLICATES_PAGE],
        ),
        "stand": (bind_job(stand_count_findings), [domain.STAND_PAGE]),
        "limiting_factor": (
            bind_job(limiting_factor),
            [domain.SOIL_PAGE, domain.STAND_PAGE],
        ),
        "vigor": (bind_job(early_vigor_findings), [domain.FRESH_WEIGHT_PAGE]),
        "tissue_by_arm": (
            bind_job(tissue_treatment_findings),
            [domain.TISSUE_BY_ARM_PAGE],
        ),
        "arms": (lambda: harvest, [domain.HARVEST_PAGE]),
        "spread": (partial(findings.harvest_spread, harvest), [domain.HARVEST_PAGE]),
    }

    def run_analysis(name: str) -> DataFrame:
        analyze, pages = analyses[name]
        return checkpoint_df(prompts.serialize_analysis(analyze(), name, pages))

    analysis_dfs = run_concurrently(spark, run_analysis, list(analyses))
    return prompts.findings_json(reduce(DataFrame.unionByName, analysis_dfs))
