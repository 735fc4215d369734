"""Jobs that parse, reshape and validate report page records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import ARM_KEYS, TRIAL_PAGE_KEYS
from fieldbrief.operators import briefing, page_building, pivot, ratings, records
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.store import StoredTable
from fieldbrief.sources.tables import Source, TrialData, read_table

# A DataFrame of rating bands or its location; see :class:`fieldbrief.operators.ratings.Band`.
Scale = DataFrame | str


def ingest_page_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the current records into one typed fact per key, with its arm or replicate."""
    return _load_facts(TrialData(spark, source)).drop("raw")


def unpivot_treatments(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the record keys into one row per treatment arm and metric."""
    return records.filter_arm_facts(_load_facts(TrialData(spark, source))).drop("raw")


def unpivot_replicates(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the records into one row per soil replicate and metric, with its laboratory ID."""
    return records.extract_replicate_facts(_load_facts(TrialData(spark, source)))


def measure_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid numbers, missing-value markers and other text to detect format drift."""
    return records.measure_quality(_load_facts(TrialData(spark, source)))


def normalize_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the records' planting, fertilizer and soil-test date strings into dates."""
    return records.normalize_dates(TrialData(spark, source).page_records)


def treatment_arms(spark: SparkSession, source: Source) -> DataFrame:
    """List each trial's treatment arms across its pages, flagging the controls."""
    data = TrialData(spark, source)
    return records.list_treatment_arms(data.page_records, data.regime_aliases)


def label_ratings(
    spark: SparkSession,
    source: Source,
    medium_from: float = 3.0,
    high_from: float = 4.0,
    scale: Scale = "",
) -> DataFrame:
    """Label soil scores on a common scale and flag mismatches with the laboratory's labels.

    Pass ``scale`` to use per-nutrient bands instead of the two thresholds. Raises ``ValueError``
    if its bands overlap.
    """
    rating_scale = _resolve_rating_scale(
        spark, scale, ratings.build_soil_score_bands(medium_from, high_from)
    )
    if overlap := rating_scale.rejects.filter("reason = 'overlap'").first():
        raise ValueError(f"The bands of {overlap.metric!r} overlap.")
    return ratings.label_ratings(TrialData(spark, source).page_records, rating_scale)


def apply_rating_scales(
    spark: SparkSession, source: Source, output: str | None = None, scale: Scale = ""
) -> DataFrame:
    """Rate any page's values against a custom band table, writing invalid bands to ``rejects``.

    Overlapping bands block rating only for their own page and metric. The default scale rates the
    soil scores.
    """
    rating_scale = _resolve_rating_scale(spark, scale, ratings.build_soil_score_bands())
    StoredTable(spark, f"{output or new_scratch_path(spark, 'ratings')}/rejects").write(
        rating_scale.rejects
    )
    data = TrialData(spark, source)
    facts = records.extract_page_facts(
        rating_scale.on_its_pages(data.page_records), data.regimes
    )
    return rating_scale.rate(
        facts.select(*TRIAL_PAGE_KEYS, "record_key", "metric", "value")
    )


def pivot_page_record(spark: SparkSession, source: Source) -> DataFrame:
    """Build each trial's stand-count and harvest records directly from the plot table."""
    data = TrialData(spark, source)
    facts = page_building.build_stand_and_harvest_facts(data.plots, data.regimes)
    return pivot.pivot_records(facts, F.sum("value").alias("value_sum")).selectExpr(
        *TRIAL_PAGE_KEYS,
        "record_json",
        "bigint(size(record_keys)) AS key_count",
        "array_join(record_keys, '|') AS record_keys",
        "value_sum",
    )


def build_page_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build records for all nine pages from the plot and fertilizer tables, and list their keys.

    Overwrites any existing records at ``output`` and assigns higher IDs to the new ones. To read
    them in another job, pass ``stored:<output>`` as its ``page_records``.
    """
    data = TrialData(spark, source)
    table = StoredTable(spark, output or new_scratch_path(spark, "page-records"))
    max_id = table.read().agg(F.max("record_id")).first()[0] if table.exists() else None
    facts = page_building.build_measured_facts(
        data.plots, data.fertilizer_applications, data.regimes
    )
    new_records = pivot.pivot_records(facts).select(
        (F.monotonically_increasing_id() + (max_id or 0) + 1).alias("record_id"),
        *TRIAL_PAGE_KEYS,
        "record_json",
        F.current_timestamp().alias("loaded_at"),
    )
    return pivot.explode_typed_members(table.write(new_records))


def arm_results_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the results from all report pages into one wide row per treatment arm."""
    facts = records.filter_arm_facts(_load_facts(TrialData(spark, source)))
    return pivot.pivot_wide(facts, ARM_KEYS, page_building.ARM_RESULTS)


def reconcile_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Check that values repeated in a report agree, so contradictions don't reach the model."""
    data = TrialData(spark, source)
    return briefing.reconcile_pages(data.page_records, data.regimes)


def _load_facts(data: TrialData) -> DataFrame:
    return records.extract_page_facts(data.page_records, data.regimes)


def _resolve_rating_scale(
    spark: SparkSession, scale: Scale, default_bands: list[ratings.Band]
) -> ratings.RatingScale:
    if isinstance(scale, str):
        scale = (
            read_table(spark, "scale", scale)
            if scale
            else ratings.build_scale_table(spark, default_bands)
        )
    return ratings.RatingScale(scale)
