"""Schemas and readers for the input tables of a trial network."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.sources.folders import (
    read_cohort_folders,
    read_config_folder,
    read_summary_folders,
)
from fieldbrief.sources.store import StoredTable

# Location of the input tables: a directory of ``<table>.parquet``, or ``catalog:<database>``. A
# mapping overrides individual tables with a location or DataFrame, with ``"*"`` as the default.
Source = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

OTHER_TABLES = "*"
CATALOG_PREFIX = "catalog:"
FOLDER_PREFIX = "folder:"
STORED_PREFIX = "stored:"

MAX_INLINED_ALIASES = 64
MAX_INLINED_ALIAS_CHARS = 200

# Metrics included in plot uploads, each in a column named ``reading__<metric>``.
READING_PREFIX = "reading__"
PLOT_METRICS = (
    "n_rate soil_nitrate stand fresh_weight tissue_n tissue_p tissue_k tissue_s yield moisture"
).split()

SCHEMAS = {
    "trials": """
        trial_id bigint, trial_name string, state string, crop string, county string,
        grower string, field_name string, planting_date date, full_rate double,
        reduced_rate double, target_stand double""",
    "plots": f"""
        plot__id bigint, experiment__id bigint, experiment__name string,
        experiment__grower_full_name string, location__county string, location__state string,
        protocol__crop string, experiment__fertilizer_total_n_lba_pos_ctl_avg double,
        experiment__fertilizer_total_n_lba_neg_ctl_avg double,
        experiment__fertilizer_n_lba_percent_diff_of_full double,
        experiment__by_trt_avg_n_lba_diff_of_full map<string,double>,
        treatment__product string, treatment__regime_label string, plot__block int,
        {", ".join(f"{READING_PREFIX}{metric} double" for metric in PLOT_METRICS)},
        plot__note string, plot__loaded_at timestamp""",
    "fertilizer_applications": """
        application_id bigint, trial_id bigint, product string, regime_label string,
        fertilizer string, nutrient string, timing string, rate double""",
    "page_records": """
        record_id bigint, trial_id bigint, page int, record_json string, loaded_at timestamp""",
    "summary_files": """
        file_id bigint, trial_id bigint, kind string, file_name string, content string,
        modified_at timestamp""",
    "model_calls": """
        call_id bigint, request_id bigint, trial_id bigint, kind string, route string,
        called_at timestamp, latency_ms int, http_status int, error string, body string""",
    "config_files": "file_path string, content string",
    "comparative_files": "state string, crop string, file_name string, content string",
    "comparison_templates": """
        page int, template string, dropped_keys array<string>, min_words int, max_words int""",
    "report_styles": """
        style string, kind string, system_message string, instruction string, prompt string,
        dropped_sections array<string>""",
    "metric_catalog": "metric string, unit string, direction int, lo double, hi double",
    "regime_aliases": "regime_label string, regime string",
}

_FOLDER_READERS = {
    "config_files": read_config_folder,
    "comparative_files": read_cohort_folders,
    "summary_files": read_summary_folders,
}


def read_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read an input table from a Parquet path, ``catalog:<name>`` or ``folder:<path>``.

    ``stored:<path>`` reads the latest version of a table written by a job.
    """
    if location.startswith(STORED_PREFIX):
        return StoredTable(spark, location.removeprefix(STORED_PREFIX)).read()
    if location.startswith(CATALOG_PREFIX):
        return spark.read.table(location.removeprefix(CATALOG_PREFIX))
    if location.startswith(FOLDER_PREFIX):
        if table not in _FOLDER_READERS:
            raise ValueError(
                f"Only {', '.join(_FOLDER_READERS)} can be read from folders."
            )
        return _FOLDER_READERS[table](spark, location.removeprefix(FOLDER_PREFIX))
    # Infer the schema for plots (may add ``reading__`` columns) and model calls (may add ``style``).
    has_fixed_schema = table in SCHEMAS and table not in ("plots", "model_calls")
    return (
        spark.read.schema(SCHEMAS[table]) if has_fixed_schema else spark.read
    ).parquet(location)


def _table_property(table: str) -> property:
    return property(lambda data: data.table(table))


class TrialData:
    """Exposes the input tables of a ``Source`` as DataFrame attributes."""

    trials = _table_property("trials")
    plots = _table_property("plots")
    fertilizer_applications = _table_property("fertilizer_applications")
    page_records = _table_property("page_records")
    summary_files = _table_property("summary_files")
    model_calls = _table_property("model_calls")
    config_files = _table_property("config_files")
    comparative_files = _table_property("comparative_files")
    comparison_templates = _table_property("comparison_templates")
    report_styles = _table_property("report_styles")
    metric_catalog = _table_property("metric_catalog")
    regime_aliases = _table_property("regime_aliases")

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self._locations = (
            source if isinstance(source, Mapping) else {OTHER_TABLES: source}
        )
        if unknown_tables := set(self._locations) - {*SCHEMAS, OTHER_TABLES}:
            raise ValueError(
                f"Unknown input tables: {', '.join(sorted(unknown_tables))}"
            )

    def table(self, name: str) -> DataFrame:
        """Return the named input table."""
        override = self._locations.get(name)
        if isinstance(override, DataFrame):
            return override
        return read_table(self.spark, name, self.location(name))

    def location(self, table: str) -> str:
        """Return a table's location in the format accepted by :func:`read_table`."""
        if table in self._locations:
            return os.fspath(self._locations[table])
        if OTHER_TABLES not in self._locations:
            raise ValueError(f"The source doesn't say where {table} is.")
        root = os.fspath(self._locations[OTHER_TABLES]).rstrip("/")
        return (
            f"{root}.{table}"
            if root.startswith(CATALOG_PREFIX)
            else f"{root}/{table}.parquet"
        )

    @property
    def regimes(self) -> dict[str, str] | DataFrame:
        """The lookup from label to canonical regime: a dict if small enough, else the alias table.

        A dict is inlined into column expressions, which avoids a join on a low-cardinality
        key.
        """
        is_short = (
            F.length(F.concat("regime_label", "regime")) <= MAX_INLINED_ALIAS_CHARS
        )
        alias = F.when(is_short, F.struct("regime_label", "regime"))
        aliases = [
            row[0]
            for row in self.regime_aliases.select(alias).take(MAX_INLINED_ALIASES + 1)
        ]
        return (
            self.regime_aliases
            if len(aliases) > MAX_INLINED_ALIASES or None in aliases
            else dict(aliases)
        )
