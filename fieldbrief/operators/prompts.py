"""Render prompts from page records.

``records`` holds one record per trial and page. Each operator preserves its columns and adds a
``status``, which reports the first failed validation check, and a ``prompt``, which is null unless
the status is ``ok``. ``prompt_digest`` is a hash for detecting changes to a record's prompt; it
ignores formatting differences in the manually maintained JSON.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import COHORT_KEYS, COHORT_PAGE_KEYS, TRIAL_PAGE_KEYS
from fieldbrief.functions.chat import build_chat_request
from fieldbrief.functions.jsontext import (
    is_flat_json_object,
    parse_json_map,
    normalize_json_object,
    drop_json_keys,
)
from fieldbrief.functions.text import find_all
from fieldbrief.operators.benchmark_files import parse_page_from_file_name
from fieldbrief.operators.readings import get_trial_cohorts
from fieldbrief.operators.skew import broadcast_if_small
from fieldbrief.operators.waves import Step, unchanged

# Placeholders in a comparison template. Literal braces are escaped by doubling them.
TRIAL_PLACEHOLDER = "{trial_data}"
BENCHMARK_PLACEHOLDER = "{comparative_data}"

FINDINGS_PREAMBLE = (
    "\nThese findings are already worked out. Use them, and do no sums of your own: "
)

_TEMPLATE_TOKEN_PATTERN = rf"[^{{}}]++|\{{\{{|\}}\}}|\Q{TRIAL_PLACEHOLDER}\E|\Q{BENCHMARK_PLACEHOLDER}\E|[{{}}]"


@dataclass(frozen=True)
class PromptBuilder:
    """Builds prompts in two steps, so that rows can be shuffled in between while still narrow.

    ``gather`` joins the tables that scale with the number of trials; ``build`` uses only manually
    maintained tables. ``fingerprint`` can run instead of ``build`` and adds only ``input_digests``,
    a map from each prompt input except the record to its digest. It does not read the record text.
    """

    build: Step
    fingerprint: Step
    gather: Step = unchanged

    def __call__(self, records: DataFrame) -> DataFrame:
        return self.build(self.gather(records))


def make_summary_prompt_builder(configs: DataFrame) -> PromptBuilder:
    """Return a builder that applies :func:`page_prompts` with the given ``page_configs``."""

    def fingerprint(pages: DataFrame) -> DataFrame:
        return _join_config(pages, configs).select(
            *pages.columns, _summary_input_digests()
        )

    return PromptBuilder(partial(page_prompts, configs=configs), fingerprint)


def make_comparison_prompt_builder(
    trials: DataFrame,
    benchmarks: DataFrame,
    templates: DataFrame,
    findings: DataFrame | None = None,
) -> PromptBuilder:
    """Return a builder for :func:`comparison_prompts`, appending :func:`findings_json` if given."""

    def gather(records: DataFrame) -> DataFrame:
        with_cohort = attach_cohort(records, trials, benchmarks)
        return (
            with_cohort
            if findings is None
            else with_cohort.join(findings, TRIAL_PAGE_KEYS, "left")
        )

    def fingerprint(pages: DataFrame) -> DataFrame:
        inputs = _join_template(attach_benchmark(pages, benchmarks), templates)
        return inputs.select(*pages.columns, _comparison_input_digests(pages))

    build = partial(comparison_prompts, benchmarks=benchmarks, templates=templates)
    return PromptBuilder(build, fingerprint, gather)


def attach_page_config(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Join each record to ``page_configs`` on page and add its validation ``status``."""
    status = (
        F.when(F.col("config_status") == "no_input_data", "bad_template")
        .when(~F.col("config_status").eqNullSafe("ok"), "bad_config")
        .when(is_flat_json_object("record_json"), "ok")
        .when(parse_json_map("record_json").isNull(), "bad_record")
        .otherwise("ok")
    )
    return _join_config(records, configs).withColumn("status", status)


def page_prompts(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Build each page's summary prompt, embedding the extracted record verbatim."""
    prompt = F.concat("before_record", "record_json", "after_record")
    prompt_columns = _prompt_columns_if_ok(
        prompt, F.concat("config_digest", "record_json")
    )
    return attach_page_config(records, configs).select(
        *records.columns, *prompt_columns, _summary_input_digests()
    )


def parse_benchmark_files(files: DataFrame) -> DataFrame:
    """Return ``benchmark_json`` and its digest per cohort and page; null if empty or malformed."""
    return (
        files.withColumn("page", parse_page_from_file_name())
        .filter("page IS NOT NULL")
        .withColumns(
            {
                "tidy": normalize_json_object("content"),
                "sorted": normalize_json_object("content", True),
            }
        )
        .selectExpr(
            *COHORT_PAGE_KEYS,
            "nullif(tidy, '{}') AS benchmark_json",
            "sha2(nullif(sorted, '{}'), 256) AS benchmark_digest",
        )
    )


def attach_cohort(
    records: DataFrame, trials: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Add the state and crop of each record whose cohort has a benchmark for its page.

    The join key is trial *and page*, by which current records are already partitioned. This
    shuffles the narrow cohort rows instead of shuffling all the records a second time.
    """
    cohorts = get_trial_cohorts(trials).join(
        broadcast_if_small(benchmarks).select(COHORT_PAGE_KEYS), COHORT_KEYS
    )
    return records.join(cohorts, TRIAL_PAGE_KEYS, "left")


def attach_benchmark(records: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the ``benchmark_json`` for each record's cohort and page, or null if there is none."""
    return records.join(broadcast_if_small(benchmarks), COHORT_PAGE_KEYS, "left")


def attach_template(records: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the page's tokenized template as ``parts`` and the filtered record as ``trial_json``.

    ``parts`` is null if the template is missing or has unescaped braces. ``trial_json`` is the
    record without the template's ``dropped_keys``, and null unless the record is a JSON object.
    ``record_keys`` is null for the same records, and may be empty if there are no keys to drop.
    """
    has_no_dropped_keys = F.zeroifnull(F.array_size("dropped_keys")) == 0
    keys = F.when(has_no_dropped_keys & is_flat_json_object("record_json"), F.array())
    filtered_json = drop_json_keys("record_json", "record_keys", "dropped_keys")
    return (
        _join_template(records, templates)
        .withColumn(
            "record_keys", keys.otherwise(F.map_keys(parse_json_map("record_json")))
        )
        .withColumn(
            "trial_json", F.when(F.col("record_keys").isNotNull(), filtered_json)
        )
    )


def comparison_prompts(
    records: DataFrame, benchmarks: DataFrame, templates: DataFrame
) -> DataFrame:
    """Build each page's regional comparison prompt from the output of :func:`attach_cohort`.

    The template is tokenized before substitution, so braces and placeholder names within the data
    are never interpreted as template syntax. A record's ``findings_json``, if any, is appended at
    the end.
    """

    def render_template(benchmark_column: str) -> Column:
        def render_token(token: Column) -> Column:
            return (
                F.when(token == TRIAL_PLACEHOLDER, F.col("trial_json"))
                .when(token == BENCHMARK_PLACEHOLDER, F.col(benchmark_column))
                .when(token == "{{", "{")
                .when(token == "}}", "}")
                .otherwise(token)
            )

        findings_suffix = F.concat(
            F.lit(FINDINGS_PREAMBLE), _findings_json_or_null(records)
        )
        return F.concat_ws("", F.transform("parts", render_token), findings_suffix)

    status = (
        F.when(F.col("benchmark_json").isNull(), "no_benchmark")
        .when(F.col("parts").isNull(), "bad_template")
        .when(F.col("record_keys").isNull(), "bad_record")
        .otherwise("ok")
    )
    prompt_columns = _prompt_columns_if_ok(
        render_template("benchmark_json"), render_template("benchmark_digest")
    )
    return (
        attach_template(attach_benchmark(records, benchmarks), templates)
        .withColumn("status", status)
        .select(*records.columns, *prompt_columns, _comparison_input_digests(records))
    )


def serialize_analysis(
    analysis: DataFrame, name: str, pages: Sequence[int]
) -> DataFrame:
    """Serialize each trial's analysis rows as a JSON ``member``, repeated for each given page.

    Assumes the analysis has only a few rows per trial.
    """
    row = F.struct(*analysis.drop("trial_id").columns)
    member = F.concat(F.lit(f'"{name}":'), F.to_json(F.sort_array(F.collect_list(row))))
    by_trial = analysis.groupBy("trial_id").agg(member.alias("member"))
    return by_trial.withColumn("page", F.explode(F.lit(list(pages))))


def findings_json(analyses: DataFrame) -> DataFrame:
    """Merge the rows from :func:`serialize_analysis` into one JSON object per trial and page."""
    members = F.array_join(F.sort_array(F.collect_list("member")), ",")
    return analyses.groupBy(TRIAL_PAGE_KEYS).agg(
        F.format_string("{%s}", members).alias("findings_json")
    )


def build_page_request() -> Column:
    """Build the chat request for a page's ``prompt``; null if the prompt is null."""
    return F.when(F.col("prompt").isNotNull(), build_chat_request("prompt"))


def _join_config(pages: DataFrame, configs: DataFrame) -> DataFrame:
    config_columns = [
        "page",
        "status AS config_status",
        "before_record",
        "after_record",
        "config_digest",
    ]
    return pages.join(
        broadcast_if_small(configs.selectExpr(*config_columns)), "page", "left"
    )


def _join_template(pages: DataFrame, templates: DataFrame) -> DataFrame:
    tokens = find_all("template", _TEMPLATE_TOKEN_PATTERN)
    is_valid = ~F.arrays_overlap(tokens, F.lit(["{", "}"]))
    parsed = templates.select(
        "page",
        "dropped_keys",
        F.when(is_valid, tokens).alias("parts"),
        F.sha2(F.to_json(F.struct("template", "dropped_keys")), 256).alias(
            "template_digest"
        ),
    )
    return pages.join(broadcast_if_small(parsed), "page", "left")


def _findings_json_or_null(records: DataFrame) -> Column:
    has_findings = "findings_json" in records.columns
    return F.col("findings_json") if has_findings else F.lit(None).cast("string")


def _summary_input_digests() -> Column:
    return _build_digest_map(config=F.coalesce("config_digest", "config_status"))


def _comparison_input_digests(records: DataFrame) -> Column:
    return _build_digest_map(
        template=F.col("template_digest"),
        benchmark=F.col("benchmark_digest"),
        findings=F.sha2(_findings_json_or_null(records), 256),
    )


def _build_digest_map(**digests: Column) -> Column:
    return F.map_from_arrays(F.lit([*digests]), F.array(*digests.values())).alias(
        "input_digests"
    )


def _prompt_columns_if_ok(prompt: Column, hash_input: Column) -> list[Column]:
    columns = {"prompt": prompt, "prompt_digest": F.sha2(hash_input, 256)}
    is_ok = F.col("status") == "ok"
    return [
        F.col("status"),
        *(F.when(is_ok, column).alias(name) for name, column in columns.items()),
    ]
