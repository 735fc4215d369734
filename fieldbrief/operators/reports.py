"""Build a trial's final reports from its page texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import FOLDER_KEYS, KINDS, PAGE_KIND
from fieldbrief.functions.chat import build_chat_request
from fieldbrief.functions.columns import record
from fieldbrief.functions.numeric import format_two_decimals
from fieldbrief.functions.prose import sections_of
from fieldbrief.operators.peers import peer_outliers, classify_peer_position
from fieldbrief.operators.readings import compute_cohort_trial_means
from fieldbrief.operators.skew import broadcast_if_small
from fieldbrief.operators.texts import PAGE_ORDER, with_texts
from fieldbrief.session import checkpoint_df

# Static text used in final report requests.
PAGE_SEPARATOR = "\n\n=== END OF PAGE SUMMARY ===\n\n"
FINAL_TASK = "Final Summarization"
BLANK_LINE = "\n\n"
FACTS_HEADING = "Facts:"

REPORT_KEYS = ["trial_id", "style"]


def concat_in_order(text: Column, order: Sequence[str]) -> Column:
    """Return an aggregate that concatenates non-null texts in order, using ``PAGE_SEPARATOR``."""
    entries = F.collect_list(
        F.when(text.isNotNull(), F.struct(*order, text.alias("text")))
    )
    return F.array_join(F.sort_array(entries)["text"], PAGE_SEPARATOR)


def concat_pages(
    pages: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Concatenate each group's ``text`` in order, with no length limit.

    The ``pages`` column counts the texts. Empty strings are included and nulls are skipped.
    """
    combined_text = concat_in_order(F.col("text"), order)
    return pages.groupBy(*keys).agg(
        F.count("text").alias("pages"), combined_text.alias("text"), *aggregates
    )


def concat_folder_texts(files: DataFrame) -> DataFrame:
    """Concatenate each folder's ``text`` and add its ``status``: ``ok`` or ``no_files``."""
    return _with_status(
        concat_pages(with_texts(files), FOLDER_KEYS, PAGE_ORDER), if_empty="no_files"
    )


def concat_summaries(summaries: DataFrame) -> DataFrame:
    """Concatenate summaries like :func:`concat_folder_texts`, also counting ``pages_rejected``."""
    pages = summaries.withColumnRenamed("summary", "text")
    rejected_count = F.count_if(F.col("text").isNull()).alias("pages_rejected")
    return _with_status(
        concat_pages(pages, FOLDER_KEYS, ["page"], rejected_count), if_empty="no_pages"
    )


def _with_status(combined_texts: DataFrame, if_empty: str) -> DataFrame:
    return combined_texts.withColumn(
        "status", F.when(F.col("pages") == 0, if_empty).otherwise("ok")
    )


def concat_sections(texts: DataFrame, styles: DataFrame) -> DataFrame:
    """Concatenate ``text`` per trial and style, keeping only the sections that the style uses."""

    def is_included(section: Column) -> Column:
        is_dropped = F.array_contains(
            "dropped_sections", section["section"]
        ).eqNullSafe(True)
        return (section["body"] != "") & ~is_dropped

    def count_chars(sections_column: str) -> Column:
        return F.length(F.array_join(f"{sections_column}.body", ""))

    filtered_pages = (
        texts.withColumn("parts", sections_of("text"))
        .join(
            broadcast_if_small(styles.select("style", "kind", "dropped_sections")),
            "kind",
        )
        .withColumn("kept", F.filter("parts", is_included))
        .withColumn("text", F.array_join("kept.body", BLANK_LINE))
    )
    combined_texts = concat_pages(
        filtered_pages,
        REPORT_KEYS,
        PAGE_ORDER,
        F.sum(F.size("kept")).alias("kept_sections"),
        F.sum(count_chars("parts") - count_chars("kept")).alias("dropped_chars"),
    )
    return _with_status(combined_texts, if_empty="no_files")


def with_contexts(
    combined_texts: DataFrame, styles: DataFrame, on: str = "kind"
) -> DataFrame:
    """Join texts to styles and build ``context``: the style's prompt followed by the text."""
    with_styles = combined_texts.join(broadcast_if_small(styles), on)
    return with_styles.withColumn(
        "context", F.concat("prompt", F.lit(BLANK_LINE), "text")
    ).drop("text")


def with_contexts_for_all_styles(
    combined_texts: DataFrame, styles: DataFrame
) -> DataFrame:
    """Apply :func:`with_contexts` to :func:`concat_summaries` output, keeping every style.

    A style of an unknown kind has no source pages, so it gets a ``no_pages`` row for every trial.
    """
    is_known_kind = F.col("kind").isin(*KINDS)
    normalized_styles = styles.withColumns(
        {
            "has_pages": is_known_kind,
            "kind": F.when(is_known_kind, F.col("kind")).otherwise(PAGE_KIND),
        }
    )
    no_pages_defaults = {
        "pages": 0,
        "pages_rejected": 0,
        "status": "no_pages",
        "context": None,
    }
    return with_contexts(combined_texts, normalized_styles).withColumns(
        {
            name: F.when(F.col("has_pages"), F.col(name)).otherwise(default)
            for name, default in no_pages_defaults.items()
        }
    )


def build_task_message(task: str, instruction: Column, context: Column) -> Column:
    """Build the JSON user message containing the task, instruction and context."""
    return F.to_json(record(task=F.lit(task), instruction=instruction, context=context))


def build_final_request() -> Column:
    """Build the chat request for a :func:`with_contexts` row; null unless its status is ``ok``."""
    user_message = build_task_message(
        FINAL_TASK, F.col("instruction"), F.col("context")
    )
    return F.when(
        F.col("status") == "ok",
        build_chat_request(user_message, system="system_message"),
    )


def standings(plots: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each trial's ``overall`` position among its peers and its ``outliers`` as a string."""
    means = checkpoint_df(compute_cohort_trial_means(plots, trials))
    outlier_list = F.expr(
        "listagg(metric || ' ' || side, '; ') WITHIN GROUP (ORDER BY metric)"
    )
    outliers = (
        peer_outliers(means).groupBy("trial_id").agg(outlier_list.alias("outliers"))
    )
    positions = classify_peer_position(means).select("trial_id", "overall")
    return checkpoint_df(positions.join(outliers, "trial_id", "full"))


def append_standing(combined_texts: DataFrame, trial_standings: DataFrame) -> DataFrame:
    """Append the trial's row from :func:`standings` to each concatenated text."""
    standing = F.format_string("Overall: %s\nOutliers: %s", "overall", "outliers")
    return (
        combined_texts.join(trial_standings, "trial_id", "left")
        .fillna({"overall": "Unknown", "outliers": "none"})
        .withColumn("text", F.concat("text", F.lit(BLANK_LINE), standing))
    )


def append_facts(combined_texts: DataFrame, fact_sheets: DataFrame) -> DataFrame:
    """Append the trial's ``facts`` to each text, with one line per non-null fact sheet value."""

    def format_line(name: str, dtype: str) -> Column:
        value = (
            format_two_decimals(name)
            if dtype == "double"
            else F.col(name).cast("string")
        )
        return F.concat(F.lit(f"{name}: "), value)

    lines = (format_line(*column) for column in fact_sheets.drop("trial_id").dtypes)
    facts = F.concat_ws("\n", F.lit(FACTS_HEADING), *lines)
    return (
        combined_texts.join(
            fact_sheets.select("trial_id", facts.alias("facts")), "trial_id", "left"
        )
        .fillna({"facts": FACTS_HEADING})
        .withColumn("text", F.concat("text", F.lit(BLANK_LINE), "facts"))
    )


def preview(reports: DataFrame, max_chars: int = 5_000) -> DataFrame:
    """Replace ``report`` with its length, its first ``max_chars`` and a truncation flag."""
    return reports.withColumns(
        {
            "report_chars": F.length("report").cast("long"),
            "preview": F.substring("report", 1, max_chars),
            "is_cut": F.length("report") > max_chars,
        }
    ).drop("report")
