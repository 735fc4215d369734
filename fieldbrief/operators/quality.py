"""Validate saved texts against the requested format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import COMPARISON_KIND, FOLDER_KEYS
from fieldbrief.functions.prose import SECTIONS, extract_headings
from fieldbrief.functions.text import has_bullets, word_count
from fieldbrief.operators.skew import broadcast_if_small


def check_text_format(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Check each text for missing sections, bullets and, for comparisons, word count limits."""
    word_limits = broadcast_if_small(templates.select("page", "min_words", "max_words"))
    has_invalid_length = (F.col("kind") == COMPARISON_KIND) & F.expr(
        "(words < min_words OR words > max_words) IS TRUE"
    )
    missing_section_count = len(SECTIONS) - F.size(
        F.array_distinct(extract_headings("text"))
    )
    return (
        texts.join(word_limits, "page", "left")
        .withColumn("words", word_count("text"))
        .select(
            "file_id",
            *FOLDER_KEYS,
            "page",
            "words",
            (~has_invalid_length).alias("length_ok"),
            missing_section_count.alias("missing_sections"),
            has_bullets("text").alias("has_bullets"),
        )
        .withColumn(
            "passed", F.expr("length_ok AND missing_sections = 0 AND NOT has_bullets")
        )
    )
