"""Order saved page texts and split them into sections and statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import FOLDER_KEYS
from fieldbrief.functions.prose import sections_of, statements_of
from fieldbrief.functions.text import collapse_whitespace, strip, normalize_newlines
from fieldbrief.operators.skew import MAX_GROUP_ROWS, has_skewed_group, number_rows
from fieldbrief.session import checkpoint_df

# File name format for saved page texts. Other text files get a sentinel page number that sorts last.
FILE_NAME_TEMPLATE = "page%s_page_summary.txt"
PAGE_NUMBER_PATTERN = r"page([0-9]{1,9})_page_summary\.txt"
UNNUMBERED_PAGE = 9999

PAGE_ORDER = ["page", "file_name"]
READING_ORDER = [*PAGE_ORDER, "position"]


def is_text_file() -> Column:
    """Return whether the file has a ``.txt`` extension."""
    return F.col("file_name").endswith(".txt")


def extract_page_number() -> Column:
    """Parse the page number from the file name, falling back to ``UNNUMBERED_PAGE``."""
    page_number = F.regexp_extract("file_name", PAGE_NUMBER_PATTERN, 1)
    return F.when(page_number != "", page_number.cast("int")).otherwise(UNNUMBERED_PAGE)


def with_texts(files_df: DataFrame) -> DataFrame:
    """Add each file's ``page`` and cleaned ``text``. ``text`` is null for non-text files."""
    text = F.when(is_text_file(), strip(normalize_newlines("content")))
    return files_df.withColumns({"page": extract_page_number(), "text": text})


def extract_saved_texts(files_df: DataFrame) -> DataFrame:
    """Return the text files with their ``page`` and ``text``."""
    return with_texts(files_df.filter(is_text_file()))


def summaries_to_files(summaries_df: DataFrame) -> DataFrame:
    """Convert pages with a non-null ``summary`` to the saved text file schema."""
    file_name = F.format_string(FILE_NAME_TEMPLATE, "page").alias("file_name")
    summarized_df = summaries_df.filter("summary IS NOT NULL")
    return summarized_df.select(
        *FOLDER_KEYS, file_name, F.col("summary").alias("content")
    )


def order_pages(files_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the text files with ``page`` and ``slot_no``, their per-folder rank in page order."""
    pages_df = files_df.filter(is_text_file()).withColumn("page", extract_page_number())
    is_skewed = has_skewed_group(pages_df, FOLDER_KEYS, max_group_rows)
    return _number_rows_per_folder(pages_df, PAGE_ORDER, "slot_no", is_skewed)


def find_folders_without_text(files_df: DataFrame) -> DataFrame:
    """Return the folders that have no text files to generate a report from."""
    counts_df = files_df.groupBy(FOLDER_KEYS).agg(
        F.count_if(is_text_file()).alias("texts")
    )
    return counts_df.filter("texts = 0").select(FOLDER_KEYS)


def split_sections(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per section, plus one for any text before the first heading."""
    return texts_df.select(
        "*", F.posexplode(sections_of("text")).alias("index", "part")
    ).selectExpr(
        "file_id",
        "index + 1 AS section_no",
        *FOLDER_KEYS,
        "page",
        "part.section",
        "part.body"
    )


def split_statements(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per ``statement``, with its ``position`` in the text."""
    statements = F.posexplode(statements_of("text")).alias("position", "statement")
    return texts_df.select("file_id", *FOLDER_KEYS, *PAGE_ORDER, statements)


def deduplicate_statements(texts_df: DataFrame) -> DataFrame:
    """Keep each statement's first occurrence and count per folder, ignoring case and spacing."""
    normalized_statement = collapse_whitespace(F.lower("statement"))
    return (
        split_statements(texts_df)
        .groupBy(*FOLDER_KEYS, normalized_statement.alias("wording"))
        .agg(
            F.min(F.struct(*READING_ORDER, "statement")).alias("first"),
            F.count("*").alias("occurrences"),
        )
        .select(*FOLDER_KEYS, "first.*", "occurrences")
    )


def number_statements(
    statements_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add ``statement_no``, the row number within each folder in reading order."""
    statements_df = checkpoint_df(statements_df)
    is_skewed = has_skewed_group(statements_df, FOLDER_KEYS, max_group_rows)
    return _number_rows_per_folder(
        statements_df, READING_ORDER, "statement_no", is_skewed
    )


def dedupe_statements(
    texts_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each folder's deduplicated statements, numbered in reading order."""
    return number_statements(deduplicate_statements(texts_df), max_group_rows).select(
        *FOLDER_KEYS, "statement_no", "page", "statement", "occurrences"
    )


def _number_rows_per_folder(
    df: DataFrame, order: list[str], output_col: str, is_skewed: bool
) -> DataFrame:
    numbered_df = number_rows(
        df, FOLDER_KEYS, order, output_col, split_groups=is_skewed
    )
    return numbered_df.withColumn(output_col, F.col(output_col).cast("int"))
