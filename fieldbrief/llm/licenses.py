"""Detect license statements anywhere in a text using only built-in Spark functions.

Each text is split into overlapping windows of word shingles. The windows are joined to the template
windows on MinHash band keys to find candidate templates. For each candidate, the exact containment
is computed: the fraction of the template's shingles found in the surrounding passage. When similar
licenses match the same words, those words are assigned to the one with the highest containment.
Matching ignores case and punctuation. Only candidate passages are shuffled, never the full texts.
"""

import json
import math
import random
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbrief.llm.license_templates import (
    LICENSE_CATEGORIES,
    SPDX_TAG,
    LicenseTemplate,
    build_standard_templates,
)
from fieldbrief.llm.minhash import Banding

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 6
MAX_BROADCAST_KEYS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SPDX_CONTINUATION_PATTERN = (
    rf"(?:{SPDX_TAG.lower()}|\G(?!^))[ (]*+[\w.+-]++\)*+ (?:or|and) "
)
_NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|\w+n t)(?: be| been| yet)?"
    r"(?: (?:released|licensed|distributed|published|provided|offered|available))?(?: under the)?$"
)
_MAX_MINHASHES = 96
_LOW_31_BITS_MASK = (1 << 31) - 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per id with its sorted ``licenses``, strictest ``category`` and ``matches``.

    ``matches`` holds the highest ``containment`` for each license. Null, empty or unlicensed texts
    get empty arrays and a null category. Rows with the same id, including a null id, are treated as
    one document. Other columns are ignored, texts may be of any length, and empty input produces
    empty output. See :func:`find_licenses` for the parameters.
    """
    matches_df = find_licenses(
        docs, templates, id_col, text_col, min_containment, miss_rate
    )
    all_docs_df = matches_df.unionByName(docs.select(id_col), allowMissingColumns=True)
    match = F.when(F.col("license").isNotNull(), F.struct("license", "containment"))
    strictness = F.array_position(F.lit(LICENSE_CATEGORIES), F.col("category"))
    summary_df = all_docs_df.groupBy(id_col).agg(
        F.sort_array(F.collect_list(match)).alias("matches"),
        F.max_by("category", strictness).alias("category"),
    )
    return summary_df.select(
        id_col, F.col("matches.license").alias("licenses"), "category", "matches"
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return an ``(id, license, category, containment)`` row for each license detected in a text.

    A passage matches a license if it contains at least ``min_containment`` of a template's
    shingles, at least one of them is not assigned to a better match, and the statement is not
    preceded by a negation such as "not released". The LSH bands are sized so that such a passage is
    missed with probability at most ``miss_rate``. Each template must have at least three words.
    """
    templates = build_standard_templates() if templates is None else templates
    shingle_counts = [
        len(re.findall(r"[^\W_]+", t.text)) - SHINGLE_WORDS + 1 for t in templates
    ]
    if min(shingle_counts, default=0) < 1:
        raise ValueError(
            f"There must be templates, each of at least {SHINGLE_WORDS} words."
        )
    bandings = choose_bandings(shingle_counts, min_containment, miss_rate)
    num_keys = sum(
        count * banding.bands for count, banding in zip(shingle_counts, bandings)
    )
    num_batches = min(math.ceil(num_keys / MAX_BROADCAST_KEYS), len(templates))

    text_id = F.struct(id_col, F.xxhash64(text_col)).alias("id")
    texts = docs.select(text_id, _words(text_col).alias("words"))
    batch_dfs = (
        _match_passages(texts, templates[i::num_batches], bandings[i::num_batches])
        for i in range(num_batches)
    )
    matches_df = reduce(DataFrame.union, batch_dfs).filter(
        F.col("containment") >= min_containment
    )

    score = F.struct("containment", "shared")
    is_best = score == F.max(score).over(Window.partitionBy("id", "place"))
    return (
        matches_df.withColumn("place", F.explode("places"))
        .select(
            "id",
            "license",
            "category",
            "containment",
            "is_denied",
            is_best.alias("is_best"),
        )
        .filter("is_best AND NOT is_denied")
        .groupBy(F.col("id")[id_col].alias(id_col), "license", "category")
        .agg(F.max("containment").alias("containment"))
    )


def _match_passages(
    texts: DataFrame, templates: Sequence[LicenseTemplate], bandings: Sequence[Banding]
) -> DataFrame:
    """Find candidate passages with LSH and compute their exact ``containment``.

    ``shared`` counts the shingles in common with the template and ``places`` holds their positions.
    """
    bands = _bands(set(bandings))
    template_df = _build_template_df(texts.sparkSession, templates, bandings)
    index_df = _explode_band_keys(
        _explode_windows(template_df, stride=1), bands
    ).filter("rows = own_rows")
    index_df = index_df.select(
        "key", "template", F.size("words").alias("length")
    ).distinct()
    template_shingles = F.array_distinct(_word_shingles(F.col("words"))).alias("wanted")
    shingles_df = template_df.select(
        "template", "license", "category", template_shingles
    )

    hits_df = _explode_band_keys(_explode_windows(texts, WINDOW_STRIDE), bands).join(
        F.broadcast(index_df), "key"
    )
    passages_df = hits_df.select("id", "template", *_passage_columns()).distinct()

    def match_position(shingle: Column, offset: Column) -> Column:
        return F.when(F.array_contains("wanted", shingle), F.col("first_word") + offset)

    match_offset = F.get("places", 0) - F.col("first_word")
    preceding_text = F.array_join(F.slice("passage", 1, match_offset), " ")
    return (
        passages_df.join(F.broadcast(shingles_df), "template")
        .withColumn("held", F.explode(F.array(_word_shingles(F.col("passage")))))
        .withColumn("shared", F.size(F.array_intersect("wanted", "held")))
        .withColumn("containment", F.col("shared") / F.size("wanted"))
        .withColumn("places", F.array_compact(F.transform("held", match_position)))
        .withColumn("is_denied", preceding_text.rlike(_NEGATION_PATTERN))
    )


def min_window_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best window Jaccard similarity between a match and its template.

    For any alignment, some window covers a span of the template as long as the window overlap plus
    half of the remainder. Assuming edits are evenly distributed, they remove a proportional share
    of that span's shingles.
    """
    overlap = WINDOW_SHINGLES - WINDOW_STRIDE
    covered = min(num_shingles, WINDOW_SHINGLES, (num_shingles + overlap + 1) // 2)
    shared = max(covered * min_containment, 1)
    return shared / (WINDOW_SHINGLES + min(num_shingles, WINDOW_SHINGLES) - shared)


def choose_bandings(
    shingle_counts: Sequence[int], min_containment: float, miss_rate: float
) -> list[Banding]:
    """Choose an LSH banding for each template based on its shingle count.

    A short notice covers only a small part of a window, so it needs many single-row bands.
    Templates that fill a window get more rows per band, which avoids false positives from phrases
    shared by chance.
    """
    similarities = [
        min_window_similarity(count, min_containment) for count in shingle_counts
    ]
    full_window_sim = min_window_similarity(2 * WINDOW_SHINGLES, min_containment)
    selective = Banding.sharpest(full_window_sim, miss_rate, _MAX_MINHASHES)
    single_row = Banding.with_rows(1, min(similarities), miss_rate)
    return [
        selective if sim >= full_window_sim and selective.rows > 1 else single_row
        for sim in similarities
    ]


def _build_template_df(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    bandings: Sequence[Banding],
) -> DataFrame:
    """Build a DataFrame of numbered, tokenized templates without using a Python worker."""
    records = [
        {"template": template_id, "own_rows": banding.rows, **template._asdict()}
        for template_id, (template, banding) in enumerate(zip(templates, bandings))
    ]
    fields = ", ".join(f"{name} string" for name in LicenseTemplate._fields)
    schema = f"array<struct<template int, own_rows int, {fields}>>"
    template_df = spark.tvf.inline(F.from_json(F.lit(json.dumps(records)), schema))
    return template_df.withColumn("words", _words("text"))


def _bands(bandings: set[Banding]) -> list[tuple[int, list[int]]]:
    """Return each band's row count and multipliers, which are odd so they permute 31-bit hashes."""
    rng = random.Random(0)
    max_rows = max(banding.rows for banding in bandings)
    return [
        (banding.rows, [rng.getrandbits(31) | 1 for _ in range(max_rows)])
        for banding in sorted(bandings, key=lambda b: b.rows)
        for _ in range(banding.bands)
    ]


def _words(text_col: str) -> Column:
    """Normalize and tokenize the text.

    A ``License:`` field is rewritten as a notice, and each license in a compound SPDX expression
    gets its own tag.
    """
    text = F.replace(F.lower(text_col), F.lit("licence"), F.lit("license"))
    text = F.replace(text, F.lit("license: "), F.lit("license licensed under "))
    tagged = F.regexp_replace(
        text, _SPDX_CONTINUATION_PATTERN, f"$0{SPDX_TAG.lower()} "
    )
    text = F.when(F.col(text_col).contains(SPDX_TAG), tagged).otherwise(text)
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _word_shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, SHINGLE_WORDS), " ")
    )


def _explode_windows(texts: DataFrame, stride: int) -> DataFrame:
    """Explode ``words`` into one row per window, with its ``start`` and a hash column per shingle.

    A window that extends past the end is padded with the last shingle, which does not change its
    MinHash values.
    """
    last_shingle = F.size("words") - SHINGLE_WORDS
    last_start = F.greatest(last_shingle - WINDOW_SHINGLES + stride, F.lit(0))
    starts = F.when(last_shingle >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))

    def shingle_hash(offset: int) -> Column:
        position = F.least(F.col("start") + offset, last_shingle)
        words = (F.get("words", position + i) for i in range(SHINGLE_WORDS))
        return F.xxhash64(*words).bitwiseAND(_LOW_31_BITS_MASK)

    windows_df = texts.withColumn("start", F.explode(starts))
    return windows_df.withColumns(
        {f"hash{i}": shingle_hash(i) for i in range(WINDOW_SHINGLES)}
    )


def _explode_band_keys(
    windows_df: DataFrame, bands: list[tuple[int, list[int]]]
) -> DataFrame:
    """Explode each window into one row per band, with the band's ``rows`` count and ``key``.

    Bands are rows rather than array elements so that Spark codegen handles them in a single loop.
    """
    bands_sql = ", ".join(
        f"struct({rows}, {', '.join(f'{m}L' for m in multipliers)})"
        for rows, multipliers in bands
    )
    multiplier_cols = [f"multiplier{row}" for row in range(len(bands[0][1]))]
    banded_df = windows_df.select(
        "*", F.inline(F.expr(f"array({bands_sql})")).alias("rows", *multiplier_cols)
    )

    def compute_minhash(row: int) -> Column:
        permuted = (
            F.col(f"hash{i}") * F.col(multiplier_cols[row])
            for i in range(WINDOW_SHINGLES)
        )
        minhash = F.least(
            *(product.bitwiseAND(_LOW_31_BITS_MASK) for product in permuted)
        )
        return F.when(F.col("rows") > row, minhash)

    minhashes = map(compute_minhash, range(len(multiplier_cols)))
    return banded_df.withColumn("key", F.xxhash64(multiplier_cols[0], *minhashes))


def _passage_columns() -> list[Column]:
    """Return the ``first_word`` and ``passage`` columns for the context around a window.

    The passage extends at least one template length on each side. Start positions are aligned to a
    grid so that the many hits for one statement deduplicate to a few passages.
    """
    cell_size = F.col("length") + WINDOW_SHINGLES + SHINGLE_WORDS
    cell = F.floor(F.col("start") / cell_size).cast("int")
    first_word = F.greatest(cell - 1, F.lit(0)) * cell_size
    return [
        first_word.alias("first_word"),
        F.slice("words", first_word + 1, 3 * cell_size).alias("passage"),
    ]
