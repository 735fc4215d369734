"""DataFrame steps that several corpus operators share."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.sources.store import materialized

MAX_BROADCAST_IDS = 2_000_000
DRAW_ORDER = [(name, "ascending") for name in ("lot", "label", "text")]
_DRAW_RESOLUTION = 1 << 53


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any column of the same name."""
    holder = unused_name(frame, "fields")
    frame = frame.withColumn(holder, struct)
    names = frame.schema[holder].dataType.names
    return frame.withColumns({name: F.col(holder)[name] for name in names}).drop(holder)


def packed(docs: DataFrame, text_col: str) -> DataFrame:
    """The ``text`` beside the whole ``row`` as a struct, whose names cannot clash with new ones."""
    return docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))


def unpacked(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken out of the ``row`` that :func:`packed` made of them."""
    return [F.col("row")[name].alias(name) for name in docs.columns]


def numbered(rows: DataFrame) -> DataFrame:
    """Give each row a unique ``number``, and store the rows so that a retry cannot change it."""
    return materialized(rows.withColumn("number", F.monotonically_increasing_id()))


def filter_by_ids(
    rows: DataFrame, id_col: str, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """A ``semi`` or ``anti`` join with a stored column of ids.

    Up to ``MAX_BROADCAST_IDS`` are broadcast, which saves shuffling the rows with their texts.
    """
    wanted = unused_name(rows, "wanted")
    ids = ids.toDF(wanted)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(id_col) == F.col(wanted), how)


def summary_by(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregates for each key, in a form that can be joined back onto a hot key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle. The key
    is therefore returned as an aggregate, which gives the summary a shuffle of its own.
    """
    grouped = rows.groupBy(F.col(key).alias("group_key"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("group_key")


def lottery_number(*identity: Column | str) -> Column:
    """A number from 0 up to 1 that looks random but depends only on the given columns."""
    return F.pmod(F.xxhash64(*identity), F.lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION


def balanced_draw(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of the rows ``(id, label, ...)``, about as many for every label.

    The draw depends on the ids alone. It adds ``lot``, a random order, and ``stands_for``, the
    number of rows of its label that a drawn row represents.
    """
    sizes = rows.groupBy("label").count().take(max_rows + 1)
    if len(sizes) > max_rows:
        raise ValueError(
            f"There are more labels than the {max_rows} rows to learn from."
        )
    share = max_rows / max(len(sizes), 1)
    ratios = [
        F.lit(part) for label, size in sizes for part in (label, max(1.0, size / share))
    ]
    stands_for = F.create_map(*ratios)[F.col("label")] if sizes else F.lit(1.0)
    drawn = rows.withColumn("stands_for", stands_for)
    drawn = drawn.withColumn("lot", lottery_number("id") * F.col("stands_for"))
    lots = (
        drawn.select("lot").filter(F.col("lot") < 1).orderBy("lot").take(max_rows + 1)
    )
    return drawn.filter(F.col("lot") < (lots[-1].lot if len(lots) > max_rows else 1))


def first_texts(drawn: DataFrame, max_bytes: int) -> DataFrame:
    """The rows of a :func:`balanced_draw` with the lowest lots, up to ``max_bytes`` of text.

    The cut is found from the sizes alone, so no more than that is ever gathered in one place.
    """
    size = F.octet_length("text")
    stored = materialized(drawn.filter(size <= max_bytes))
    total, cut = 0, math.inf
    for lot, text_bytes in sorted(stored.groupBy("lot").agg(F.sum(size)).collect()):
        total += text_bytes
        if total > max_bytes:
            cut = lot
            break
    return stored.filter(F.col("lot") < cut)


def collect_texts(drawn: DataFrame, max_bytes: int) -> pa.Table:
    """:func:`first_texts` as a table in ``DRAW_ORDER``."""
    return first_texts(drawn, max_bytes).toArrow().sort_by(DRAW_ORDER)
