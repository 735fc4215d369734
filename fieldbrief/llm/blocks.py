"""Apply vectorized functions to a text column in blocks of bounded byte size.

Texts are never split across blocks, so a task needs memory for one block or for its longest text,
whichever is larger. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import iter_row_slices

BLOCK_BYTES = 1 << 20


class BroadcastModel:
    """Broadcasts a model of bounded size to each executor once, together with its class's code."""

    def __init__(self, spark: SparkSession, model: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        """The task-local deserialized copy of the model."""
        return cloudpickle.loads(self._pickled.value)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a model file as bytes from any filesystem that Spark supports."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block of texts as an Arrow UDF. It must return one value per text."""

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_blocks(batch, block_bytes))

    # The UDF is deterministic, but Catalyst would otherwise re-evaluate it for a filter on its output.
    return F.arrow_udf(compute_blocks, result_type).asNondeterministic()(
        to_valid_utf8(text)
    )


def map_text_blocks(
    docs_df: DataFrame,
    text: Column | str,
    func: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of texts and return its output rows, such as partial counts."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, iter_text_blocks(batch.column(0), block_bytes))

    return docs_df.select(to_valid_utf8(text).alias("text")).mapInArrow(
        summarize_blocks, schema
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each about ``block_bytes`` in size."""
    return (
        texts[rows]
        for rows in iter_row_slices(get_bytes_and_offsets(texts)[1], block_bytes)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its row offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, offsets.astype(np.int64) - offsets[0]
