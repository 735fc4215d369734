"""Encode documents with a byte-level BPE vocabulary, and decode token ids back to bytes.

No shuffle is needed: rows are processed independently, so duplicate rows get identical results and
empty input gives empty output. A task holds one block of texts in memory, or a single text if that
is larger. Each function overwrites existing columns with its output names and preserves all others.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import to_struct_array, lengths_to_offsets, iter_row_slices
from fieldbrief.llm.blocks import BroadcastModel, map_texts, read_file
from fieldbrief.llm.byte_code import (
    SPLIT_PATTERN,
    ByteLevelTokenizer,
    parse_rank_file,
    parse_tokenizer_json,
)
from fieldbrief.llm.frames import expand_struct

# Larger than most block sizes: each block costs a pass over the ranks and re-merges common words.
ENCODING_BLOCK_BYTES = 1 << 22
_IDS_PER_BLOCK = 1 << 20


def load_rank_file(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> ByteLevelTokenizer:
    """Load a ``.tiktoken`` file. The format omits the split pattern, so it is passed separately."""
    return parse_rank_file(read_file(spark, path), pattern)


def load_tokenizer_json(spark: SparkSession, path: str) -> ByteLevelTokenizer:
    """Load a byte-level ``tokenizer.json`` file."""
    return parse_tokenizer_json(read_file(spark, path))


def encode(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text.

    Special tokens are treated as ordinary text. Null and empty texts produce an empty array. There
    is no length limit on texts or pre-tokens.
    """
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)
    token_ids = map_texts(
        text_col,
        lambda texts: broadcast_tokenizer.value.encode(texts),
        "array<int>",
        ENCODING_BLOCK_BYTES,
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    df: DataFrame, tokenizer: ByteLevelTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each row's token ids.

    The column is binary because a token sequence may end mid-character. A null or empty array
    decodes to empty bytes; null and unknown ids are skipped.
    """
    broadcast_vocab = BroadcastModel(df.sparkSession, tokenizer.spellings)

    def decode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            for row_slice in iter_row_slices(
                token_ids.offsets.to_numpy(), _IDS_PER_BLOCK
            ):
                yield broadcast_vocab.value.join(token_ids[row_slice])

    non_null_ids = F.array_compact(F.coalesce(ids_col, F.array())).cast("array<long>")
    return df.withColumn("decoded", F.arrow_udf(decode_blocks, "binary")(non_null_ids))


def encode_and_decode(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass over the texts.

    If ``packed`` is set, ``token_ids`` is binary, with each id stored as a little-endian uint32.
    This is the format that trainers use for memory-mapped token files.
    """
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_tokenizer.value.encode(texts)
        decoded = broadcast_tokenizer.value.spellings.join(token_ids)
        return to_struct_array(
            token_ids=_pack_little_endian(token_ids) if packed else token_ids,
            decoded=decoded,
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return expand_struct(
        docs, map_texts(text_col, round_trip, schema, ENCODING_BLOCK_BYTES)
    )


def _pack_little_endian(token_ids: pa.ListArray) -> pa.BinaryArray:
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = pa.array(
        lengths_to_offsets(token_ids.value_lengths().to_numpy()) * flat_ids.itemsize,
        pa.int32(),
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(flat_ids)]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
