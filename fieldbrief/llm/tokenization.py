"""Encode documents into byte-pair token ids, and decode them again."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    iter_row_slices,
)
from fieldbrief.llm.blocks import BroadcastModel, map_texts, get_bytes_and_offsets
from fieldbrief.llm.frames import expand_struct
from fieldbrief.llm.transducer import (
    BytePairTokenizer,
    EncodingStep,
    StreamDecoder,
    StreamEncoder,
)

STREAM_CHUNK_SIZE = 1 << 16
_WORDS_PER_MERGE_BATCH = 1 << 18
_IDS_PER_BLOCK = 1 << 19


def load_tokenizer(spark: SparkSession, path: str) -> BytePairTokenizer:
    """Load a ``tokenizer.json`` file from any path that Spark can read."""
    content = spark.read.format("binaryFile").load(path).first().content
    return BytePairTokenizer(bytes(content).decode())


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Encode each full text into a ``token_ids`` column, replacing any column of that name.

    No special tokens are added, but any that appear literally in a text map to their ids. Null and
    empty texts produce no ids. Rows are encoded independently, texts and words may be of any
    length, and an empty input produces an empty DataFrame.
    """
    broadcast = BroadcastModel(docs.sparkSession, tokenizer)
    ids = map_texts(
        text_col, lambda texts: encode_block(texts, broadcast.value), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    tokens: DataFrame,
    tokenizer: BytePairTokenizer,
    ids_col: str = "token_ids",
    natural: bool = False,
) -> DataFrame:
    """Decode each row's ids into a ``decoded`` column, replacing any column of that name.

    A null or empty list decodes to the empty string; null and unknown ids are skipped. For
    ``natural`` see :meth:`~fieldbrief.llm.transducer.BytePairTokenizer.decoder`.
    """
    broadcast = BroadcastModel(tokens.sparkSession, tokenizer.decoder(natural))

    def decode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in iter_row_slices(ids.offsets.to_numpy(), _IDS_PER_BLOCK):
                yield decode_block(ids[rows], broadcast.value)

    non_null_ids = F.array_compact(F.coalesce(ids_col, F.array())).cast("array<long>")
    return tokens.withColumn(
        "decoded", F.arrow_udf(decode_blocks, "string")(non_null_ids)
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    natural: bool = False,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass over the texts."""
    broadcast = BroadcastModel(
        docs.sparkSession, (tokenizer, tokenizer.decoder(natural))
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        worker_tokenizer, decoder = broadcast.value
        ids = encode_block(texts, worker_tokenizer)
        return to_struct_array(token_ids=ids, decoded=decode_block(ids, decoder))

    return expand_struct(
        docs, map_texts(text_col, round_trip, "token_ids array<int>, decoded string")
    )


def encode_block(
    texts: pa.Array, tokenizer: BytePairTokenizer, chunk_size: int = STREAM_CHUNK_SIZE
) -> pa.ListArray:
    """Stream each text through an encoder, ``chunk_size`` characters at a time."""
    ids, counts = [], np.zeros(len(texts), np.int64)
    for rows, steps in _iter_step_batches(texts, tokenizer, chunk_size):
        for row, tokens in zip(rows, _merge_steps(steps, tokenizer)):
            ids.append(tokens)
            counts[row] += len(tokens)
    return to_list_array(np.concatenate(ids), lengths_to_offsets(counts))


def decode_block(
    ids: pa.ListArray, decoder: StreamDecoder, chunk_size: int = STREAM_CHUNK_SIZE
) -> pa.Array:
    """Stream each list of ids through the decoder, ``chunk_size`` ids at a time."""
    flat_ids, texts = ids.values.to_numpy(), []
    for row_start, row_end in pairwise(ids.offsets.to_pylist()):
        chunks = pairwise([*range(row_start, row_end, chunk_size), row_end])
        texts.append(
            "".join(
                decoder.feed(flat_ids[start:stop], stop == row_end)
                for start, stop in chunks
            )
        )
    return pa.array(texts, pa.string())


def _iter_step_batches(
    texts: pa.Array, tokenizer: BytePairTokenizer, chunk_size: int
) -> Iterator[tuple[list[int], list[EncodingStep]]]:
    """Yield row indices and their encoding steps, in batches with a bounded number of words."""
    rows, steps, pending_words = [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        encoder = StreamEncoder(tokenizer)
        for start in range(0, len(text) + 1, chunk_size):
            end = start + chunk_size
            for step in encoder.feed(text[start:end], last=end > len(text)):
                rows.append(row)
                steps.append(step)
                pending_words += len(step.words)
            if pending_words >= _WORDS_PER_MERGE_BATCH:
                yield rows, steps
                rows, steps, pending_words = [], [], 0
    yield rows, steps


def _merge_steps(
    steps: list[EncodingStep], tokenizer: BytePairTokenizer
) -> Iterator[np.ndarray]:
    """Yield the token ids of each step, applying BPE merges only once per distinct word."""
    words = pa.array(
        list(chain.from_iterable(step.words for step in steps)), pa.binary()
    )
    words = words.dictionary_encode()
    data, offsets = get_bytes_and_offsets(words.dictionary)
    ids, starts = tokenizer.merges.encode_words(data, offsets)
    encoded = to_list_array(ids, starts.searchsorted(offsets)).take(words.indices)
    step_offsets = encoded.offsets.to_numpy()[
        lengths_to_offsets([len(step.words) for step in steps])
    ]
    flat_ids = encoded.values.to_numpy()
    for step, (start, end) in zip(steps, pairwise(step_offsets)):
        yield np.concatenate([step.ids, flat_ids[start:end]])
