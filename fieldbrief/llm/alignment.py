"""Align two tokenizations of the same texts and count the aligned pairs of token ids.

Distilling one model into another with a different vocabulary requires knowing which tokens cover
the same bytes. Both tokenizations, A and B, decode to a space followed by the text. An as-of join,
keyed by document, matches each token's start offset to the other side's token that covers it; the
union of the matches in both directions gives all *overlaps*. An overlap whose tokens end at the same
byte is a *link*. Links split both sides into the smallest *groups* that decode to the same bytes.

Alignment needs no shuffle, and counting shuffles only partial counts of id pairs.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldbrief.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    row_sums,
)
from fieldbrief.llm.blocks import (
    BroadcastModel,
    get_bytes_and_offsets,
    read_file,
    to_valid_utf8,
    iter_text_blocks,
)
from fieldbrief.llm.byte_code import SPLIT_PATTERN, ByteLevelTokenizer, ByteVocabulary
from fieldbrief.llm.byte_tokenization import ENCODING_BLOCK_BYTES
from fieldbrief.llm.frames import expand_struct
from fieldbrief.llm.word_cache import Tokenizer, WordCache

_TOKEN_PAIRS_TYPE = "array<struct<a: int, b: int>>"

# The output fields that :func:`align_tokens` supports, with their Spark types.
ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_overlaps": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": _TOKEN_PAIRS_TYPE,
    "group_ends": _TOKEN_PAIRS_TYPE,
    "groups": "string",
    "links": "array<struct<pair: long, n: int>>",
}

MAX_ID_PAIRS = 8_000_000

_ID_BITS = 32
_LINKS_PER_BLOCK = 1 << 19
_BYTES_PER_MERGE = 1 << 18
_SENTENCEPIECE_SPACE = "▁"


class PrefixSpaceTokenizer:
    """A byte-level tokenizer that prepends a space to each text, as SentencePiece does."""

    def __init__(self, tokenizer: ByteLevelTokenizer):
        self._code = tokenizer
        self.spellings = tokenizer.spellings
        self.restarts_at_words = tokenizer.splitter.pattern == SPLIT_PATTERN

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._code.encode(pc.binary_replace_slice(texts, 0, 0, " "))


class SentencePieceTokenizer:
    """A tokenizer backed by a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._pieces = SentencePieceProcessor(model_proto=model)
        self.spellings = ByteVocabulary(
            {i: self._spelling(i) for i in range(len(self._pieces))}
        )
        spans_words = pc.match_substring_regex(self.spellings.table, "[^ ] ")
        self.restarts_at_words = not spans_words.true_count

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids = [
            np.array(self._pieces.encode(text), np.int32) for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._pieces.id_to_piece(piece_id)
        if self._pieces.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()


def load_sentencepiece_model(spark: SparkSession, path: str) -> SentencePieceTokenizer:
    """Read a SentencePiece ``.model`` file."""
    return SentencePieceTokenizer(read_file(spark, path))


def align_tokens(
    docs_df: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    text_col: str = "text",
    fields: Sequence[str] = tuple(ALIGNMENT_FIELDS),
) -> DataFrame:
    """Align each full text and add the selected ``fields``, replacing columns of the same names.

    ``a_ids`` and ``b_ids`` are the two encodings. ``overlaps`` are the token pairs that share a
    byte and ``group_ends`` the last pair of each group, both sorted and given as 0-based positions.
    ``groups`` serializes the ids by group, as in ``a1,a2|b1;a3|b2,b3``. ``links`` has each distinct
    linked ``pair`` of ids, packed as ``a_id * 2**32 + b_id``, with its link count ``n``. The ``n_``
    fields count tokens, overlaps and groups.

    A text has no tokens if it is null or empty, or if either encoding doesn't round-trip, as when a
    tokenizer normalizes it. Its counts are then 0 and the other fields are empty. Rows are aligned
    independently and without truncation, so duplicates get equal results and empty input gives
    empty output.
    """
    if not fields or not set(fields) <= set(ALIGNMENT_FIELDS):
        raise ValueError(f"Choose fields from {', '.join(ALIGNMENT_FIELDS)}.")
    broadcast_aligner = BroadcastModel(docs_df.sparkSession, TokenAligner(a, b))

    @F.arrow_udf(", ".join(f"{name} {ALIGNMENT_FIELDS[name]}" for name in fields))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_blocks(batch, ENCODING_BLOCK_BYTES):
                yield from broadcast_aligner.value.align(texts, fields)
                pa.default_memory_pool().release_unused()

    return expand_struct(docs_df, align.asNondeterministic()(to_valid_utf8(text_col)))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``links`` for each ``a_id`` and ``b_id`` pair across all rows.

    ``is_best`` flags the pairs with the highest ``count`` for their ``b_id``, including ties; these
    map B's vocabulary onto A's. Duplicate rows are each counted, and null lists are ignored.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pa.Table.from_arrays(
                batch["links"].flatten().flatten(), ["pair", "n"]
            )
            sums = links.group_by("pair", use_threads=False).aggregate([("n", "sum")])
            yield from sums.select(["pair", "n_sum"]).to_batches()

    counts_df = (
        aligned_df.select("links")
        .mapInArrow(compute_partial_counts, "pair long, n_sum long")
        .groupBy(
            F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % (1 << _ID_BITS)).cast("int").alias("b_id"),
        )
        .agg(F.sum("n_sum").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add each row's ``n_links``, its number of best links (``n_best``) and their ``count_sum``.

    ``count_sum`` covers all of the row's links. ``counts_df`` comes from :func:`count_links`, on
    this or another dataset; missing pairs have a count of 0. Broadcasting it is safe for a corpus of
    any size: one of two linked tokens is a suffix of the other, so the number of pairs is roughly
    bounded by the total bytes in both vocabularies. More than ``MAX_ID_PAIRS`` pairs raise
    ``ValueError``. A null list of links gives zeros.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    table = (
        counts_df.select(pair_key.alias("pair"), "count", "is_best")
        .limit(MAX_ID_PAIRS + 1)
        .toArrow()
    )
    if len(table) > MAX_ID_PAIRS:
        raise ValueError(f"There are counts for more than {MAX_ID_PAIRS} pairs of ids.")
    broadcast_counts = BroadcastModel(aligned_df.sparkSession, table)

    def score(links: pa.ListArray) -> pa.Array:
        pairs, occurrences = links.flatten().flatten()
        indices = pc.index_in(pairs, broadcast_counts.value["pair"])
        offsets = lengths_to_offsets(links.value_lengths().to_numpy())
        is_best, count = (
            broadcast_counts.value[name]
            .cast(pa.int64())
            .take(indices)
            .fill_null(0)
            .to_numpy()
            for name in ("is_best", "count")
        )

        def weighted_sum(values: np.ndarray | int) -> np.ndarray:
            return row_sums(values * occurrences.to_numpy(), offsets, np.int64)

        return to_struct_array(
            n_links=weighted_sum(1),
            n_best=weighted_sum(is_best),
            count_sum=weighted_sum(count),
        )

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def score_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for links in batches:
            for rows in iter_row_slices(links.offsets.to_numpy(), _LINKS_PER_BLOCK):
                yield score(links[rows])

    return expand_struct(aligned_df, score_blocks(F.coalesce("links", F.array())))


class TokenAligner:
    """Aligns two tokenizers' encodings of a block of texts."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._sides = (a, b)
        self._cache = WordCache(self._sides)

    def align(self, texts: pa.Array, fields: Sequence[str]) -> Iterator[pa.StructArray]:
        """Yield ``fields`` in small chunks, since they need far more memory than the texts."""
        encodings = self._cache.encode(texts)
        for rows in iter_row_slices(get_bytes_and_offsets(texts)[1], _BYTES_PER_MERGE):
            sides = [
                (ids[rows], tokenizer.spellings)
                for tokenizer, ids in zip(self._sides, encodings)
            ]
            expected_bytes = pc.binary_replace_slice(
                texts[rows].cast(pa.binary()), 0, 0, " "
            )
            is_aligned = np.asarray(pc.not_equal(texts[rows], ""))
            for ids, vocab in sides:
                is_aligned = is_aligned & np.asarray(
                    pc.equal(vocab.join(ids), expected_bytes)
                )
            a, b = (_Tokens(ids, is_aligned, vocab) for ids, vocab in sides)
            alignment = _Alignment(a, b, self._numerals)
            yield to_struct_array(**{name: getattr(alignment, name) for name in fields})

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of each id as a decimal string, suffixed with ``,``, ``|`` and ``;`` in turn."""
        n_ids = max(len(tokenizer.spellings.table) for tokenizer in self._sides)
        return pa.array(
            [f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"]
        )


class _Tokens:
    """One side's tokens for consecutive documents, with byte offsets cumulative across documents."""

    def __init__(
        self, encoded: pa.ListArray, is_aligned: np.ndarray, vocab: ByteVocabulary
    ):
        counts = encoded.value_lengths().to_numpy()
        self.ids = encoded.flatten().to_numpy()[np.repeat(is_aligned, counts)]
        self.bounds = lengths_to_offsets(counts * is_aligned)
        offsets = lengths_to_offsets(vocab.lengths[self.ids])
        self.ends = offsets[1:]
        self._starts = pd.DataFrame(
            {"document": offsets_to_row_indices(self.bounds), "start": offsets[:-1]}
        )

    def covering(self, other: "_Tokens") -> np.ndarray:
        """For each token in ``other``, return the index of the token that covers its first byte."""
        starts = self._starts.assign(place=np.arange(len(self.ids)))
        matches = pd.merge_asof(
            other._starts, starts, on="start", by="document", direction="backward"
        )
        return matches["place"].to_numpy(np.int64)


class _Alignment:
    """The overlaps and links of two sides, with an attribute for each of the ``ALIGNMENT_FIELDS``."""

    def __init__(self, a: _Tokens, b: _Tokens, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._numerals = id_strings
        a_to_b = np.arange(len(a.ids)) << _ID_BITS | b.covering(a)
        b_to_a = a.covering(b) << _ID_BITS | np.arange(len(b.ids))
        pairs = np.sort(np.concatenate([a_to_b, b_to_a]), kind="stable")
        a_idx, b_idx = self._overlaps = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], 1 << _ID_BITS
        )
        is_link = a.ends[a_idx] == b.ends[b_idx]
        self._links = a_idx[is_link], b_idx[is_link]
        self._link_bounds = self._links[0].searchsorted(a.bounds)

        self.n_a = np.diff(a.bounds)
        self.n_b = np.diff(b.bounds)
        self.n_overlaps = np.diff(a_idx.searchsorted(a.bounds))
        self.n_groups = np.diff(self._link_bounds)
        self.a_ids = to_list_array(a.ids, a.bounds)
        self.b_ids = to_list_array(b.ids, b.bounds)

    @property
    def overlaps(self) -> pa.Array:
        return self._by_document(*self._overlaps)

    @property
    def group_ends(self) -> pa.Array:
        return self._by_document(*self._links)

    @property
    def links(self) -> pa.Array:
        a_idx, b_idx = self._links
        pair_keys = self._a.ids[a_idx].astype(np.int64) << _ID_BITS | self._b.ids[b_idx]
        codes, pairs = pd.factorize(pair_keys)
        rows = offsets_to_row_indices(self._link_bounds)
        unique_keys, counts = np.unique(rows << _ID_BITS | codes, return_counts=True)
        rows, codes = np.divmod(unique_keys, 1 << _ID_BITS)
        offsets = rows.searchsorted(np.arange(len(self._link_bounds)))
        return to_list_array(
            to_struct_array(pair=pairs[codes], n=counts.astype(np.int32)), offsets
        )

    @property
    def groups(self) -> pa.Array:
        last_a, last_b = self._links
        a_string_idx = 3 * self._a.ids
        b_string_idx = 3 * self._b.ids
        a_string_idx[last_a] += 1
        b_string_idx[last_b] += 2
        run_lengths = np.stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], 1
        ).ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        interleaved = np.empty(len(is_b), np.int32)
        interleaved[~is_b], interleaved[is_b] = a_string_idx, b_string_idx
        by_document = to_list_array(
            self._numerals.take(interleaved), self._a.bounds + self._b.bounds
        )
        return pc.ascii_rtrim(pc.binary_join(by_document, ""), ";")

    def _by_document(self, a_idx: np.ndarray, b_idx: np.ndarray) -> pa.Array:
        offsets = a_idx.searchsorted(self._a.bounds)
        rows = offsets_to_row_indices(offsets)
        a = a_idx - self._a.bounds[rows]
        b = b_idx - self._b.bounds[rows]
        return to_list_array(
            to_struct_array(a=a.astype(np.int32), b=b.astype(np.int32)), offsets
        )
