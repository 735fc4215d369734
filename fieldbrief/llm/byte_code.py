"""A byte-level BPE tokenizer that encodes texts and decodes token ids one block at a time."""

import base64
import json
import sys
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from fieldbrief.llm.arrays import to_list_array, lengths_to_offsets
from fieldbrief.llm.blocks import get_bytes_and_offsets
from fieldbrief.llm.merges import BYTE_TO_UNICODE
from fieldbrief.llm.rank_queue import RankedMerges

# The GPT-2 pre-tokenization pattern: contractions, then runs of letters, digits or other symbols
# with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRETOKEN_BATCH_SIZE = 1 << 18
_UNASSIGNED_CHAR = "\uffff"


class ByteVocabulary:
    """Maps token ids to their bytes. Unknown ids map to empty bytes."""

    def __init__(self, id_to_bytes: Mapping[int, bytes]):
        self._unused = max(id_to_bytes) + 1
        self.table = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unused + 1)], pa.binary()
        )
        self.lengths = np.diff(get_bytes_and_offsets(self.table)[1])

    def join(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().to_numpy()
        safe_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unused), flat_ids, self._unused
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pc.binary_join(to_list_array(self.table.take(safe_ids), offsets), b"")


class PreTokenizer:
    """Splits text into regex matches, treating ``recent_chars`` as unassigned code points."""

    def __init__(self, pattern: str, recent_chars: str = ""):
        self.pattern = pattern
        self._compiled = regex.compile(pattern)
        self._recent = frozenset(recent_chars)
        self._masks = dict.fromkeys(map(ord, recent_chars), _UNASSIGNED_CHAR)

    def split(self, text: str) -> Iterator[list[str]]:
        """Yield the text's pre-tokens in batches of bounded size."""
        skip_masking = text.isascii() or self._recent.isdisjoint(text)
        if (
            skip_masking
            and len(text) <= _PRETOKEN_BATCH_SIZE
            and not self._compiled.groups
        ):
            yield self._compiled.findall(text)
            return
        matches = self._compiled.finditer(
            text if skip_masking else text.translate(self._masks)
        )
        while batch := [
            text[slice(*match.span())]
            for match in islice(matches, _PRETOKEN_BATCH_SIZE)
        ]:
            yield batch


class ByteLevelTokenizer:
    """A BPE tokenizer made up of a pre-tokenizer, ranked merges and a byte vocabulary.

    With ``ignore_merges``, a pre-token found in the vocabulary gets that id regardless of merges.
    """

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        merges: RankedMerges,
        vocab: ByteVocabulary,
        ignore_merges: bool,
    ):
        self.splitter = pre_tokenizer
        self.spellings = vocab
        self._merges = merges
        self._whole_pieces = ignore_merges

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE once per distinct pre-token in the block."""
        chunks = [pa.array([], pa.string())]
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            for batch in self.splitter.split(text):
                chunks.append(pa.array(batch, pa.string()))
                counts[row] += len(batch)
        pretokens = pa.concat_arrays(chunks).dictionary_encode()
        encoded = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[lengths_to_offsets(counts)]
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        merged = to_list_array(*self._merges.apply(*get_bytes_and_offsets(pretokens)))
        if not self._whole_pieces:
            return merged
        vocab_ids = pc.index_in(pretokens.cast(pa.binary()), self.spellings.table)
        singletons = to_list_array(
            vocab_ids.fill_null(0), np.arange(len(pretokens) + 1)
        )
        use_vocab_id = pc.and_(
            vocab_ids.is_valid(), pc.greater(merged.value_lengths(), 1)
        )
        return (
            pc.if_else(use_vocab_id, singletons, merged)
            if use_vocab_id.true_count
            else merged
        )


def build_tokenizer_from_ranks(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> ByteLevelTokenizer:
    """Build a tokenizer that merges two tokens at the rank of their concatenation. Ranks are also ids."""
    pair_ranks = {
        (ranks[token[:i]], ranks[token[i:]]): rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    merges = RankedMerges(_byte_ids(ranks), pair_ranks, range(max(ranks.values()) + 1))
    vocab = ByteVocabulary({rank: token for token, rank in ranks.items()})
    return ByteLevelTokenizer(
        PreTokenizer(pattern, recent_characters()), merges, vocab, True
    )


def parse_rank_file(content: bytes, pattern: str = SPLIT_PATTERN) -> ByteLevelTokenizer:
    """Parse a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return build_tokenizer_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def parse_tokenizer_json(content: bytes) -> ByteLevelTokenizer:
    """Parse a ``tokenizer.json``, raising ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError("This tokenizer does more than byte-level byte-pair encoding.")

    vocab = model["vocab"]
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
    bytes_to_id = {
        bytes(map(char_to_byte.__getitem__, token)): token_id
        for token, token_id in vocab.items()
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pair_ranks = {
        (vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)
    }
    return ByteLevelTokenizer(
        PreTokenizer(SPLIT_PATTERN, recent_characters()),
        RankedMerges(
            _byte_ids(bytes_to_id),
            pair_ranks,
            [vocab[left + right] for left, right in pairs],
        ),
        ByteVocabulary({token_id: token for token, token_id in bytes_to_id.items()}),
        model.get("ignore_merges", False),
    )


@cache
def recent_characters() -> str:
    """Return the Unicode characters assigned in ``regex`` but not yet in the native tokenizers.

    Those libraries treat such letters as symbols, so they must be split as symbols to get the same ids.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    assigned = "".join(regex.findall(r"[^\p{Cn}\p{Co}]+", all_chars))
    return normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned)


def _byte_ids(bytes_to_id: Mapping[bytes, int]) -> list[int]:
    byte_tokens = [bytes([byte]) for byte in range(256)]
    if missing := [token for token in byte_tokens if token not in bytes_to_id]:
        raise ValueError(f"The vocabulary has no token for the byte {missing[0]!r}.")
    return [bytes_to_id[token] for token in byte_tokens]
