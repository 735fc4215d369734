"""Streaming byte-pair encoding (BPE) and decoding, with bounded state between input chunks."""

import codecs
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from fieldbrief.llm.blocks import get_bytes_and_offsets
from fieldbrief.llm.merges import BYTE_TO_UNICODE, MergeList

# The two published pre-tokenization patterns that the encoder supports: one keeps leading spaces
# (the ``ByteLevel`` default) and the other drops whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# With either pattern, a word is complete once this many characters follow it.
_WORD_LOOKAHEAD = 3

# Beyond Latin letters and common punctuation, Unicode versions differ on case, composition and
# letter classification. Such text is normalized and split with the tokenizer's own Unicode tables.
_STABLE_CHARACTERS = "".join(map(chr, [*range(0x300), *range(0x2010, 0x2028)]))
_UNSTABLE_CHARACTER_PATTERN = re.compile(f"[^{re.escape(_STABLE_CHARACTERS)}]")
_LAST_STARTER_PATTERN = regex.compile(r"(?r)[^\p{M}\u1160-\u11ff]")
_EMPTY_IDS = np.zeros(0, np.int32)


class EncodingStep(NamedTuple):
    """A unit of encoder output: finalized token ids, followed by complete words not yet merged."""

    ids: np.ndarray
    words: list[str | bytes]


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or model["continuing_subword_prefix"]
            or model["dropout"]
        ):
            raise ValueError("Only plain byte-pair models are supported.")
        self._suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeList(model["vocab"], merges, self._suffix)

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.longest_special = max(map(len, self.specials), default=0)

        self._normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        pattern = _get_pretokenizer_pattern(config)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._settled_pattern = _compile_for_stable_characters(pattern)

        token_to_id = model["vocab"] | self.specials
        self._spellings = sorted(token_to_id, key=token_to_id.get)
        self._has_decoder = config["decoder"] is not None

    def normalize(self, text: str) -> str:
        """Normalize text, matching the tokenizer's normalizer except for whitespace handling."""
        if self._normalizer is None:
            return text
        return (
            text.lower()
            if _is_normalization_stable(text)
            else self._normalizer.normalize_str(text)
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize normalized text into words. Merges never cross word boundaries."""
        if _is_normalization_stable(text):
            return self._settled_pattern.findall(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def decoder(self, natural: bool = False) -> "StreamDecoder":
        """Build the configured decoder, or one that joins raw tokens with spaces if there is none.

        With ``natural``, tokens always decode to their bytes and the end-of-word suffix to a space.
        """
        if not (natural or self._has_decoder):
            return StreamDecoder([token.encode() for token in self._spellings], b" ")
        unicode_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(BYTE_TO_UNICODE)
        }

        def token_to_bytes(token: str) -> bytes:
            if token in self.specials:
                return token.encode()
            stem = token.removesuffix(self._suffix)
            return stem.translate(unicode_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        return StreamDecoder([token_to_bytes(token) for token in self._spellings], b"")


class StreamEncoder:
    """Encodes text from arbitrarily split chunks, emitting output once it is final.

    Between chunks it buffers text that could still become a special token or combine with an
    accent, a few characters that could still extend a word, and at most twice the merge list's
    lookahead of an incomplete word. The buffer only grows further on an unbroken run of combining
    marks, which normalization has to sort as a whole.
    """

    def __init__(self, tokenizer: BytePairTokenizer):
        self._code = tokenizer
        self._raw = ""
        self._normalized = ""
        self._open_word = b""

    @property
    def held_back(self) -> int:
        """The size of the buffered state, in characters and bytes."""
        return len(self._raw) + len(self._normalized) + len(self._open_word)

    def feed(self, chunk: str, last: bool = False) -> Iterator[EncodingStep]:
        """Encode the next chunk of text, flushing all buffers if it is the ``last`` one."""
        *segments, tail = self._code.special_pattern.split(self._raw + chunk)
        for text, special_token in zip(segments[0::2], segments[1::2]):
            yield from self._cut(text, last=True)
            yield EncodingStep(
                np.array([self._code.specials[special_token]], np.int32), []
            )
        stable_end = len(tail)
        if not last:
            starter = _LAST_STARTER_PATTERN.search(
                tail, 0, max(stable_end - self._code.longest_special, 0)
            )
            stable_end = starter.start() if starter else 0
        self._raw = tail[stable_end:]
        yield from self._cut(tail[:stable_end], last)

    def _cut(self, raw_text: str, last: bool) -> Iterator[EncodingStep]:
        text = self._normalized + self._code.normalize(raw_text)
        words = self._code.words(text)
        buffer_start, partial_word = len(text), ""
        while words and not last:
            start = text.rindex(words[-1], 0, buffer_start)
            if start + len(words[-1]) + _WORD_LOOKAHEAD <= len(text):
                break
            buffer_start, partial_word = start, words.pop()
        if words and self._open_word:
            words[0], self._open_word = self._open_word + words[0].encode(), b""
        yield EncodingStep(_EMPTY_IDS, words)

        # Only the last few characters of a long word are needed to find where it ends.
        stable_prefix = partial_word[: -_WORD_LOOKAHEAD - 1]
        self._open_word += stable_prefix.encode()
        self._normalized = text[buffer_start + len(stable_prefix) :]
        if len(self._open_word) > 2 * self._code.merges.lookahead:
            ids, self._open_word = self._code.merges.encode_stable(self._open_word)
            yield EncodingStep(ids, [])


class StreamDecoder:
    """Decodes token ids to text, buffering only the bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped. The decoder resets
    after the ``last`` ids of a text, so it can be reused.
    """

    def __init__(self, tokens: list[bytes], separator: bytes):
        self._tokens = pa.array([separator + token for token in tokens], pa.binary())
        self._separator_size = len(separator)
        self._begun = False
        self._unfinished = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Decode the next ids and return the newly completed text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        data = get_bytes_and_offsets(self._tokens.take(valid_ids))[0][
            0 if self._begun else self._separator_size :
        ]
        data = self._unfinished + data.tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self._unfinished = data[consumed:]
        self._begun = not last and (self._begun or len(valid_ids) > 0)
        return text


def _is_normalization_stable(text: str) -> bool:
    is_latin_1 = len(text.encode("latin-1", "ignore")) == len(text)
    return is_latin_1 or not _UNSTABLE_CHARACTER_PATTERN.search(text)


def _compile_for_stable_characters(pattern: str) -> re.Pattern:
    """Compile the pattern with its Unicode classes expanded, which makes it several times faster."""

    def expand_class(class_match: re.Match) -> str:
        return (
            f"[{re.escape(''.join(regex.findall(class_match[0], _STABLE_CHARACTERS)))}]"
        )

    return re.compile(re.sub(r"\[.*?\]|\\p\{.\}|\\[sS]", expand_class, pattern))


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer's regex, or raise if the configuration does not support streaming."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer_types = [step["type"] for step in normalizer.get("normalizers", [])]
    if byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]:
        patterns = [split.get("pattern") for split in splits]
        if byte_level["use_regex"] and not splits and not normalizer:
            return _SPACE_PREFIXED_WORD_PATTERN
        if patterns == [{"Regex": _BARE_WORD_PATTERN}] and normalizer_types == [
            "NFC",
            "Replace",
            "Lowercase",
        ]:
            return _BARE_WORD_PATTERN
    raise ValueError("This tokenizer's normalizer or pre-tokenizer is not supported.")
