"""Loading of byte-level BPE vocabularies in the `tokenizers` JSON format, and pre-tokenization.

The file's own normalizer and pre-tokenizer define the word boundaries. They run once per distinct
chunk in a batch, and the merges, implemented elsewhere, run once per distinct word.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendloom.llm.hashing import NOT_BLANK, ByteClass
from spendloom.llm.ragged import Ragged, lengths_to_offsets, run_starts

DEFAULT_FILE = "word_bpe_49k.json"

# Larger batches benefit more from word deduplication.
BATCH_BYTES = 2 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Possible leading bytes of a UTF-8 whitespace character.
_POSSIBLE_WHITESPACE_BYTES = ByteClass(rb"[\s\xC2\xE1-\xE3]")

# Byte-level BPE maps printable bytes to themselves, and the rest in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=0x100)
)

# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Normalizer and word pattern of lowercase vocabularies with an end-of-word suffix. For the Latin
# characters below, Arrow's vectorized lowercase and regex kernels give the same results.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LATIN_PATTERN = r"^[\t\n\r -~\x{A1}-\x{12F}\x{131}-\x{21F}]*$"


def get_default_path() -> str:
    """Return the path to `DEFAULT_FILE` under the directory set in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts as chunk indices, chunks as word indices, and words as byte token ids."""

    texts: Ragged
    chunks: Ragged
    words: Ragged


class Vocabulary:
    """A BPE vocabulary: `tokens` indexed by id, and `merges` as (left, right, merged) ids by rank."""

    def __init__(self, path: str | None = None):
        raw_json = Path(path or get_default_path()).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = config["model"]
        _validate_config(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '$.'})"
        )
        self._splits_latin_in_bulk = _uses_lowercase_pre_tokenizer(config)
        is_known_pre_tokenizer = (
            self._splits_latin_in_bulk or _uses_byte_level_pre_tokenizer(config)
        )
        self._words_end_at_spaces = is_known_pre_tokenizer and " " not in "".join(
            self._added
        )
        self.decodes_bytes = config["decoder"] is not None

        ids = model["vocab"] | self._added
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            self.tokens[token_id] = token
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        _validate_merge_order(self.merges, len(self.tokens))

        chars = map(chr, sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get))
        suffix = model["end_of_word_suffix"]
        ids_by_byte = [(ids[char], ids[char + (suffix or "")]) for char in chars]
        self._inner_ids, self._final_ids = np.array(ids_by_byte, np.int32).T

    def labels(self) -> list[bytes]:
        """Return the decoded bytes of each id, or its token string if there is no decoder."""
        return [
            (
                _token_to_bytes(token)
                if self.decodes_bytes and token not in self._added
                else token.encode()
            )
            for token in self.tokens
        ]

    def split(self, texts: Ragged) -> PreTokenizedTexts:
        """Pre-tokenize a batch into words. Each special token becomes a single-token word."""
        data = texts.values
        # With a known pre-tokenizer, it is safe to split before a space that is followed by a
        # non-whitespace character. With any other, each text stays a single chunk.
        is_boundary = (data[:-1] == ord(" ")) & ~_POSSIBLE_WHITESPACE_BYTES(data[1:])
        spaces = np.flatnonzero(is_boundary & self._words_end_at_spaces)
        chunk_offsets = np.sort(np.concatenate([spaces, texts.offsets]), kind="stable")
        chunk_offsets = chunk_offsets[run_starts(chunk_offsets)]
        chunks = Ragged(data, chunk_offsets).to_binary().dictionary_encode()
        words = self._words_of(chunks.dictionary)
        encoded_words = words.flatten().dictionary_encode()
        return PreTokenizedTexts(
            Ragged(
                chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, texts.offsets)
            ),
            Ragged(
                encoded_words.indices.to_numpy(),
                lengths_to_offsets(words.value_lengths().to_numpy()),
            ),
            self._spelled(encoded_words.dictionary),
        )

    def _words_of(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into a list of words, as bytes."""
        strings = chunks.view(pa.string())
        has_special = pc.match_substring_regex(strings, self._added_pattern.pattern)
        is_latin = pc.and_not(
            pc.match_substring_regex(strings, _LATIN_PATTERN), has_special
        )
        use_arrow = pc.and_(is_latin, self._splits_latin_in_bulk).to_numpy(
            zero_copy_only=False
        )
        fallback_words = map(self._words_in, chunks.filter(~use_arrow).to_pylist())
        parts = [
            _split_latin_words(strings.filter(use_arrow)),
            pa.array(fallback_words, pa.list_(pa.binary())),
        ]
        indices = (
            np.where(
                use_arrow, np.cumsum(use_arrow), use_arrow.sum() + np.cumsum(~use_arrow)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _words_in(self, chunk: bytes) -> list[bytes]:
        words = []
        for part in self._added_pattern.split(chunk.decode(errors="replace")):
            if part in self._added:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                words += [_token_to_bytes(word) for word, _ in pre_tokens]
        return words

    def _spelled(self, words: pa.Array) -> Ragged:
        """Convert each word to byte token ids, or to a single id if it is a special token."""
        word_bytes = Ragged.of_texts(words)
        symbols = self._inner_ids[word_bytes.values]
        last = word_bytes.offsets[1:] - 1
        symbols[last] = self._final_ids[word_bytes.values[last]]
        for row in word_bytes.rows_at(
            np.flatnonzero(word_bytes.values == _SPECIAL_TOKEN_MARKER[0])
        ):
            symbols[word_bytes.offsets[row] : last[row]] = -1
            symbols[last[row]] = self._added[words[row].as_py()[1:].decode()]
        return word_bytes.with_values(symbols).where(symbols >= 0)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _split_latin_words(chunks: pa.Array) -> pa.Array:
    delimited = Ragged.of_texts(
        pc.replace_substring_regex(pc.utf8_lower(chunks), _WORD_PATTERN, r"\0 ")
    )
    non_blank = NOT_BLANK(delimited.values)
    starts, ends = delimited.runs(non_blank)
    words = Ragged(
        delimited.values[non_blank], lengths_to_offsets(ends.values - starts.values)
    )
    return starts.with_values(words.to_binary()).to_lists()


def _uses_lowercase_pre_tokenizer(config: dict) -> bool:
    *splits, last_step = config["pre_tokenizer"].get("pretokenizers", [{}])
    is_lowercase = (config["normalizer"] or {}).get(
        "normalizers"
    ) == _LOWERCASE_NORMALIZERS
    return (
        is_lowercase
        and splits == [_WORD_SPLIT]
        and not last_step.get("use_regex", True)
    )


def _uses_byte_level_pre_tokenizer(config: dict) -> bool:
    return not config["normalizer"] and config["pre_tokenizer"].get("use_regex", False)


def _validate_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the vocabulary must be a byte-level BPE")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if last_step["add_prefix_space"]:
        unsupported.append("add_prefix_space")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"unsupported vocabulary options: {', '.join(unsupported)}")


def _validate_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    """Merging by rank is only well defined if a token is made once, before any merge uses it."""
    ranks = np.arange(len(merges))
    creation_ranks = np.full(vocab_size, -1)
    creation_ranks[merges[:, 2]] = ranks
    left_rank, right_rank, merged_rank = creation_ranks[merges.T]
    if np.any((np.maximum(left_rank, right_rank) >= ranks) | (merged_rank != ranks)):
        raise ValueError(
            "every token must be made by one merge, before any merge uses it"
        )
