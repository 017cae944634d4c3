"""Restore words that were obfuscated to evade a filter, using noisy-channel decoding.

The channel substitutes lookalikes for letters (`h4te`), inserts separators (`h a t e`) and repeats
letters (`haaate`). A span with any of these patterns is expanded into a lattice of candidates, and
the Viterbi algorithm picks the most likely decoding under the channel model and a character-level
language model. The language model is trained on the unobfuscated words of the whole corpus,
regardless of language. All other text is unambiguous and is only lowercased.
"""

from functools import lru_cache
from math import log
from string import ascii_lowercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import count_keys, map_texts
from spendloom.llm.hashing import LETTER, ByteClass
from spendloom.llm.ragged import Ragged, coverage_mask

# Maps each lookalike character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# Log probabilities of the per-character channel operations within an obfuscated span.
_SIGN_FOR_LETTER = log(0.2)
_SIGN_AS_MEANT = log(0.002)
_REPETITION = log(0.3)
_SEPARATOR = log(0.5)

_TOKEN_BYTES = ByteClass(rb"[a-z0-9@$!|+\x80-\xFF]")
_LOOKALIKE_BYTES = ByteClass(b"[%s]" % "".join(LOOKALIKES).encode())
_SEPARATORS = " .-_*"
_SEPARATOR_BYTES = ByteClass(rb"[ .\-_*]")

# The vocabulary is an end-of-word symbol, a to z, and shared classes for all other letters, so the
# model size is independent of the corpus. A history is an integer in base `_SYMBOLS`, and 0 marks
# the start of a word.
_WORD_END, _FIRST_CLASS, _SYMBOLS = 0, 27, 44
_ORDER = 4
_HISTORIES = _SYMBOLS ** (_ORDER - 1)
_CACHED, _LONGEST_CACHED = 1 << 16, 64

# Maps a character's last byte to its symbol. Non-letters map to the end-of-word symbol.
_SYMBOL_OF = bytes(
    [ascii_lowercase.find(chr(byte)) + 1 for byte in range(0x80)]
    + [_FIRST_CLASS + byte % (_SYMBOLS - _FIRST_CLASS) for byte in range(0x80, 0x100)]
)
_CONTINUATION = ByteClass(rb"[\x80-\xBF]")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced, as `lower_case` requires."""
    return F.make_valid_utf8("text").alias("text")


def lower_case(texts: Ragged) -> Ragged:
    return Ragged.of_texts(pc.utf8_lower(texts.to_binary().view(pa.string())))


def obfuscation_mask(texts: Ragged) -> np.ndarray:
    """Return a per-byte mask of the potentially obfuscated spans in lowercased texts."""
    data = texts.values
    letters = LETTER(data)
    lookalikes = _LOOKALIKE_BYTES(data)
    in_text = texts.starts_window(2)[:-1]
    is_suspect = np.zeros(len(data), bool)
    is_suspect[:-1] = lookalikes[:-1] & letters[1:] & in_text
    is_suspect[1:] |= letters[:-1] & lookalikes[1:] & in_text & (data[1:] != ord("!"))
    is_repeat = (data[1:] == data[:-1]) & letters[1:] & in_text
    is_suspect[2:] |= is_repeat[1:] & is_repeat[:-1]

    tokens, ends = texts.runs(_TOKEN_BYTES(data))
    starts, ends = tokens.values, ends.values
    suspect_tokens = np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
    # A single-character token is one ASCII byte, or two bytes in a non-ASCII alphabet.
    is_single_char = ends - starts == 1 + (data[starts] >= 0x80)
    is_spaced_pair = (
        is_single_char[:-1] & is_single_char[1:] & tokens.starts_window(2)[:-1]
    )
    is_spaced_pair &= (starts[1:] == ends[:-1] + 1) & _SEPARATOR_BYTES(data[ends[:-1]])
    spaced_runs = np.flatnonzero(is_spaced_pair[:-1] & is_spaced_pair[1:])
    first = np.append(suspect_tokens, spaced_runs)
    last = np.append(suspect_tokens, spaced_runs + 2)
    return coverage_mask(len(data), starts[first], ends[last])


class Deobfuscator:
    """Noisy-channel decoder backed by a within-word character 4-gram language model."""

    def __init__(self, log_probabilities: np.ndarray):
        self._log_probabilities = log_probabilities
        self._remembered = lru_cache(_CACHED)(self._viterbi)

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._log_probabilities,)

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the language model on the n-gram counts of all unobfuscated words."""
        ngram_counts = count_keys(
            docs.select(valid_text()), _unobfuscated_ngrams
        ).toArrow()
        counts = np.zeros((_SYMBOLS,) * _ORDER)
        counts.flat[ngram_counts["key"].to_numpy()] = ngram_counts["count"].to_numpy()
        return cls(np.log(_witten_bell(counts)).astype(np.float32).ravel())

    def restore(self, docs: DataFrame) -> DataFrame:
        """Return (`doc_id`, `restored`), with each text lowercased and deobfuscated."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def restore_texts(texts: Ragged) -> dict[str, pa.Array]:
            return {
                "restored": model.value.restore_batch(texts)
                .to_binary()
                .view(pa.string())
            }

        return map_texts(
            docs.select("doc_id", valid_text()), restore_texts, "restored string"
        )

    def restore_batch(self, texts: Ragged) -> Ragged:
        texts = lower_case(texts)
        starts, ends = texts.runs(obfuscation_mask(texts))
        raw = texts.values.tobytes()
        parts = []
        length_deltas = [0]
        cursor = 0
        for start, end in zip(
            starts.values.tolist(), ends.values.tolist(), strict=True
        ):
            replacement = self.likeliest_reading(raw[start:end].decode()).encode()
            parts += [raw[cursor:start], replacement]
            length_deltas.append(len(replacement) - (end - start))
            cursor = end
        restored = np.frombuffer(b"".join([*parts, raw[cursor:]]), np.uint8)
        return Ragged(
            restored, texts.offsets + np.cumsum(length_deltas)[starts.offsets]
        )

    def likeliest_reading(self, span: str) -> str:
        """Return the most likely decoding of a span.

        Only short spans are cached, since encoded files would otherwise exhaust worker memory.
        """
        decode = self._remembered if len(span) <= _LONGEST_CACHED else self._viterbi
        return decode(span)

    def _viterbi(self, span: str) -> str:
        """Run Viterbi decoding. Each state is an n-gram history with its best path in reverse."""
        best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for previous, character in zip(" " + span, span, strict=False):
            next_best: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_score in _arcs(character, character == previous):
                for history, (score, path) in best.items():
                    state, lm_score = self._extend(history, candidate)
                    total = score + channel_score + lm_score
                    if state not in next_best or total > next_best[state][0]:
                        next_best[state] = total, (candidate, path)
            best = next_best
        final_state = max(
            best, key=lambda state: best[state][0] + self._extend(state, " ")[1]
        )
        decoded, path = [], best[final_state][1]
        while path:
            candidate, path = path
            decoded.append(candidate)
        return "".join(reversed(decoded))

    def _extend(self, history: int, candidate: str) -> tuple[int, float]:
        """Return the next history and log probability for a candidate character (may be empty)."""
        if not candidate or not (history or _is_letter(candidate)):
            return history, 0.0
        symbol = _SYMBOL_OF[candidate.encode()[-1]]
        ngram = history * _SYMBOLS + symbol
        return (
            0 if symbol == _WORD_END else ngram % _HISTORIES
        ), self._log_probabilities.item(ngram)


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities along the last axis.

    Histories with more distinct continuations give more weight to the lower-order model.
    """
    lower_order = _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _is_letter(character: str) -> bool:
    return character.isalpha() or not character.isascii()


@lru_cache(_CACHED)
def _arcs(character: str, repeats: bool) -> list[tuple[str, float]]:
    """Return the candidate decodings of a character with their channel log probabilities."""
    if character in _SEPARATORS:
        return [(character, 0.0), ("", _SEPARATOR)]
    arcs = [
        (
            character,
            0.0 if _is_letter(character) or character == "!" else _SIGN_AS_MEANT,
        )
    ]
    arcs += [(letter, _SIGN_FOR_LETTER) for letter in LOOKALIKES.get(character, "")]
    return [*arcs, ("", _REPETITION)] if repeats else arcs


def _unobfuscated_ngrams(piece: pa.RecordBatch) -> np.ndarray:
    """Return the n-grams of unobfuscated words as flat indices into the model's table."""
    texts = lower_case(Ragged.of_texts(piece["text"]))
    symbols = np.frombuffer(texts.values.tobytes().translate(_SYMBOL_OF), np.uint8)
    is_last_byte = ~np.roll(_CONTINUATION(texts.values), -1)
    clean_symbols = np.insert(
        symbols * ~obfuscation_mask(texts), texts.offsets, _WORD_END
    )
    clean_symbols = clean_symbols[np.insert(is_last_byte, texts.offsets, True)].astype(
        np.int32
    )

    ngrams = clean_symbols.copy()
    in_word = np.ones(len(clean_symbols), bool)
    for lag in range(1, _ORDER):
        lagged = np.roll(clean_symbols, lag)
        in_word &= lagged != _WORD_END
        ngrams += lagged * in_word * _SYMBOLS**lag
    return ngrams[ngrams > 0]
