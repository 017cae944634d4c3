"""BPE encoding and decoding with a tokenization automaton.

The merges are compiled into a deterministic finite automaton (DFA) over tokens that accepts exactly
the sequences BPE can produce (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). It accepts exactly one tokenization of each word, so encoding only needs
table lookups; no pair is ranked or merged at run time. Decoding emits the labels of the arcs taken.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per text, the
format training data loaders read. Null and empty texts have no ids and decode to an empty string.
Invalid UTF-8 is read as the replacement character, and unknown ids are skipped when decoding.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.llm.frames import Columns, map_texts, slice_batches
from spendloom.llm.ragged import (
    Ragged,
    count_up_to,
    find,
    lengths_to_offsets,
    concat_ranges,
)
from spendloom.llm.vocabulary import BATCH_BYTES, Vocabulary

ID_TYPE = np.dtype("<u4")

_START_STATE = 0
_WORDS_PER_BATCH = 5_000
_PART_BYTES = 1 << 18

# A state is identified by its missing arcs, stored as column ranges of the transition table.
State = tuple[tuple[int, int], ...]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize documents into (`doc_id`, `n_tokens`, `token_ids`), without BOS or EOS tokens.

    `and_decode` also adds the output of `decode`, avoiding a second Python worker per task.
    """
    compiled = TokenAutomaton(vocabulary.merges, len(vocabulary.tokens))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, compiled, ArcLabels(vocabulary))
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocab, automaton, labels = tokenizer_bc.value
        pre_tokenized = vocab.split(Ragged.of_texts(batch["text"]))
        row_offset = 0
        chunk_tokens = pre_tokenized.chunks.expand(
            automaton.encode(pre_tokenized.words)
        )
        # Ids and their labels use far more memory than the words, so emit them in small batches.
        for part in slice_batches([batch], size=_PART_BYTES):
            ids = pre_tokenized.texts.take(row_offset + np.arange(len(part))).expand(
                chunk_tokens
            )
            columns = {"n_tokens": ids.lengths, "token_ids": ids.to_binary()}
            decoded = {"decoded": labels.along(ids)} if and_decode else {}
            yield pa.record_batch({"doc_id": part["doc_id"], **columns, **decoded})
            row_offset += len(part)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(encode_batch, slice_batches(batches, size=BATCH_BYTES))
        )

    new_fields = StructType.fromDDL(
        "n_tokens long, token_ids binary" + ", decoded string" * and_decode
    )
    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        encode_partition, StructType([texts.schema[0], *new_fields])
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column, including special tokens."""
    labels_bc = df.sparkSession.sparkContext.broadcast(ArcLabels(vocabulary))

    def decode_batch(packed: Ragged) -> Columns:
        if np.any(packed.offsets % ID_TYPE.itemsize):
            raise ValueError("token_ids must hold whole 32-bit integers")
        ids = Ragged(packed.values.view(ID_TYPE), packed.offsets // ID_TYPE.itemsize)
        return {"decoded": labels_bc.value.along(ids)}

    input_df = df.withColumn("decoded", F.col("token_ids"))
    return map_texts(input_df, decode_batch, "decoded string", column="decoded")


class ArcLabels:
    """Output labels of the automaton's arcs, used to decode token ids.

    With a byte-level decoder, ids decode to their bytes. Without a decoder, they decode to the
    vocabulary's token strings, joined by spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._labels = pa.array(vocabulary.labels(), pa.binary())
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def along(self, token_ids: Ragged) -> pa.Array:
        """Decode each row of token ids to a string."""
        token_ids = token_ids.where(token_ids.values < len(self._labels))
        labels = token_ids.with_values(self._labels.take(token_ids.values)).to_lists()
        joined = pc.binary_join(labels, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class TokenAutomaton:
    """A tokenization DFA in which every state accepts and arcs with the same label share a target.

    A dense state-by-token transition table would have a billion cells. However, a merged token
    inherits the arcs its left token had at merge time, so with suitably ordered columns each merge
    removes one contiguous range of arcs. Only the boundaries of those ranges are stored.
    """

    def __init__(self, merges: np.ndarray, size: int):
        self._size, rules = size, merges.tolist()
        columns, subtree_sizes = _compute_column_order(rules, size)
        targets = _build_token_states(rules, columns, subtree_sizes)
        state_ids = {(): _START_STATE}
        self._targets = np.zeros(size, np.int64)
        for token, state in targets.items():
            self._targets[token] = state_ids.setdefault(state, len(state_ids))
        self._columns = np.array(columns)
        self._gaps = np.concatenate(
            [
                state_id * (size + 1) + _get_missing_arc_boundaries(state)
                for state, state_id in state_ids.items()
            ]
        )
        self._build_trie([rule for rule in rules if rule[2] in targets])

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states * (self._size + 1) + self._columns[tokens]
        return count_up_to(self._gaps, cells) % 2 == 0

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids of each word, given as a non-empty sequence of byte token ids."""
        batches = np.array_split(
            np.arange(len(words)), len(words) // _WORDS_PER_BATCH + 1
        )
        parts = [self._accepted_paths(words.take(batch)) for batch in batches]
        ids = np.concatenate([part.values for part in parts]).astype(ID_TYPE)
        return Ragged(
            ids, lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
        )

    def _accepted_paths(self, words: Ragged) -> Ragged:
        """Find each word's accepted token sequence by dynamic programming.

        Every prefix has exactly one accepted path, so all words advance one symbol at a time.
        """
        depths = concat_ranges(0, words.lengths)
        first, last, tokens = self._labels_in(words)
        order = np.argsort(depths[last])
        first = first[order]
        last = last[order]
        tokens = tokens[order]
        # Indexed by the position of a prefix's last symbol. The extra slot is the empty prefix.
        states = np.full(len(depths) + 1, _START_STATE)
        final_arcs = np.zeros(len(depths), np.int64)
        sources = np.where(depths[first] > 0, first - 1, len(depths))
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(depths[last])).tolist()
        ):
            accepted = (
                low
                + self.has_arc(states[sources[low:high]], tokens[low:high]).nonzero()[0]
            )
            final_arcs[last[accepted]] = accepted
            states[last[accepted]] = self._targets[tokens[accepted]]

        is_token_end = np.zeros(len(depths), bool)
        positions = words.offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = sources[final_arcs[positions]]
            positions = positions[positions < len(depths)]
        return words.with_values(tokens[final_arcs]).where(is_token_end)

    def _labels_in(self, words: Ragged) -> np.ndarray:
        """Return the first position, last position and id of every token match within a word."""
        has_next = words.starts_window(2)
        first = last = np.arange(len(words.values))
        nodes, matches = words.values.astype(np.int64), []
        while True:
            matches.append(np.stack([first, last, nodes])[:, nodes < self._size])
            active = np.flatnonzero(has_next[last])
            if not len(active):
                return np.hstack(matches)
            branches = find(
                self._branches, nodes[active] << 32 | words.values[last[active] + 1]
            )
            active = active[branches >= 0]
            nodes = self._children[branches[branches >= 0]]
            first, last = first[active], last[active] + 1

    def _build_trie(self, merges: list[list[int]]) -> None:
        """Build a trie of the tokens' symbol sequences. A terminal node's id is its token id."""
        sequences = {token: (token,) for token in range(self._size)}
        for left, right, merged in merges:
            sequences[merged] = sequences[left] + sequences[right]
        nodes = {sequence: token for token, sequence in sequences.items()}
        for sequence in sequences.values():
            for length in range(2, len(sequence)):
                nodes.setdefault(sequence[:length], self._size + len(nodes))
        branches = sorted(
            (nodes[sequence[:-1]] << 32 | sequence[-1], node)
            for sequence, node in nodes.items()
            if len(sequence) > 1
        )
        self._branches, self._children = (
            np.array(branches, np.int64).reshape(-1, 2).T.copy()
        )


def _compute_column_order(
    merges: list[list[int]], size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and subtree size, including the token itself.

    A merged token is a child of its left token. Descendants occupy the columns right after their
    ancestor, latest merge first.
    """
    subtree_sizes = [1] * size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    widths = np.array(subtree_sizes)
    widths[[merged for _, _, merged in merges]] = 0
    columns = lengths_to_offsets(widths)[:-1].tolist()
    remaining_slots = subtree_sizes.copy()
    for left, _, merged in merges:
        remaining_slots[left] -= subtree_sizes[merged]
        columns[merged] = columns[left] + remaining_slots[left]
    return columns, subtree_sizes


def _build_token_states(
    merges: list[list[int]], columns: list[int], subtree_sizes: list[int]
) -> dict[int, State]:
    """Compute each token's target state, starting from a single state with an arc for every byte.

    A merge adds an arc for the merged token that bypasses every path through its two parts. It then
    points the left token at a copy of its state with no arc for the right token, and therefore none
    for the right token's future descendants. If no such path remains, the token is unreachable.
    """
    merged_ids = {merged for _, _, merged in merges}
    targets: dict[int, State] = {
        token: () for token in range(len(columns)) if token not in merged_ids
    }
    remaining_sizes = subtree_sizes.copy()
    for left, right, merged in merges:
        column = columns[right]
        parts_reachable = left in targets and right in targets
        if parts_reachable and not any(
            low <= column < high for low, high in targets[left]
        ):
            targets[merged] = targets[right]
            targets[left] += ((column, column + remaining_sizes[right]),)
        remaining_sizes[left] -= subtree_sizes[merged]
    return targets


def _get_missing_arc_boundaries(state: State) -> np.ndarray:
    """Merge a state's missing arc ranges and return them as alternating start and end columns."""
    boundaries: list[int] = []
    for low, high in sorted(state):
        if boundaries and low <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], high)
        else:
            boundaries += [low, high]
    return np.array(boundaries, np.int64)
