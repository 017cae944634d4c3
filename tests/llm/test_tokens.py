"""Test token counting, encoding and decoding against `tokenizers` and a reference BPE."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.llm.ragged import Ragged
from spendloom.llm.token_automaton import ID_TYPE, TokenAutomaton, decode, encode
from spendloom.llm.token_counts import RankedMerges, count_tokens
from spendloom.llm.vocabulary import Vocabulary, get_default_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_df,
    prose,
)

ALPHABET_SIZE = 3


def reference_bpe(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while pairs := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(pairs)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


def make_random_merges(rng):
    """Generate merge rules for random token pairs, including rules that can never apply."""
    tokens = [(symbol,) for symbol in range(ALPHABET_SIZE)]
    merges = []
    for _ in range(rng.randrange(40)):
        left, right = [rng.randrange(rng.randint(1, len(tokens))) for _ in range(2)]
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    return merges


@settings(max_examples=300)
@given(st.integers().map(random.Random))
def test_automaton_and_ranked_merges_match_reference_bpe(rng):
    merges = make_random_merges(rng)
    words = [
        rng.choices(range(ALPHABET_SIZE), [5, 2, 1], k=rng.randint(1, 25))
        for _ in range(40)
    ]
    expected = [reference_bpe(word, merges) for word in words]
    merge_table = np.array(merges, np.int64).reshape(-1, 3)
    batch = Ragged.of_lists(pa.array(words))
    automaton = TokenAutomaton(merge_table, ALPHABET_SIZE + len(merges))
    assert automaton.encode(batch).to_lists().to_pylist() == expected
    assert RankedMerges(merge_table).surviving_symbols(batch).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_ids_and_decoded_text_match_tokenizers_library(spark, file):
    path = str(Path(get_default_path()).with_name(file))
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(path)
    fragments = [*"   \n\t\xa0 'sAé́€1.", "'ll", "<|endoftext|>", "😀"]
    tokens = [
        tokenizer.decode([n]).removesuffix("</w>")
        for n in range(tokenizer.get_vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        " ".join(tokens),
        " ".join("".join(rng.choices(tokens, k=3)) for _ in range(20_000)),
        "".join(map(chr, range(1, 0x3100))),
        *["".join(rng.choices(fragments, k=30)) for _ in range(300)],
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    docs_df = documents(spark, texts)
    assert collect_by_doc_id(count_tokens(docs_df, vocabulary), "n_tokens") == list(
        map(len, expected)
    )
    actual = collect_by_doc_id(
        decode(encode(docs_df, vocabulary), vocabulary), "token_ids", "decoded"
    )
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids, _ in actual] == expected
    assert [text for _, text in actual] == [
        tokenizer.decode(ids, False) for ids in expected
    ]


def test_decode_skips_unknown_and_null_ids(spark):
    vocabulary = Vocabulary()
    ids = np.array([vocabulary.tokens.index("a</w>"), 10**9], ID_TYPE).tobytes()
    df = create_df(spark, [(0, ids), (1, None)], "doc_id long, token_ids binary")
    assert collect_by_doc_id(decode(df, vocabulary), "decoded") == ["a</w>", ""]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda model: model.update(dropout=0.1), "dropout"),
        (lambda model: model["merges"].reverse(), "before any merge uses it"),
    ],
)
def test_rejects_unsupported_vocabulary_config(tmp_path, change, complaint):
    config = json.loads(Path(get_default_path()).read_text(encoding="utf-8"))
    change(config["model"])
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=complaint):
        Vocabulary(str(tmp_path / "changed.json"))


def test_pretokens_containing_spaces_are_not_split(spark, tmp_path):
    config = json.loads(Path(get_default_path()).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": "[^.]+"}
    (tmp_path / "sentences.json").write_text(json.dumps(config))
    encoded_df = encode(
        documents(spark, [prose(1)]), Vocabulary(str(tmp_path / "sentences.json"))
    )
    expected = Tokenizer.from_str(json.dumps(config)).encode(prose(1)).ids
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        np.array(expected, ID_TYPE).tobytes()
    ]
