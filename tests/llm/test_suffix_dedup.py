import random
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import sorted_runs
from spendloom.llm.sorted_runs import Run, merge
from spendloom.llm.suffix_dedup import SuffixDedup
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    create_df,
    prose,
)

STRINGS = st.text("ab\0", max_size=9).map(str.encode)


def noise(seed, size, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return "".join(random.Random(seed).choices(alphabet, k=size))


@settings(max_examples=300)
@given(st.lists(st.lists(STRINGS).map(sorted), max_size=7))
def test_loser_tree_merges_without_rescanning_known_prefixes(runs):
    lcp_runs = list(map(Run.of, runs))
    original_common_prefix = sorted_runs.common_prefix
    match_lengths = []

    def common_prefix_spy(first, second, known_lcp):
        match_lengths.append(
            original_common_prefix(first, second, known_lcp) - known_lcp
        )
        return known_lcp + match_lengths[-1]

    with patch.object(sorted_runs, "common_prefix", common_prefix_spy):
        merged = list(merge(lcp_runs))
    sorted_strings = sorted(sum(runs, []))
    lcps = [len(commonprefix(pair)) for pair in pairwise([b"", *sorted_strings])]
    assert [runs[run][position] for run, position, _ in merged] == sorted_strings
    assert [lcp for _, _, lcp in merged] == lcps
    assert sum(match_lengths) == sum(lcps) - sum(sum(run.shared) for run in lcp_runs)


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    texts = [*EDGE_CASE_TEXTS, "é" * 201, "b" * 400, "c" * 401, noise(0, 250) * 3]
    for seed, size in enumerate([399, 400, 401, 655, 656] * 4, start=1):
        passage = noise(seed, size)
        texts += [
            f"{noise(-seed - 99, seed * 17, 'XY')}<{passage}>",
            f"{passage}]{seed}",
        ]
    full_text = noise(77, 600)
    texts += [full_text, full_text[:300], full_text[300:], f"{prose(3)}<{prose(3)}>"]
    texts += [apply_random_edits(prose(4, 600), seed, 6) for seed in range(5)]
    result_df = SuffixDedup().remove(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "spans", "kept"
    ) == brute_force.remove_repeated_spans(texts, 400)


@pytest.mark.parametrize(("length", "per_core"), [(14, 10_000), (14, 3), (60, 1)])
def test_matches_brute_force_for_any_partitioning_of_frequent_cores(
    spark, length, per_core
):
    passage = noise(0, 90, "ab")
    texts = [
        noise(n, n % 70, "ab") + passage[: n % 91] + noise(~n, 9) for n in range(200)
    ]
    dedup = SuffixDedup(length, suffixes_per_bucket=50, suffixes_per_core=per_core)
    result_df = dedup.remove(documents(spark, texts, parts=5))
    assert collect_by_doc_id(
        result_df, "spans", "kept"
    ) == brute_force.remove_repeated_spans(texts, length)


def test_deduplicates_by_content_not_doc_id(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2))]
    result_df = SuffixDedup().remove(create_df(spark, rows, "doc_id long, text string"))
    assert sorted(row.kept for row in result_df.collect()) == [
        b"",
        b"",
        prose(2).encode(),
    ]


@pytest.mark.parametrize(("min_words", "per_core"), [(51, 2_000), (3, 2)])
def test_word_level_repeats_are_reported_but_not_removed(spark, min_words, per_core):
    passage = " ".join(noise(0, 70, "abé"))
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.replace(" ", "\t\n"),
        f"{prose(3, 55)} {prose(3, 55)}",
    ]
    texts += [f"before{n} {passage[n % 60 :]} after{n}" for n in range(300)]
    texts += [apply_random_edits(prose(4, 400), seed, 6) for seed in range(5)]
    result_df = SuffixDedup(suffixes_per_core=per_core).remove(
        documents(spark, texts), min_words
    )
    rows = collect_by_doc_id(result_df, "spans", "kept", "passages", "n_repeated_words")
    assert [row[:2] for row in rows] == brute_force.remove_repeated_spans(texts, 400)
    assert [row[2:] for row in rows] == brute_force.find_repeated_passages(
        texts, min_words
    )
