import random
from unittest.mock import patch

import pytest
from pyspark.sql import Row

from spendloom.llm import overlap_join
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.overlap_join import choose_size_boundary
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    create_df,
    prose,
)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_mixed_corpus():
    rng, footer = random.Random(1), prose(99, 60)
    originals = [
        prose(seed, rng.choice([9, 14, 30, 80, 200, 700])) for seed in range(40)
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *originals[::2],
        *[
            apply_random_edits(rng.choice(originals), seed, rng.randrange(6))
            for seed in range(250)
        ],
        *[f"{prose(seed, rng.randrange(1, 16))} {footer}" for seed in range(100, 160)],
        # A transitive chain with disjoint endpoints, then pairs at and just below the threshold.
        *[make_numbered_words("chain", start, start + 40) for start in range(0, 60, 4)],
        *[
            make_numbered_words(prefix, 0, stop)
            for prefix, stop in (("at", 104), ("at", 84), ("few", 8))
        ],
        *[
            make_numbered_words(prefix, 0, stop)
            for prefix, stop in (("under", 104), ("under", 83), ("few", 9))
        ],
        *["Two words", "two\tWORDS ", "two words more", "É", "é"],
    ]


def test_components_match_brute_force(spark):
    texts = make_mixed_corpus()
    result_df = JaccardJoin().components(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force.components(texts)


@pytest.mark.parametrize(
    "boundary", [0, 6, 10_000], ids=["only scanning", "both", "only subsets"]
)
def test_finds_each_similar_pair_once_for_any_size_boundary(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(overlap_join, "_TILE_SIDE", 8)
    texts = make_mixed_corpus()
    members_df, pairs_df = JaccardJoin(boundary=boundary).links(documents(spark, texts))
    shingle_sets = {
        row.digest: brute_force.shingles(texts[row.doc_id])
        for row in members_df.collect()
    }
    get_index = list(shingle_sets).index
    actual = [
        (*sorted(map(get_index, pair)), similarity)
        for *pair, similarity in pairs_df.collect()
    ]
    assert sorted(actual) == brute_force.links(list(shingle_sets.values()))


def test_components_match_brute_force_with_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(14))) for _ in range(400)]
    result_df = JaccardJoin(shingle_words=2, percent=60, boundary=4).components(
        documents(spark, texts)
    )
    expected = brute_force.components(texts, width=2, percent=60)
    assert (
        collect_by_doc_id(result_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_large_near_duplicate_cluster_verifies_few_pairs_per_document(spark):
    base_text = prose(5, 150)
    original_verify = JaccardJoin._verified
    pair_counts = []

    def verify_spy(self, pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, *args)

    # Some variants barely meet the similarity threshold with a few others; some just miss it with all.
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(1000)]
    with patch.object(JaccardJoin, "_verified", verify_spy):
        result_df = JaccardJoin().components(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force.components(texts)
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_component(spark):
    first, second = prose(1), prose(2)
    rows = [
        (7, first),
        (3, apply_random_edits(first, 0, 1)),
        (None, first),
        (5, second),
        (5, second),
    ]
    singletons = [(None, prose(3)), (5, prose(4)), (8, None), (9, "")]
    deduped_df = JaccardJoin().keep(
        create_df(spark, rows + singletons, "doc_id long, text string")
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [*rows[1::2], *singletons], key=str
    )


def test_size_boundary_minimizes_estimated_cost():
    def make_stats(max_size, subset_cost, scan_cost):
        costs = {
            "subsets": subset_cost,
            "met_on_subsets": 0,
            "met_by_scanning": scan_cost,
        }
        return Row(largest=max_size, sets=10, **costs)

    assert (
        choose_size_boundary(
            [
                make_stats(2, 10, 50),
                make_stats(8, 280, 400),
                make_stats(90, 40_050, 900),
            ]
        )
        == 8
    )
    assert (
        choose_size_boundary([make_stats(90, 40_050, 900)])
        == choose_size_boundary([])
        == 0
    )


def test_rejects_unsupported_threshold():
    with pytest.raises(ValueError, match="over 50"):
        JaccardJoin(percent=50)
