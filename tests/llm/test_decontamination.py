import random

import pytest

from spendloom.llm.decontamination import Decontaminator
from spendloom.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_df,
    prose,
)


def run_decontamination(spark, decontaminator, texts, items):
    result_df = decontaminator.find(
        documents(spark, texts), create_df(spark, items, SCHEMAS["benchmark"])
    )
    return collect_by_doc_id(result_df, "n_words", "n_hit", "spans", "item_ids")


def test_detects_all_benchmark_ngrams_and_ignores_shorter_overlaps(spark):
    item_words = prose(1, 40).split()
    ngrams = [
        " ".join(item_words[start : start + size])
        for start in range(31)
        for size in (9, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *ngrams,
        *[
            f"{prose(2, 7)} {ngram.replace(' ', ' -- ')}, {prose(3, 7)}"
            for ngram in ngrams
        ],
        "Which SHORT_item? short item short",
        "one two three four five six seven eight",
    ]
    items = [
        *[(10, prose(1, 40))] * 2,
        (9, " ".join(item_words[5:20])),
        (9, "short item"),
        (7, "one two three four five six seven"),
        (None, "x"),
        (1, "ha " * 12),
        *[(2, text) for text in (None, "", "?!")],
    ]
    assert run_decontamination(
        spark, Decontaminator(), texts, items
    ) == brute_force.find_contamination(texts, items)


@pytest.mark.parametrize(
    ("gram_words", "filter_words"), [(1, 1), (3, 64), (6, 1 << 10)]
)
def test_matches_brute_force_with_frequent_hash_ties(spark, gram_words, filter_words):
    rng = random.Random(gram_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(50))) for _ in range(100)]
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(4, 14)))) for n in range(12)
    ]
    decontaminator = Decontaminator(6, gram_words, filter_words)
    assert run_decontamination(
        spark, decontaminator, texts, items
    ) == brute_force.find_contamination(texts, items, 6)


def test_empty_benchmark_keeps_all_documents(spark):
    empty_df = create_df(spark, [], SCHEMAS["benchmark"])
    assert (
        collect_by_doc_id(
            Decontaminator().keep(documents(spark, EDGE_CASE_TEXTS), empty_df), "text"
        )
        == EDGE_CASE_TEXTS
    )
