"""Test the quality rules and importance resampler on clean and corrupted synthetic text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.importance import ImportanceResampler
from spendloom.llm.quality_rules import QualityRules, fit_label_model, measure
from spendloom.llm.ragged import Ragged
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: "### ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(15)),
]
CLEAN_TEXTS = [prose(seed) for seed in range(240)]
LOW_QUALITY_TEXTS = [
    corrupt(prose(seed)) for seed in range(1000, 1010) for corrupt in CORRUPTIONS
]


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aab#é😀   \n\n\r", max_size=40), min_size=1, max_size=4
    )
)
@example(EDGE_CASE_TEXTS)
def test_base_metrics_match_brute_force(texts):
    columns = list(measure(Ragged.of_texts(pa.array(texts, pa.string()))).values())
    assert list(zip(*columns[:5], strict=True)) == list(
        map(brute_force.quality_measures, texts)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    clean_accuracy = np.array([0.99, 0.9, 0.7, 0.95, 0.98])
    junk_accuracy = np.array([0.6, 0.9, 0.8, 0.7, 0.4])
    true_labels = np.where(rng.random((60_000, 1)) < 0.75, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels == 1, clean_accuracy, junk_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.clean_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_clean == pytest.approx(clean_accuracy, abs=0.02)
    assert model.right_on_junk == pytest.approx(junk_accuracy, abs=0.02)


def test_drops_low_quality_texts_but_tolerates_one_weak_rule_violation(spark):
    unpunctuated = [text.replace(".", "") for text in CLEAN_TEXTS[:20]]
    boundary_cases = [prose(1, 50), prose(1, 49), None]
    result_df = QualityRules().judge(
        documents(
            spark, CLEAN_TEXTS + unpunctuated + boundary_cases + LOW_QUALITY_TEXTS
        )
    )
    assert collect_by_doc_id(result_df, "kept") == [True] * 261 + [False] * 42
    assert collect_by_doc_id(result_df, "objections")[240] == "open_lines"


def test_resampling_prefers_unseen_texts_similar_to_target_regardless_of_partitioning(
    spark,
):
    target_df = documents(spark, map(prose, range(5000, 5100)))
    texts = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, None, ""]
    sample_masks = [
        collect_by_doc_id(
            ImportanceResampler().draw(
                documents(spark, texts, n_partitions), target_df, 0.5
            ),
            "kept",
        )
        for n_partitions in (1, 5)
    ]
    assert sample_masks[0] == sample_masks[1]
    assert sum(sample_masks[0][: len(CLEAN_TEXTS)]) == sum(sample_masks[0]) == 141


def test_sampling_is_proportional_to_importance_weights(spark):
    texts = ["apple", "pear"] * 10_000
    target_df = documents(spark, ["apple", "apple", "apple", "pear"] * 2_000)
    sampled_df = ImportanceResampler().keep(documents(spark, texts), target_df, 0.05)
    counts = Counter(collect_by_doc_id(sampled_df, "text"))
    assert counts.total() == 1_000 and counts["apple"] == pytest.approx(750, abs=45)
