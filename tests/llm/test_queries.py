"""Validate queries on the sample tables against brute force, the reference tokenizer and labels."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendloom.llm import expected_sql, queries
from spendloom.llm.vocabulary import get_default_path
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents, read_sample_rows


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_tables):
    return [row["text"] for row in read_sample_rows(medium_tables, "documents")]


@pytest.fixture(scope="module")
def labels(medium_tables):
    return read_sample_rows(medium_tables, "labels")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_default_path())


@pytest.fixture(scope="module")
def token_ids(library, texts):
    return [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_near_duplicates(spark, medium_tables, texts):
    result_df = queries.near_duplicates(spark, medium_tables)
    assert collect_by_doc_id(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force.components(texts)
    assert_matches_sql(result_df, expected_sql.NEAR_DUPLICATES, medium_tables)


def test_token_counts(spark, medium_tables, texts, token_ids):
    rows = collect_by_doc_id(
        queries.token_counts(spark, medium_tables), "n_bytes", "n_tokens", "over_limit"
    )
    pairs = zip(texts, token_ids, strict=True)
    assert rows == [
        (len(text.encode()), len(ids), len(ids) > 2048) for text, ids in pairs
    ]


def test_archived_pages(spark, medium_tables):
    result_df = queries.archived_pages(spark, medium_tables)
    assert_matches_sql(result_df, expected_sql.ARCHIVED_PAGES, medium_tables)


def test_personal_data(spark, medium_tables, texts):
    rows = sorted(queries.personal_data(spark, medium_tables).collect())
    for row, seeds in zip(rows, map(brute_force.personal_data, texts), strict=True):
        kinds = [seed[0] for seed in seeds]
        expected_spans = [":".join(map(str, seed)) for seed in seeds]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == digest(",".join(expected_spans))
        spans = row.spans.split(",") if row.spans else []
        assert [
            span for span in spans if not span.startswith("identifier")
        ] == expected_spans


def test_encoded_documents(spark, medium_tables, library, token_ids):
    result_df = queries.encoded_documents(spark, medium_tables)
    assert collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            len(ids),
            digest(np.array(ids, "<u4").tobytes()),
            digest(library.decode(ids, False)),
        )
        for ids in token_ids
    ]


def test_benchmark_overlap(spark, medium_tables, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(medium_tables, "benchmark")
    ]
    result_df = queries.benchmark_overlap(spark, medium_tables)
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == [
        (n_words, n_hit, len(ids), digest(",".join(sorted(map(str, ids)))), n_hit > 0)
        for n_words, n_hit, _, ids in brute_force.find_contamination(texts, items)
    ]
    assert_matches_sql(result_df, expected_sql.BENCHMARK_OVERLAP, medium_tables)


def test_toxicity_scores_on_held_out_labels(spark, medium_tables, labels):
    rows = sorted(queries.toxicity_scores(spark, medium_tables).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    flagged = [label["toxic"] for label in held_out if rows[label["doc_id"]].predicted]
    # Recall is limited because the small training set covers only the most common insults.
    assert sum(flagged) >= 0.5 * sum(label["toxic"] for label in held_out)
    assert sum(flagged) >= 0.8 * len(flagged)


def test_quality_verdicts(spark, medium_tables, texts, labels):
    rows = sorted(queries.quality_verdicts(spark, medium_tables).collect())
    metrics = list(map(brute_force.quality_measures, texts))
    assert [row[1:6] for row in rows] == metrics
    assert [row.base_failed for row in rows] == [
        m[0] < 50 or 2 * m[4] > m[0] for m in metrics
    ]
    eval_labels = [label for label in labels if not rows[label["doc_id"]].base_failed]
    assert (
        np.mean(
            [rows[label["doc_id"]].kept == label["quality"] for label in eval_labels]
        )
        > 0.98
    )


def test_resampled_documents(spark, medium_tables, labels):
    sample_mask = collect_by_doc_id(
        queries.resampled_documents(spark, medium_tables), "kept"
    )
    assert sum(sample_mask) == round(
        len(sample_mask) * np.mean([label["quality"] for label in labels])
    )
    assert (
        np.mean([sample_mask[label["doc_id"]] == label["quality"] for label in labels])
        > 0.9
    )


def test_repeated_passages(spark, small_tables):
    texts = [row["text"] for row in read_sample_rows(small_tables, "documents")]
    result_df = queries.repeated_passages(spark, small_tables)
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            digest(remaining),
        )
        for text, (spans, remaining) in zip(
            texts, brute_force.remove_repeated_spans(texts, 400), strict=True
        )
    ]


def test_detects_repeated_passages_over_50_words_but_under_400_bytes(spark, tmp_path):
    at_limit, over_limit = [
        " ".join(f"{size}w{n}" for n in range(size)) for size in (50, 51)
    ]
    texts = [
        f"a {over_limit} b",
        f"c d {over_limit}",
        f"e {at_limit} f",
        f"{at_limit} g",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert (
        collect_by_doc_id(result_df, "n_removed", "n_repeated_words")
        == [(0, 51)] * 2 + [(0, 0)] * 3
    )
