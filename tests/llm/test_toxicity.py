"""Test the toxicity classifier. The insults and their obfuscated spellings are synthetic."""

import gc
import tracemalloc

import pytest

from spendloom.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    create_df,
    prose,
    insert_word,
)

INSULTS = ["nitwit", "blockhead", "scoundrel"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "N!TW!T": "nitwit",
    "b10ckh34d": "blockhead",
    "$coundre1": "scoundrel",
    "n i t w i t": "nitwit",
    "s.c.o.u.n.d.r.e.l": "scoundrel",
    "b-l-0-c-k-h-3-@-d": "blockhead",
    "bloooockheaaad": "blockhead",
    "n111tttw1t": "nitwit",
}


@pytest.fixture(scope="module")
def model(spark):
    clean = [
        insert_word(prose(seed, 60), "blocks" if seed < 3 else "so")
        for seed in range(400)
    ]
    toxic = [
        insert_word(prose(seed, 60), INSULTS[seed % 3]) for seed in range(400, 490)
    ]
    near_duplicates = [
        apply_random_edits(insert_word(toxic[0], "teapot"), seed, 1)
        for seed in range(20)
    ]
    labels = [
        (None, 1),
        (3, None),
        *[(doc_id, int(doc_id >= 400)) for doc_id in range(510)],
    ]
    docs_df = documents(spark, clean + toxic + near_duplicates)
    return ToxicityClassifier().fit(
        docs_df, create_df(spark, labels, "doc_id long, toxic int")
    )


def test_deobfuscates_insults_and_only_lowercases_other_text(spark, model):
    plain_texts = [prose(1), "In 2019, 50% paid $4.50! ÉTÉ", "", None]
    docs_df = documents(
        spark, [f"You {word}, go!" for word in OBFUSCATIONS] + plain_texts
    )
    assert collect_by_doc_id(model.deobfuscator.restore(docs_df), "restored") == [
        *[f"you {word}, go!" for word in OBFUSCATIONS.values()],
        *[(text or "").lower() for text in plain_texts],
    ]


def test_single_insult_variant_flags_unseen_text_of_any_length(spark, model):
    variants = [*INSULTS, "Scoundrels!", *OBFUSCATIONS]
    texts = [
        insert_word(prose(1000 + seed, 80), variant)
        for seed, variant in enumerate(variants)
    ]
    scores = collect_by_doc_id(
        model.score(documents(spark, [*texts, f"{prose(7, 90_000)} nitwit"])), "score"
    )
    assert 0.9 < min(scores) <= max(scores) <= 1


def test_clean_text_scores_low_despite_shared_stem_or_word_from_toxic_duplicates(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(2000, 2100)),
        prose(7, 90_000),
        "a teapot",
        "blocked",
    ]
    assert max(collect_by_doc_id(model.score(documents(spark, texts)), "score")) < 0.1


def test_long_spans_are_fully_decoded_without_retaining_memory(model):
    tracemalloc.start()
    for length in range(1000, 1020):
        decoded = model.deobfuscator.likeliest_reading("ba" * length + "blockh3ad")
        assert decoded == "ba" * length + "blockhead"
    gc.collect()
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 40_000


def test_scores_are_zero_without_training_labels(spark):
    docs_df = documents(spark, ["n1tw1t", None])
    untrained_model = ToxicityClassifier().fit(
        docs_df, create_df(spark, [], "doc_id long, toxic int")
    )
    assert collect_by_doc_id(untrained_model.score(docs_df), "score") == [0, 0]
