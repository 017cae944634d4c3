"""Test PII detection and masking. All addresses, numbers and keys are synthetic."""

import time

from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendloom.llm.pii import PiiDetector, find_seed_spans
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents, create_df, prose

PII_FRAGMENTS = [
    *"a@@..+- (é0",
    "255",
    "256",
    "1.2",
    "b.org",
    "4111 1111 1111 1111",
    "+1 555 010",
    "4242",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=20).map("".join))
@example(
    "a@b.org@c.org x@@y.z @a.b@c.d 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.4 +4111111111111111"
)
def test_seed_spans_match_reference_regexes(text):
    assert sorted(
        find_seed_spans(text), key=lambda span: span[1]
    ) == brute_force.personal_data(text)


def test_seed_detection_takes_linear_time_on_repetitive_input():
    start = time.process_time()
    for unit in ("a", "1", "1.", "a@", "+1 ", "1 "):
        find_seed_spans(unit * 300_000 + "@")
    assert time.process_time() - start < 10


def test_bootstrapping_from_seed_contexts_discovers_new_identifier_formats(spark):
    codes = [f"ZX-{number}-Q" for number in range(1000, 1020)]
    texts = [
        *[f"Reach me at user{number}@mail.example" for number in range(300)],
        *[f"Reach me at {code}" for code in codes],
        *[f"Member number {code}" for code in codes],
        *[f"Printed in {year}-{year + 1}" for year in range(1900, 1950)],
        # A single distinct seed must not produce a pattern, however often it is duplicated.
        *["Served from 10.0.0.1"] * 50,
        "Member number 55 1234 987",
        "Served from rack-000123",
    ]

    def find_identifiers(generations):
        spans = collect_by_doc_id(
            PiiDetector(generations).find(documents(spark, texts)), "spans"
        )
        pairs = [
            (text, span)
            for text, doc_spans in zip(texts, spans, strict=True)
            for span in doc_spans
        ]
        return {
            text[span.start : span.end]
            for text, span in pairs
            if span.kind == "identifier"
        }

    assert find_identifiers(1) == set(codes)
    assert find_identifiers(3) == {*codes, "55 1234 987"}


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    # The codes' confidence rises from 0.73 to 0.91. Only then does their other pattern reach 0.7.
    codes = [f"ZX-{number}-Q" for number in range(1000, 1020)]
    texts = [
        "Member number 55 1234 987",
        *[f"Reach me at user{number}@mail.example" for number in range(60)],
        *[
            f"{context} {code}"
            for context in ("Reach me at", "Member number")
            for code in codes
        ],
    ]
    spans = collect_by_doc_id(PiiDetector().find(documents(spark, texts)), "spans")
    assert spans[0] == [("identifier", 14, 25)]


def test_masking_counts_code_points_merges_overlaps_and_preserves_clean_texts(spark):
    texts = [
        "😀é a.b@mail.example, 10.0.0.1.",
        "10.0.0.1@host.example +1 (555) 010-0199",
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate([*texts, prose(1), None])]
    docs_df = create_df(spark, rows, "doc_id long, text string, n_chars long")
    assert collect_by_doc_id(
        PiiDetector().mask(docs_df, "n_chars"), "text", "n_chars"
    ) == [
        ("😀é [EMAIL], [IP].", 17),
        ("[EMAIL] [PHONE]", 15),
        (prose(1), -1),
        (None, -1),
    ]
