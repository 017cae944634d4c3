"""PII detection and masking using bootstrapped contextual extraction.

Emails, IP addresses, card numbers and phone numbers are matched by format and serve as seeds. The
words around each candidate identifier are its context patterns. Instances (distinct strings) and
patterns form a corpus-wide graph, as in Snowball (Agichtein and Gravano, 2000). Each iteration
scores a pattern by the confidence of the instances it matches, and high-scoring patterns propagate
their confidence to instances whose formats the seeds do not cover.

Offsets are in code points, with exclusive ends. Seeds of different kinds may overlap. An instance
counts once per pattern, however often it occurs. Null texts have no spans and stay null.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spendloom.llm.frames import (
    Columns,
    broadcast_if_small,
    with_row_key,
    map_texts,
    row_key,
    stored,
)
from spendloom.llm.hashing import ByteClass
from spendloom.llm.ragged import Ragged

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "identifier"

# Match emails outwards from the @, and numbers only from their first digit, to avoid rescanning
# long runs of letters or digits from every position.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: groups of digits, or a single long token that contains a digit.
_CANDIDATE = re.compile(
    r"""(?<![\w.@+/-])
    (?: \(?[0-9][0-9\ ().-]{5,}[0-9](?![\w@])
      | (?=[\w.@+/-]*?[0-9]) [\w.@+/-]{5,}\w )""",
    re.VERBOSE,
)
_PII_HINT_BYTES = ByteClass(rb"[0-9@]")
_CONTEXT_TOKEN = re.compile(r"""\w+|[^\w\s"']""")
_CONTEXT_CHARACTERS = 60

_MENTIONS_SCHEMA = """mentions array<struct<
    kind: string, start: long, end: long, instance: long, patterns: array<long>>>"""
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.int64()),
    }
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII by propagating confidence from seeds for up to `generations` iterations.

    Only patterns that reach `min_confidence` propagate. A pattern's confidence is the mean over its
    instances, smoothed with a pseudocount of `doubt` zero-confidence instances.
    """

    generations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans` (`kind`, `start`, `end`), in start then `SEED_KINDS` order."""
        return self._spans(docs).drop("key")

    def mask(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

        If given, `length_column` is updated with the character count of each modified text.
        """
        matches = (
            self._spans(docs)
            .where(F.size("spans") > 0)
            .select("key", "spans")
            .distinct()
        )
        matches = broadcast_if_small(stored(matches), cells=F.size("spans"))
        joined = docs.join(matches, row_key(docs) == matches["key"], "left")
        # Texts without spans are passed to the Python UDF as nulls.
        text_to_mask = F.when(matches["spans"].isNotNull(), docs["text"].cast("binary"))
        masked = F.arrow_udf(_mask_batch, "string")(text_to_mask, matches["spans"])
        updates = {"text": F.coalesce(masked, docs["text"])}
        if length_column:
            updates[length_column] = F.coalesce(F.length(masked), docs[length_column])
        return joined.withColumns(updates).drop(matches["key"], matches["spans"])

    def trusted_instances(self, mentions: DataFrame) -> DataFrame:
        """Return (`instance`, `trust`) for the seeds and all instances bootstrapped from them."""
        edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
        edges = stored(edges.distinct())
        seeds = mentions.where(F.col("kind") != DISCOVERED)
        seeds = stored(seeds.select("instance", F.lit(1.0).alias("trust")).distinct())
        # Sum as decimals so that results at the confidence threshold do not depend on partitioning.
        support = F.sum(F.col("trust").cast("decimal(8, 6)")).cast("double")
        confidence = (support / (F.count("*") + self.doubt)).alias("trust")
        trusted, total = seeds, seeds.count()
        for _ in range(self.generations):
            patterns = (
                edges.join(trusted, "instance", "left")
                .groupBy("pattern")
                .agg(confidence)
            )
            accepted = stored(patterns.where(F.col("trust") >= self.min_confidence))
            propagated = (
                edges.join(accepted, "pattern").select("instance", "trust").union(seeds)
            )
            trusted = stored(
                propagated.groupBy("instance").agg(F.max("trust").alias("trust"))
            )
            # Check convergence on total confidence: it never decreases, and higher scores for known
            # instances can still push another pattern over the threshold.
            total, prev_total = trusted.agg(F.zeroifnull(support)).first()[0], total
            if total == prev_total:
                break
        return trusted

    def _spans(self, docs: DataFrame) -> DataFrame:
        scanned = stored(
            map_texts(with_row_key(docs), _extract_mentions_batch, _MENTIONS_SCHEMA)
        )
        mentions = scanned.select("key", F.inline("mentions"))
        candidates = mentions.where(F.col("kind") == DISCOVERED)
        discovered = (
            candidates.join(self.trusted_instances(mentions), "instance", "left_semi")
            .groupBy("key")
            .agg(F.collect_set(F.struct("kind", "start", "end")).alias("discovered"))
        )
        seeds = F.transform(
            F.filter("mentions", lambda mention: mention.kind != DISCOVERED), _span
        )
        spans = _sort_spans(F.concat(seeds, F.coalesce("discovered", F.array())))
        joined = scanned.join(stored(discovered), "key", "left")
        return joined.select("key", "doc_id", spans.alias("spans"))


def find_seed_spans(text: str) -> list[Span]:
    """Return each seed kind's leftmost non-overlapping matches, dropping any that are invalid."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else start


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _extract_mentions_batch(texts: Ragged) -> Columns:
    has_pii_hint = texts.count(_PII_HINT_BYTES(texts.values)) > 0
    to_scan = pc.if_else(has_pii_hint, texts.to_binary(), None).to_pylist()
    mentions = [
        _extract_mentions(text.decode(errors="replace")) if text else []
        for text in to_scan
    ]
    return {"mentions": pa.array(mentions, pa.list_(_MENTION_TYPE))}


def _extract_mentions(text: str) -> list[tuple]:
    """Extract seeds and the candidates outside them, emitting text and context only as hashes."""
    spans, seed_mask = find_seed_spans(text), bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    candidates = [match.span() for match in _CANDIDATE.finditer(text)]
    spans += [
        (DISCOVERED, start, end)
        for start, end in candidates
        if not any(seed_mask[start:end])
    ]
    return [
        (
            kind,
            start,
            end,
            _hash(text[start:end]),
            [*map(_hash, _context_patterns(text, start, end))],
        )
        for kind, start, end in spans
    ]


def _context_patterns(text: str, start: int, end: int) -> set[str]:
    """Return contexts of up to two tokens, such as `call me _`, with at least one alphabetic."""
    before = _CONTEXT_TOKEN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return {
        " ".join([*left, "_", *right])
        for left, right in contexts
        if any(token.isalpha() for token in left + right)
    }


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _span(mention: Column) -> Column:
    return F.struct(
        *[mention[field].alias(field) for field in ("kind", "start", "end")]
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit([*SEED_KINDS, DISCOVERED]), span.kind)
        return F.struct(span.start, rank, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    masked = [
        matches and _mask(text.decode(errors="replace"), matches)
        for text, matches in pairs
    ]
    return pa.array(masked, pa.string())


def _mask(text: str, spans: list[dict]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
