"""Brute-force reference implementations in plain Python that share no code with the operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list | bytes, width: int) -> list:
    window_type = bytes if isinstance(items, bytes) else tuple
    return [
        window_type(items[start : start + width])
        for start in range(len(items) - width + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[position for _, position in run] for _, run in groups]
    return [(run[0], run[-1] + 1) for run in runs]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(lower(text))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def links(sets: list[set], percent: int = 80) -> list[tuple]:
    """Return (lower index, higher index, Jaccard similarity) for pairs meeting the threshold."""
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union_size)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= percent * (union_size := len(sets[a] | sets[b]))
    ]


def components(
    texts: list[str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    """Return (index, shingle count, minimum index in its connected component) for each text."""
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b, _ in links(sets, percent):
        low, high = sorted((labels[a], labels[b]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def remove_repeated_spans(texts: list[str | None], length: int) -> list[tuple]:
    """Return (removed spans, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for text in encoded for window in sliding_windows(text, length)
    )
    results = []
    for text in encoded:
        starts = {
            i
            for i, window in enumerate(sliding_windows(text, length))
            if counts[window] > 1
        }
        removed = {
            i
            for start, end in positions_to_spans(starts)
            for i in range(start, end + length - 1)
        }
        remaining = bytes(byte for i, byte in enumerate(text) if i not in removed)
        results.append((positions_to_spans(removed), remaining))
    return results


def find_repeated_passages(texts: list[str | None], width: int) -> list[tuple]:
    """Return (byte spans of repeated passages, repeated word count) for each text."""
    matches_by_doc = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for text in texts
    ]
    passages_by_doc = [
        sliding_windows([match[0] for match in matches], width)
        for matches in matches_by_doc
    ]
    counts = Counter(passage for passages in passages_by_doc for passage in passages)
    results = []
    for matches, passages in zip(matches_by_doc, passages_by_doc, strict=True):
        starts = [i for i, passage in enumerate(passages) if counts[passage] > 1]
        positions = {i for start in starts for i in range(start, start + width)}
        spans = [
            (matches[low].start(), matches[high - 1].end())
            for low, high in positions_to_spans(positions)
        ]
        results.append((spans, len(positions)))
    return results


def find_contamination(
    texts: list[str | None], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return (word count, matched word count, matched spans, benchmark item IDs) for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ids_by_ngram = {}
    for item_id, item in items:
        if tokens := tokenize(item):
            for ngram in sliding_windows(tokens, min(width, len(tokens))):
                ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = {len(ngram) for ngram in ids_by_ngram}
    results = []
    for tokens in map(tokenize, texts):
        matches = [
            pair
            for n in widths
            for pair in enumerate(sliding_windows(tokens, n))
            if pair[1] in ids_by_ngram
        ]
        positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        ids = {item_id for _, ngram in matches for item_id in ids_by_ngram[ngram]} - {
            None
        }
        results.append(
            (len(tokens), len(positions), positions_to_spans(positions), sorted(ids))
        )
    return results


def quality_measures(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    starts = [
        i for i, trigram in enumerate(sliding_windows(tokens, 3)) if counts[trigram] > 1
    ]
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )


def personal_data(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each seed PII match, ordered by start and then pattern order."""

    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
