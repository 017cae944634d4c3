"""Quality filtering by weak supervision.

Each rule labels a text as clean or junk, or abstains. Expectation-maximisation estimates each
rule's accuracy from the votes alone (Dawid and Skene, 1979), and texts are filtered on the
posterior probability of being clean. A single junk vote can thus be outweighed by the other rules.

Words are delimited by ASCII whitespace. Null and blank texts have no words, get no votes and are
rejected. Duplicate rows are all counted and get the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import (
    Columns,
    with_row_key,
    map_texts,
    stored,
    anti_join_keys,
)
from spendloom.llm.hashing import NOT_BLANK, ByteClass, hash_ngrams, hash_slices, mix
from spendloom.llm.ragged import Ragged, coverage_mask, is_duplicated

CLEAN, ABSTAIN, JUNK = 1, 0, -1

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_open_lines": "such lines that end in no sentence mark",
    "n_reused_words": "words that equal an earlier word",
    "n_echo_words": "words that equal one of the two before them",
    "n_odd_words": "words that begin or end with two marks, or are a single one",
    "n_marks": "ASCII characters other than letters, digits and white space",
    "n_capitals": "letters from A to Z",
}

_SYMBOL = ByteClass(rb"[#*$%&|<>]")
_PUNCTUATION = ByteClass(rb"[^A-Za-z0-9\s\x80-\xFF]")
_CAPITAL = ByteClass(rb"[A-Z]")
_WORD_CHARACTER_START = ByteClass(rb"[^\s\x80-\xBF]")
# Accept any non-ASCII final character, since other scripts have their own terminal punctuation.
_TERMINAL_PUNCTUATION = ByteClass(rb"""[.!?:"')\x80-\xFF]""")


@dataclass(frozen=True)
class Rule:
    """Labels `count / per` clean up to `clean_up_to`, junk above `junk_above`, else abstains."""

    name: str
    count: str
    per: str
    clean_up_to: float
    junk_above: float

    def vote(self) -> Column:
        ratio = F.try_divide(self.count, self.per)
        clean_vote = F.when(ratio <= self.clean_up_to, CLEAN)
        return clean_vote.when(ratio > self.junk_above, JUNK).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("marks", "n_marks", "word_chars", 0.08, 0.12),
    Rule("odd_words", "n_odd_words", "n_words", 0.05, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.15, 0.4),
    Rule("long_words", "word_chars", "n_words", 8, 12),
    Rule("open_lines", "n_open_lines", "n_lines", 0.3, 0.8),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.15, 0.3),
    Rule("few_different_words", "n_reused_words", "n_words", 0.6, 0.8),
    Rule("echoes", "n_echo_words", "n_words", 0.1, 0.25),
)


@dataclass(frozen=True)
class LabelModel:
    """The clean class prior and each rule's per-class accuracy, excluding abstentions."""

    clean_share: float
    right_on_clean: np.ndarray
    right_on_junk: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being clean and each rule's clean and junk vote weights."""
        return (
            float(np.log(self.clean_share / (1 - self.clean_share))),
            np.log(self.right_on_clean / (1 - self.right_on_junk)),
            np.log((1 - self.right_on_clean) / self.right_on_junk),
        )

    def posterior(self, rules: Sequence[Rule]) -> Column:
        """Return the posterior probability that a text is clean, given its metric columns."""
        prior, clean_weights, junk_weights = self.weights()
        log_odds = F.lit(prior)
        for rule, clean, junk in zip(
            rules, clean_weights.tolist(), junk_weights.tolist(), strict=True
        ):
            log_odds += F.lit([junk, 0.0, clean])[rule.vote() - JUNK]
        return 1 / (1 + F.exp(-log_odds))


# Priors with a pseudocount of `_PRIOR_TEXTS`: most texts are clean, and a rule rarely flags clean
# text but detects only some kinds of junk. The priors also prevent label switching.
_PRIOR_TEXTS = 20
_PRIOR_CLEAN = 0.8
_PRIOR_RIGHT_ON_CLEAN = 0.99
_PRIOR_RIGHT_ON_JUNK = 0.4
_MAX_STEPS, _SETTLED = 100_000, 1e-8


def fit_label_model(votes: np.ndarray, texts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation; `texts` holds the document count for each row of `votes`."""
    clean_votes = (votes == CLEAN).astype(float)
    junk_votes = (votes == JUNK).astype(float)
    voted = clean_votes + junk_votes

    def smooth_rate(hits: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
        return (hits + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)

    p_clean = 0.5 ** junk_votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        n_clean = texts * p_clean
        n_junk = texts * (1 - p_clean)
        clean_acc = smooth_rate(
            n_clean @ clean_votes, n_clean @ voted, _PRIOR_RIGHT_ON_CLEAN
        )
        junk_acc = smooth_rate(
            n_junk @ junk_votes, n_junk @ voted, _PRIOR_RIGHT_ON_JUNK
        )
        # Clamp accuracy at chance level so that a junk vote never raises the clean probability.
        junk_acc = np.maximum(junk_acc, 1 - clean_acc)
        model = LabelModel(
            smooth_rate(n_clean.sum(), texts.sum(), _PRIOR_CLEAN), clean_acc, junk_acc
        )
        prior, clean_weights, junk_weights = model.weights()
        log_odds = prior + clean_votes @ clean_weights + junk_votes @ junk_weights
        prev_p_clean = p_clean
        p_clean = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_clean - prev_p_clean).max(initial=0) < _SETTLED:
            return model
    raise RuntimeError(f"the rules' accuracies did not settle in {_MAX_STEPS} steps")


@dataclass(frozen=True)
class QualityRules:
    """Filters texts by word count, repetition and the probability of being clean."""

    rules: Sequence[Rule] = RULES
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the `COUNTS`, `base_failed`, `kept`, `p_clean` and `objections`."""
        return self._verdicts(docs).drop("key")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that `judge` marks as `kept`."""
        return anti_join_keys(docs, self._verdicts(docs).where(~F.col("kept")))

    def fit(self, metrics: DataFrame) -> LabelModel:
        """Fit the label model on all texts, collecting only vote pattern counts to the driver."""
        pattern = F.array(*[rule.vote() for rule in self.rules]).alias("votes")
        pattern_counts = sorted(metrics.groupBy(pattern).count().collect())
        votes = np.array([votes for votes, _ in pattern_counts]).reshape(
            -1, len(self.rules)
        )
        return fit_label_model(
            votes, np.array([count for _, count in pattern_counts], float)
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in COUNTS)
        metrics = stored(map_texts(with_row_key(docs), measure, schema))
        n_words = F.col("n_words")
        p_clean = self.fit(metrics).posterior(self.rules)
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | is_repetitive
        failed_rules = [F.when(rule.vote() == JUNK, rule.name) for rule in self.rules]
        return metrics.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (p_clean >= self.min_probability),
                "p_clean": p_clean,
                "objections": F.concat_ws(",", *failed_rules),
            }
        )


def measure(texts: Ragged) -> Columns:
    """Compute the `COUNTS` metrics for each text."""
    data = texts.values
    is_punct = _PUNCTUATION(texts.values)
    starts, ends = texts.runs(NOT_BLANK(data))
    first, last = starts.values, ends.values - 1
    words = starts.with_values(hash_slices(data, first, last + 1))

    trigrams = hash_ngrams(words, 3)
    repeat_starts = np.flatnonzero(words.starts_window(3))[
        is_duplicated(trigrams.values + mix(trigrams.owners))
    ]
    is_local_repeat = np.zeros(len(first), bool)
    for lag in (1, 2):
        is_equal = words.values[lag:] == words.values[:-lag]
        is_local_repeat[lag:] |= is_equal & words.starts_window(lag + 1)[:-lag]
    is_malformed = is_punct[first] & is_punct[np.minimum(first + 1, last)]
    is_malformed |= is_punct[last] & is_punct[np.maximum(last - 1, first)]

    line_starts, line_ends = texts.runs(data != ord("\n"))
    word_offsets = np.searchsorted(first, line_ends.values)
    has_words = word_offsets > np.searchsorted(first, line_starts.values)
    lines = line_starts.with_values(
        hash_slices(data, line_starts.values, line_ends.values)
    )
    lines = lines.where(has_words)
    return {
        "n_words": words.lengths,
        "word_chars": texts.lengths - texts.count(~_WORD_CHARACTER_START(data)),
        "n_symbols": texts.count(_SYMBOL(data)),
        "n_dup_lines": lines.lengths - lines.distinct().lengths,
        "n_repeat_words": words.count(
            coverage_mask(len(first), repeat_starts, repeat_starts + 3)
        ),
        "n_lines": lines.lengths,
        "n_open_lines": lines.count(
            ~_TERMINAL_PUNCTUATION(data[last[word_offsets[has_words] - 1]])
        ),
        "n_reused_words": words.lengths - words.distinct().lengths,
        "n_echo_words": words.count(is_local_repeat),
        "n_odd_words": words.count(is_malformed),
        "n_marks": texts.count(is_punct),
        "n_capitals": texts.count(_CAPITAL(data)),
    }
