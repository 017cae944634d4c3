"""Queries that run each operator with production parameters on the full tables in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.decontamination import Decontaminator
from spendloom.llm.frames import broadcast_if_small, stored
from spendloom.llm.importance import ImportanceResampler
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.pii import DISCOVERED, SEED_KINDS, PiiDetector
from spendloom.llm.quality_rules import QualityRules
from spendloom.llm.suffix_dedup import SuffixDedup
from spendloom.llm.tables import read_table
from spendloom.llm.token_automaton import encode
from spendloom.llm.token_counts import count_tokens
from spendloom.llm.toxicity import ToxicityClassifier
from spendloom.llm.vocabulary import Vocabulary
from spendloom.llm.warc import read_archives, write_archives
from spendloom.workspace import generate_output_path

CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 51


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each record's metadata."""
    output_dir = output or generate_output_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    # Revisit records have no payload; their headers describe the original response's payload.
    declared_bytes = headers["payload-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, output_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all its spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    detections = PiiDetector().find(read_table(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda span: span.kind != DISCOVERED)
    return detections.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(DISCOVERED),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_digests(docs, Vocabulary(tokenizer)).drop("token_ids")


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `docs` into (`doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256`, `token_ids`)."""
    return encode(docs, vocabulary, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = [
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    overlaps = Decontaminator().find(docs, benchmark)
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on two thirds of the labels and holding out the rest."""
    docs, labels = [
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores = ToxicityClassifier().fit(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, probability of being clean and filter result."""
    results = QualityRules().judge(read_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_clean", "objections"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    The target distribution is the documents labelled high quality. The sampling fraction is their
    share of the labels, or 1.0 if there are no labels.
    """
    docs, labels = [
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    target_ids = stored(labels.where(F.col("quality") == 1).select("doc_id").distinct())
    target = docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi")
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return ImportanceResampler().draw(docs, target, fraction)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings duplicated in the corpus and summarize the result per document.

    `n_repeated_words` counts words in repeated passages of over 50 words, whether removed or not.
    """
    deduplicated = SuffixDedup().remove(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )
