"""Corpus preprocessing: quality filtering, deduplication, decontamination, PII masking, encoding.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema. The first stage drops null and blank texts; later
stages pass them through, and the last produces no tokens for them. The second stage keeps one copy
of duplicate rows. Other columns are nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm.decontamination import Decontaminator
from spendloom.llm.frames import stored
from spendloom.llm.jaccard_join import JaccardJoin
from spendloom.llm.pii import PiiDetector
from spendloom.llm.quality_rules import QualityRules
from spendloom.llm.queries import encode_with_digests
from spendloom.llm.stages import fingerprint, resume
from spendloom.llm.tables import read_table
from spendloom.llm.vocabulary import Vocabulary


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the heuristic quality rules."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return JaccardJoin().keep(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return Decontaminator().keep(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for the affected documents."""
    return PiiDetector().mask(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and the decoded text."""
    return encode_with_digests(docs, Vocabulary())


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on `documents`, checkpointing each stage's result to Parquet.

    If `output` is set, checkpoints are stored there and a rerun on the same files skips completed
    stages. Otherwise they are stored in the shared directory for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    if output:
        input_fingerprint = fingerprint(spark, sf_dir, ["documents", "benchmark"])
        return resume(STAGES, docs, sf_dir, output, input_fingerprint)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
