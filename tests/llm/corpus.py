"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]

# Edge cases for tokenization, case conversion and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 nul\x00 \x1c\x85 no\xa0break  wide　 ​zero",
    "İstanbul ΟΔΟΣ Straße ǅ é ́ Å K 한국어 한 漢字。 ٣٤ ½ 😀👍🏽",
    "It's we'LL 'tis don''t ''s  two  spaces \n\n 1234.5",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3001,
    "ha " * 900,
]


def prose(seed: int, count: int = 120) -> str:
    """Generate `count` synthetic words, grouped into sentences and lines."""
    rng, words = random.Random(seed), []
    for i in range(count):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " "
        words.append((word.capitalize() if i % 10 == 0 else word) + separator)
    return "".join(words).rstrip(". \n") + "."


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        position = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[new_word], [words[position], new_word], [] if position else [new_word]]
        )
    return " ".join(words)


def insert_word(text: str, word: str, position: int = 7) -> str:
    words = text.split(" ")
    return " ".join([*words[:position], word, *words[position:]])


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    table = pa.table(list(map(list, columns)), names)
    return spark.createDataFrame(table, schema).repartition(parts)


def documents(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), "doc_id long, text string", parts)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by `doc_id`, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table's rows, sorted by its first column."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return rows.sort_by(rows.column_names[0]).to_pylist()
