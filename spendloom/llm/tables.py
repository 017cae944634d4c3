"""Input tables for the corpus jobs, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which must include at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
