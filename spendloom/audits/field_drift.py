"""Schema drift detection: fields that vendors add or remove, which a declared schema would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from spendloom.ingest.payloads import (
    declared_record_type,
    entries_sql,
    is_valid_response,
    parse_bodies,
    expr_by_vendor,
    with_verdict,
)
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor
from spendloom.schemas import STRING
from spendloom.sources.tables import read_responses


def profile_fields(
    responses: DataFrame, vendors: Sequence[Vendor] = DEFAULT_VENDORS
) -> DataFrame:
    """Profile field counts and date ranges per network across deduplicated valid responses."""
    parsed = parse_bodies(responses, vendors, lambda _: MapType(STRING, STRING))
    # Drop the field values first to keep them out of the deduplication shuffle.
    response_keys = (
        with_verdict(parsed, vendors)
        .where(is_valid_response())
        .select(
            "response_id",
            "network",
            "ds",
            expr_by_vendor(vendors, _record_keys).alias("keys"),
        )
        .dropDuplicates(["response_id"])
    )
    field_stats = (
        response_keys.select("network", "ds", F.explode("keys").alias("record"))
        .select("network", "ds", F.explode("record").alias("field_name", "is_null"))
        .groupBy("network", "field_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_null").alias("null_count"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    return field_stats.withColumn("is_declared", expr_by_vendor(vendors, _is_declared))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added or removed vendor fields that would go unnoticed during ingestion.

    One row per network and record field in valid responses: record count, null count, first and
    last dates seen, and whether the field is in the declared schema.
    """
    return profile_fields(read_responses(spark, data_dir))


def _record_keys(vendor: Vendor) -> str:
    """Build SQL that converts each innermost record to a map of field name to is-null flag."""
    records_sql = entries_sql(vendor)
    if vendor.records_under:
        records_sql = f"flatten(array_compact({records_sql}.{vendor.records_under}))"
    return f"transform({records_sql}, record -> transform_values(record, (k, v) -> v IS NULL))"


def _is_declared(vendor: Vendor) -> str:
    quoted_names = ", ".join(f"'{name}'" for name in declared_record_type(vendor).names)
    return f"field_name IN ({quoted_names})"
