"""Helpers for building small test input tables. All names and values are synthetic."""

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.schemas import TABLES
from spendloom.settings import REPORT_DAY


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def day(offset: int = 0) -> date:
    """Return the date `offset` days after the report day."""
    return REPORT_DAY + timedelta(offset)


def make_timestamp(base_date: date, hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of `base_date`."""
    return datetime.combine(base_date, time.min) + timedelta(hours=hours)


def funnel_row(offset: int = 0, spend: float | None = 1.0, **columns: object) -> dict:
    dimensions = {
        "network": "facebook",
        "campaign_name": "c",
        "adset_name": "a",
        "country_code": "US",
    }
    time_columns = {"date": day(offset), "loaded_at": make_timestamp(day(offset), 30)}
    return {**dimensions, **time_columns, "spend": spend, **columns}


def segment_row(offset: int = 0, **columns: object) -> dict:
    dimensions = {
        "edition": "en_US",
        "fq28_segment": "Heavy",
        "days_since_install": "other",
    }
    return {"dt": day(offset).isoformat(), "market_id": 1, **dimensions, **columns}


def response(
    response_id: int,
    body: object,
    network: str = "iron_source",
    account: int = 1,
    offset: int = 0,
    hours: float = 25,
) -> dict:
    """Build a response row fetched `hours` hours after the start of its report date.

    The body is serialized to JSON unless it is a string or None.
    """
    return {
        "response_id": response_id,
        "network": network,
        "account_key": account,
        "ds": day(offset),
        "fetched_at": make_timestamp(day(offset), hours),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def campaigns_body(**cents_by_campaign: object) -> dict:
    """Build an iron_source report body from campaign names and their costs in cents."""
    return {
        "data": [
            {"campaign_id": name, "campaign_name": name, "data": [{"expense": expense}]}
            for name, expense in cents_by_campaign.items()
        ]
    }


def cost_body(cost: str | None = "$1.00", conversions: str | None = "1") -> dict:
    """Build a pinsight report body with a single record."""
    return {"data": [{"cost": cost, "conversions": conversions}]}


def create_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> str:
    """Add a Parquet file to an input table and return the root data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(TABLES[table_name], rows), table_dir / file_name)
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the data files under `directory`, asserting that at least one exists.

    Every write generates new file names, so comparing results detects rewrites.
    """
    files = set(Path(directory).rglob("part-*"))
    assert files
    return files


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, selecting only `columns` if given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _to_arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
