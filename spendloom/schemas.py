"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(27, 6)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from `bases`, then `columns`. A repeated name overrides the type in place."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FUNNEL = schema_of(
    date=DATE,
    network=STRING,
    campaign_name=STRING,
    adset_name=STRING,
    spend=DOUBLE,
    installs=STRING,
    d7_retained=STRING,
    total_predicted_value=STRING,
    country_code=STRING,
    loaded_at=TIMESTAMP,
)

KPI_SEGMENTS = schema_of(
    dt=STRING,
    edition=STRING,
    fq28_segment=STRING,
    days_since_install=STRING,
    dau=LONG,
    four_wau=LONG,
    standard_ad_revenue=DOUBLE,
    time_spent_minutes=DOUBLE,
    sessions=LONG,
    installs=LONG,
    market_id=LONG,
)

RESPONSE_HEADER = schema_of(
    response_id=LONG, network=STRING, account_key=LONG, ds=DATE, fetched_at=TIMESTAMP
)

REPORT_RESPONSES = schema_of(RESPONSE_HEADER, body=STRING)

AD_ACCOUNTS = schema_of(account_key=LONG, network=STRING, first_day=DATE, last_day=DATE)

# One line of a staged file, in field order.
STAGED_LINE = schema_of(
    date=DATE,
    network=STRING,
    campaign_name=STRING,
    campaign_id=STRING,
    spend=DOUBLE,
    conversions=LONG,
    clicks=LONG,
    installs=LONG,
    country_code=STRING,
)

IRONSOURCE_STORED = schema_of(schema_of(account_key=LONG), STAGED_LINE)

IRONSOURCE_STAGED = schema_of(
    file_id=LONG, account_key=LONG, ds=DATE, staged_at=TIMESTAMP, content=STRING
)

OTHER_NETWORK_SPEND = schema_of(
    date=DATE,
    network=STRING,
    campaign_name=STRING,
    adset_name=STRING,
    country_code=STRING,
    spend=DOUBLE,
)

ATTRIBUTED_INSTALLS = schema_of(
    install_id=LONG,
    date=DATE,
    network=STRING,
    campaign_name=STRING,
    adset_name=STRING,
    country_code=STRING,
    d7_active=BOOLEAN,
    predicted_value=DOUBLE,
)

KPI_ARRIVALS = schema_of(market_id=LONG, dt=STRING, loaded_at=TIMESTAMP)

TABLES = {
    "funnel": FUNNEL,
    "kpi_segments": KPI_SEGMENTS,
    "report_responses": REPORT_RESPONSES,
    "ad_accounts": AD_ACCOUNTS,
    "ironsource_stored": IRONSOURCE_STORED,
    "ironsource_staged": IRONSOURCE_STAGED,
    "other_network_spend": OTHER_NETWORK_SPEND,
    "attributed_installs": ATTRIBUTED_INSTALLS,
    "kpi_arrivals": KPI_ARRIVALS,
}
