"""Vendor report formats. To add a network, add one `Vendor` definition here."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from spendloom.schemas import DATE, DOUBLE, LONG, STRING, schema_of


@dataclass(frozen=True)
class Field:
    """Mapping from a vendor payload field to a daily table column."""

    column: str
    data_type: DataType = STRING
    # The payload key and the cross-network column name, where they differ from `column`.
    sent_as: str | None = None
    common_name: str | None = None
    # Formatting characters to strip before parsing the number.
    decoration: str = ""
    units_per_dollar: int = 1
    required: bool = False

    @property
    def key(self) -> str:
        """The field's key in the payload."""
        return self.sent_as or self.column

    @property
    def is_measure(self) -> bool:
        """Whether the field must be numeric."""
        return self.data_type != STRING


@dataclass(frozen=True)
class Vendor:
    """The structure of a network's report for one account and day.

    The body contains an array under `envelope`. This is the array of entries, unless `wrapped_in`
    is set, in which case they are under that key of its first element. Each entry is a record,
    unless `records_under` is set, in which case it is a campaign with its records under that key
    and its `campaign_fields` copied to each record.
    """

    network: str
    envelope: str
    record_fields: tuple[Field, ...]
    campaign_fields: tuple[Field, ...] = ()
    wrapped_in: str | None = None
    records_under: str | None = None
    # The key holding each entry's date, if the vendor reports one.
    day_key: str | None = None
    # Record keys that are expected but not loaded.
    unused_keys: tuple[str, ...] = ()
    # Maximum number of attempts to fetch a report before the request fails.
    attempts: int = 1

    @property
    def fields(self) -> tuple[Field, ...]:
        """All fields, in daily table column order."""
        return self.campaign_fields + self.record_fields

    @property
    def field_schema(self) -> StructType:
        """The schema of the columns parsed from the response body."""
        return schema_of(**{field.column: field.data_type for field in self.fields})

    @property
    def line_schema(self) -> StructType:
        """The schema of a line in a bulk-load file, in field order."""
        return schema_of(schema_of(date=DATE, network=STRING), self.field_schema)

    @property
    def table_schema(self) -> StructType:
        """The schema of the daily table."""
        return schema_of(schema_of(account_key=LONG), self.line_schema)

    def field_for(self, name: str) -> Field | None:
        """Return the field with this column name or common name, or None if it is not reported."""
        return next((f for f in self.fields if name in (f.column, f.common_name)), None)


FACEBOOK = Vendor(
    network="facebook",
    envelope="data",
    record_fields=(
        Field("account_name"),
        Field("account_id"),
        Field("campaign_name"),
        Field("campaign_id"),
        Field("adset_name"),
        Field("adset_id"),
        Field("ad_name"),
        Field("ad_id"),
        Field("frequency", DOUBLE),
        Field("impressions", LONG),
        Field("clicks", LONG),
        Field("reach", LONG),
        Field("spend", DOUBLE),
    ),
    day_key="date_start",
    unused_keys=("date_stop",),
)

IRON_SOURCE = Vendor(
    network="iron_source",
    envelope="data",
    campaign_fields=(Field("campaign_name"), Field("campaign_id")),
    records_under="data",
    record_fields=(
        Field("spend", DOUBLE, sent_as="expense", units_per_dollar=100),
        Field("conversions", LONG),
        Field("clicks", LONG),
        Field("installs", LONG),
        Field("country_code"),
    ),
)

DIGITAL_TURBINE = Vendor(
    network="digital_turbine",
    envelope="performance",
    wrapped_in="campaigns",
    campaign_fields=(
        Field("campaign_name", sent_as="campaignName"),
        Field("campaign_id", sent_as="campaignId"),
    ),
    records_under="countries",
    record_fields=(
        Field("spend", DOUBLE),
        Field("install_count", LONG, sent_as="installCount", common_name="installs"),
        Field("preload_count", LONG, sent_as="preloadCount"),
        Field("click_count", LONG, sent_as="clickCount", common_name="clicks"),
        Field("country_code", sent_as="countryCode"),
        Field("cpi", DOUBLE),
        Field("ctr", DOUBLE),
    ),
)

PINSIGHT = Vendor(
    network="pinsight",
    envelope="data",
    record_fields=(
        Field("cost", DOUBLE, common_name="spend", decoration="$,"),
        Field("conversions", LONG, decoration=",", required=True),
    ),
    attempts=3,
)

# The networks that jobs process by default.
DEFAULT_VENDORS = (FACEBOOK, IRON_SOURCE, DIGITAL_TURBINE, PINSIGHT)

VENDORS = {vendor.network: vendor for vendor in DEFAULT_VENDORS}


def belongs_to(vendors: Sequence[Vendor]) -> Column:
    """Return a predicate for rows whose `network` matches one of `vendors`."""
    return F.col("network").isin([vendor.network for vendor in vendors])


def schema_for_columns(*column_names: str) -> StructType:
    """Build a schema from vendor-specific or common column names."""
    fields = [field for vendor in VENDORS.values() for field in vendor.fields]
    types_by_name = {
        name: f.data_type for f in fields for name in (f.column, f.common_name)
    }
    return schema_of(**{name: types_by_name[name] for name in column_names})
