"""Parse, validate and flatten vendor responses.

One scan covers all networks, each body is parsed once, and no body is shuffled: only the verdict
and the requested columns leave the task that read it. Expressions are generated as SQL from each
`Vendor` definition, since building them through the Column API takes seconds.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from spendloom.functions.parsing import integer_from, number_from
from spendloom.ingest.vendors import DEFAULT_VENDORS, Field, Vendor, belongs_to
from spendloom.operators.ranking import get_latest_records
from spendloom.schemas import BOOLEAN, DOUBLE, LONG, RESPONSE_HEADER, STRING, schema_of

ACCOUNT_DAY_KEYS = ["network", "account_key", "ds"]

# Within an account-day, the response that sorts last by these columns supersedes the others.
RESPONSE_ORDER = ["fetched_at", "response_id"]

# Validation verdicts, in evaluation order.
UNREADABLE = "unreadable"
NO_ENVELOPE = "no_envelope"
EMPTY = "empty"
BAD_VALUE = "bad_value"
WRONG_DAY = "wrong_day"
OK = "ok"

# Spark's JSON readers stop after the first value and ignore trailing text. To detect it, the body
# is parsed as the first item of an array and is valid only if a sentinel follows it. The wrapper
# and sentinel use a random key, so no body can contain it.
_FRAME = f"frame_{uuid4().hex}"
_END_OF_BODY = f'{{"{_FRAME}":true}}'
_FRAMED_BODY = f"""concat('{{"{_FRAME}":[', body, ',{_END_OF_BODY}]}}')"""

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit'
)"""

# For each measure type, a parser and a fast-path regex matching common values known to be valid.
_NUMBER_RULES = {
    LONG: (integer_from, r"\A[0-9]{1,18}\z"),
    DOUBLE: (number_from, r"\A[0-9]{1,18}\.?[0-9]{0,18}\z"),
}


def is_valid_response() -> Column:
    """Return a predicate for responses that passed validation."""
    return F.expr(f"verdict = '{OK}'")


def validate(
    responses_df: DataFrame,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    columns: StructType | None = None,
) -> DataFrame:
    """Return the header and `verdict` of every response received from `vendors`.

    With `columns`, a valid response also has `rows`: its records as an array of typed structs.
    Columns that the vendor does not report are null.
    """

    def get_record_type(vendor: Vendor) -> StructType:
        requested_fields = [vendor.field_for(column.name) for column in columns or ()]
        keys = [
            f.key for f in vendor.record_fields if f.is_measure or f in requested_fields
        ]
        return schema_of(**{key: STRING for key in [*keys, vendor.day_key] if key})

    validated_df = with_verdict(
        parse_bodies(responses_df, vendors, get_record_type), vendors
    )
    if columns is None:
        return validated_df.select(*RESPONSE_HEADER.names, "verdict")
    rows = F.when(
        is_valid_response(),
        expr_by_vendor(vendors, lambda vendor: _rows(vendor, columns)),
    )
    return validated_df.select(*RESPONSE_HEADER.names, "verdict", rows.alias("rows"))


def flatten(validated_df: DataFrame) -> DataFrame:
    """Explode `rows`, keeping the response header and renaming `ds` to `date`."""
    flattened_df = validated_df.selectExpr(*RESPONSE_HEADER.names, "inline(rows)")
    return flattened_df.withColumnRenamed("ds", "date")


def get_latest_rows(
    responses_df: DataFrame,
    columns: StructType,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
) -> DataFrame:
    """Return the rows of each account-day's latest valid response, as in the daily tables."""
    valid_df = (
        validate(responses_df, vendors, columns)
        .where(is_valid_response())
        .drop("verdict")
    )
    return flatten(get_latest_records(valid_df, ACCOUNT_DAY_KEYS, RESPONSE_ORDER))


def declared_record_type(vendor: Vendor) -> StructType:
    """Return a schema of all known record keys. Values are read as strings, quoted or not."""
    keys = [
        *(field.key for field in vendor.record_fields),
        vendor.day_key,
        *vendor.unused_keys,
    ]
    return schema_of(**{key: STRING for key in keys if key})


def parse_bodies(
    responses_df: DataFrame,
    vendors: Sequence[Vendor],
    get_record_type: Callable[[Vendor], DataType] = declared_record_type,
) -> DataFrame:
    """Parse each response from `vendors` with its network's schema, for use by `entries_sql`.

    `from_json` discards a whole array if one item has the wrong type. The few bodies it flags as
    corrupt are reparsed one level at a time, which is slower but preserves the remaining data.
    """
    initial_columns, resolved_columns = {}, {}
    for vendor in vendors:
        column_name = _parsed_column_name(vendor)
        body_type = _body_type(vendor, get_record_type(vendor))
        items_type = ArrayType(schema_of(body_type, **{_FRAME: BOOLEAN}))
        single_pass_sql = _from_json(
            _FRAMED_BODY, schema_of(**{_FRAME: items_type}, misfit=STRING)
        )
        initial_columns[column_name] = F.expr(
            f"if(network = '{vendor.network}', {single_pass_sql}, NULL)"
        )
        fallback_sql = _items_by_level(vendor, body_type)
        resolved_columns[column_name] = F.expr(
            f"if({column_name}.misfit IS NULL, {column_name}.{_FRAME}, {fallback_sql})"
        )
    return (
        responses_df.where(belongs_to(vendors))
        .withColumns(initial_columns)
        .withColumns(resolved_columns)
    )


def with_verdict(parsed_df: DataFrame, vendors: Sequence[Vendor]) -> DataFrame:
    """Add `verdict` to the result of `parse_bodies`."""
    # The explode preserves the row count. It stops the optimizer from pushing a verdict filter
    # below the parse, where every validation check would reparse the body.
    return parsed_df.withColumn(
        "verdict", F.explode(F.array(expr_by_vendor(vendors, _verdict)))
    )


def expr_by_vendor(
    vendors: Sequence[Vendor], build_sql: Callable[[Vendor], str]
) -> Column:
    """Build a CASE expression that selects vendor-specific SQL by the row's `network`."""
    cases = " ".join(
        f"WHEN '{vendor.network}' THEN {build_sql(vendor)}" for vendor in vendors
    )
    return F.expr(f"CASE network {cases} END")


def entries_sql(vendor: Vendor) -> str:
    """Build SQL for a parsed body's entries; null if the JSON is invalid or has no such array."""
    return f"if({_is_readable(vendor)}, {_entries(vendor)}, NULL)"


def _body_type(vendor: Vendor, record_type: DataType) -> StructType:
    entry_type = record_type
    if vendor.records_under:
        campaign_types = {field.key: STRING for field in vendor.campaign_fields}
        entry_type = schema_of(
            **campaign_types, **{vendor.records_under: ArrayType(record_type)}
        )
    element_type = (
        schema_of(**{vendor.wrapped_in: ArrayType(entry_type)})
        if vendor.wrapped_in
        else entry_type
    )
    return schema_of(**{vendor.envelope: ArrayType(element_type)})


def _from_json(json_sql: str, schema: DataType) -> str:
    return f"from_json({json_sql}, '{schema.simpleString()}', {_STRICT_JSON})"


def _items_by_level(vendor: Vendor, body_type: StructType) -> str:
    """Build SQL for the body and sentinel, parsed level by level; null if the JSON is invalid."""
    element_type = body_type[vendor.envelope].dataType.elementType
    if vendor.wrapped_in:
        # Only the first element is parsed. The JSON path matches only if it is an object.
        path = f"$.{vendor.envelope}[0].{vendor.wrapped_in}"
        first_item_sql = f"if(get_json_object(body, '{path}') IS NULL, NULL, {_parse_object('head', element_type)})"
        envelope_sql = f"transform(slice({_json_array_items('body', vendor.envelope)}, 1, 1), head -> {first_item_sql})"
    else:
        envelope_sql = _parse_object_array("body", vendor.envelope, element_type)
    is_valid = f"slice({_json_array_items(_FRAMED_BODY, _FRAME)}, 2, 2) = array('{_END_OF_BODY}')"
    envelope_sql = rf"if(body RLIKE r'\A\s*[{{]', {envelope_sql}, NULL)"
    return f"""if({is_valid}, array(
        named_struct('{vendor.envelope}', {envelope_sql}, '{_FRAME}', false),
        named_struct('{vendor.envelope}', NULL, '{_FRAME}', true)
    ), NULL)"""


def _json_array_items(json_sql: str, key: str) -> str:
    """Build SQL for the JSON text of each array item; null if `key` does not hold an array."""
    return f"{_from_json(json_sql, schema_of(**{key: ArrayType(STRING)}))}['{key}']"


def _parse_object_array(json_sql: str, key: str, element_type: DataType) -> str:
    """Build SQL to parse an array's items. If any item is not an object, all are null."""
    validation_schema = schema_of(
        **{key: ArrayType(schema_of(**{_FRAME: STRING}))}, misfit=STRING
    )
    items_sql = _json_array_items(json_sql, key)
    item_var = f"{json_sql}_item"
    return f"""if(
        {_from_json(json_sql, validation_schema)}.misfit IS NULL,
        transform({items_sql}, {item_var} -> if({item_var} IS NULL, NULL, {_parse_object(item_var, element_type)})),
        transform({items_sql}, {item_var} -> NULL)
    )"""


def _parse_object(json_sql: str, schema: DataType) -> str:
    """Build SQL to parse a JSON object, handling its arrays separately from its other fields."""
    fields = schema.fields if isinstance(schema, StructType) else []
    if not any(isinstance(field.dataType, ArrayType) for field in fields):
        return _from_json(json_sql, schema)

    def parse_field(field: StructField) -> str:
        if isinstance(field.dataType, ArrayType):
            return _parse_object_array(json_sql, field.name, field.dataType.elementType)
        return f"{_from_json(json_sql, StructType([field]))}['{field.name}']"

    return f"named_struct({', '.join(f'{field.name!r}, {parse_field(field)}' for field in fields)})"


def _parsed_column_name(vendor: Vendor) -> str:
    return f"_parsed_{vendor.network}"


def _is_readable(vendor: Vendor) -> str:
    column_name = _parsed_column_name(vendor)
    return f"coalesce(array_size({column_name}) = 2 AND get({column_name}, 1).{_FRAME}, false)"


def _envelope(vendor: Vendor) -> str:
    return f"get({_parsed_column_name(vendor)}, 0)['{vendor.envelope}']"


def _entries(vendor: Vendor) -> str:
    envelope_sql = _envelope(vendor)
    return (
        f"get({envelope_sql}, 0)['{vendor.wrapped_in}']"
        if vendor.wrapped_in
        else envelope_sql
    )


def _verdict(vendor: Vendor) -> str:
    return f"""CASE
        WHEN NOT {_is_readable(vendor)} THEN '{UNREADABLE}'
        WHEN {_envelope(vendor)} IS NULL THEN '{NO_ENVELOPE}'
        WHEN coalesce(array_size({_entries(vendor)}), 0) = 0 THEN '{EMPTY}'
        WHEN {_has_bad_value(vendor)} THEN '{BAD_VALUE}'
        WHEN {_has_wrong_day(vendor)} THEN '{WRONG_DAY}'
        ELSE '{OK}'
    END"""


def _has_bad_value(vendor: Vendor) -> str:
    measure_checks = [
        _is_bad_measure(field) for field in vendor.record_fields if field.is_measure
    ]
    is_invalid = "record -> " + " OR ".join(["record IS NULL", *measure_checks])
    if vendor.records_under:
        is_invalid = (
            f"campaign -> campaign IS NULL OR exists({_records(vendor)}, {is_invalid})"
        )
    return f"exists({_entries(vendor)}, {is_invalid})"


def _is_bad_measure(field: Field) -> str:
    text_sql = _text(field, "record")
    parse, fast_path_regex = _NUMBER_RULES[field.data_type]
    is_unparseable = (
        f"({text_sql} NOT RLIKE r'{fast_path_regex}' AND {parse(text_sql)} IS NULL)"
    )
    return (
        f"record['{field.key}'] IS NULL OR {is_unparseable}"
        if field.required
        else is_unparseable
    )


def _has_wrong_day(vendor: Vendor) -> str:
    if not vendor.day_key:
        return "false"
    entry_dates_sql = (
        f"transform({_entries(vendor)}, entry -> entry['{vendor.day_key}'])"
    )
    return f"array_distinct({entry_dates_sql}) <> array(string(ds))"


def _rows(vendor: Vendor, columns: StructType) -> str:
    values_sql = ", ".join(
        f"'{column.name}', {_value(vendor, column)}" for column in columns
    )
    row_lambda = f"record -> named_struct({values_sql})"
    if not vendor.records_under:
        return f"transform({_entries(vendor)}, {row_lambda})"
    # A campaign without records still produces one row, with null measures.
    records_sql = (
        f"if(array_size({_records(vendor)}) > 0, {_records(vendor)}, array(NULL))"
    )
    return f"flatten(transform({_entries(vendor)}, campaign -> transform({records_sql}, {row_lambda})))"


def _records(vendor: Vendor) -> str:
    return f"campaign['{vendor.records_under}']"


def _value(vendor: Vendor, column: StructField) -> str:
    field = vendor.field_for(column.name)
    data_type = column.dataType.simpleString()
    if field is None:
        return f"CAST(NULL AS {data_type})"
    parent_var = "campaign" if field in vendor.campaign_fields else "record"
    value_sql = f"try_cast({_text(field, parent_var)} AS {data_type})"
    return (
        value_sql
        if field.units_per_dollar == 1
        else f"{value_sql} / {field.units_per_dollar}"
    )


def _text(field: Field, parent_var: str) -> str:
    text_sql = f"{parent_var}['{field.key}']"
    return (
        f"translate({text_sql}, '{field.decoration}', '')"
        if field.decoration
        else text_sql
    )
