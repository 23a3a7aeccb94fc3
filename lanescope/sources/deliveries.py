"""Parse delivered CSV files line by line, so that a malformed line or file never fails the rest of the load.

A delivery is a table of ``file_name``, ``line_no`` and ``line_text``. Line 1 of each file is its header, and columns
are resolved by header name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    get,
    inline,
    lit,
    sort_array,
    transform,
    trim,
    when,
)

from lanescope.functions.csv_fields import (
    field_text,
    line_body,
    split_fields,
    try_cast_field,
)
from lanescope.functions.keys import ascii_lower
from lanescope.operators.cleaning import (
    drop_blank_codes,
    drop_incomplete_rows,
    normalize_code_columns,
)
from lanescope.operators.materialize import (
    broadcast_if_small,
    with_columns_evaluated_once,
)
from lanescope.sources.schemas import SCHEMAS

LOOKUP_FILES = {
    "countries": "countries.csv",
    "risk_list": "risk_list.csv",
    "good_codes": "good_codes.csv",
}

_FLOW_SCHEMA = SCHEMAS["trade_flows"]
_KEY_PATTERN = "[0-9]{1,9}"
_AMOUNT_PATTERN = r"(?:-?[0-9]{1,15}(?:\.[0-9]{1,3})?|NA|)"


def validate_trade_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty data line with the six flow fields as strings and a rejection ``reason`` (null if valid).

    The first failing check sets the reason: ``bad_header`` unless the file's header contains each flow column exactly
    once, ``bad_shape`` for malformed quoting or a wrong field count, ``bad_key`` unless the year and both country
    codes are integers, and ``bad_amount`` unless value and weight are each numeric, empty or NA.
    """
    records = _parse_records(lines, padded=True).join(
        broadcast_if_small(_parse_trade_layouts(lines)), "file_name", "left"
    )
    raw_fields = {
        name: trim(get("fields", col(f"{name}_place"))) for name in _FLOW_SCHEMA.names
    }
    reason = (
        when(col("width").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_shape")
        .when(~_all_match(_KEY_PATTERN, "t", "i", "j"), "bad_key")
        .when(~_all_match(_AMOUNT_PATTERN, "v", "q"), "bad_amount")
    )
    return with_columns_evaluated_once(records, **raw_fields).select(
        *lines.columns, *_FLOW_SCHEMA.names, reason.alias("reason")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line_text", "reason"
    )


def delivered_flows(validated_df: DataFrame) -> DataFrame:
    """Return typed flows from the valid lines that have a product code, with their source file and line number."""
    valid_df = drop_blank_codes(validated_df.filter(col("reason").isNull()), "k")
    typed_cols = [
        try_cast_field(col(field.name), field.dataType).alias(field.name)
        for field in _FLOW_SCHEMA
    ]
    return normalize_code_columns(
        valid_df.select("file_name", "line_no", *typed_cols), k="k"
    )


def parse_lookup_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed data lines of lookup files into arrays of header ``names`` and field ``contents``.

    Values are not trimmed or re-encoded. Only empty fields become null, because NA is a valid country code.
    """
    headers = _parse_headers(lines, padded=False).select(
        "file_name", transform("fields", field_text).alias("names")
    )
    records = _parse_records(lines, padded=False).join(headers, "file_name")
    return records.filter(array_size("fields") == array_size("names")).select(
        "file_name",
        "line_no",
        "names",
        transform("fields", field_text).alias("contents"),
    )


def explode_lookup_fields(records: DataFrame) -> DataFrame:
    """Explode lookup records into one row per field."""
    name_value_pairs = arrays_zip(
        col("names").alias("column_name"), col("contents").alias("field_text")
    )
    return records.select("file_name", "line_no", inline(name_value_pairs))


def build_lookup_table(records: DataFrame, table_name: str) -> DataFrame:
    """Convert the records of one lookup file to the table's declared schema plus ``line_no``.

    Column names are matched case-insensitively. Countries missing an integer code or an ISO3 code are dropped.
    """
    header = transform("names", ascii_lower)
    columns = [
        try_cast_field(
            get("contents", _place(header, field.name)), field.dataType
        ).alias(field.name)
        for field in SCHEMAS[table_name]
    ]
    lookup_df = records.select(*columns, "line_no")
    return (
        drop_incomplete_rows(lookup_df, "country_code", "country_iso3")
        if table_name == "countries"
        else lookup_df
    )


def split_lookup_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Split records into the three lookup tables, keyed by table name. Expects the file names in ``LOOKUP_FILES``."""
    return {
        table_name: build_lookup_table(
            records.filter(col("file_name") == file_name), table_name
        )
        for table_name, file_name in LOOKUP_FILES.items()
    }


def _split(lines: DataFrame, padded: bool) -> DataFrame:
    non_empty_lines = with_columns_evaluated_once(
        lines, body=line_body(col("line_text"))
    ).filter(col("body") != "")
    return with_columns_evaluated_once(
        non_empty_lines, fields=split_fields(col("body"), padded)
    )


def _parse_headers(lines: DataFrame, padded: bool) -> DataFrame:
    return _split(lines.filter(col("line_no") == 1), padded)


def _parse_records(lines: DataFrame, padded: bool) -> DataFrame:
    return _split(lines.filter(col("line_no") > 1), padded)


def _parse_trade_layouts(lines: DataFrame) -> DataFrame:
    """Return the field count and the index of each flow column for every file with a valid header."""
    headers = _parse_headers(lines, padded=True).withColumn(
        "names", transform("fields", lambda name: trim(name))
    )
    flow_names = sort_array(
        F.filter("names", lambda name: name.isin(_FLOW_SCHEMA.names))
    )
    return headers.filter(flow_names == lit(sorted(_FLOW_SCHEMA.names))).select(
        "file_name",
        array_size("names").alias("width"),
        *[
            _place(col("names"), name).alias(f"{name}_place")
            for name in _FLOW_SCHEMA.names
        ],
    )


def _place(header: Column, column_name: str) -> Column:
    """Return the zero-based index of a column in the header, or -1 if it is missing."""
    return array_position(header, column_name).cast("int") - 1


def _all_match(pattern: str, *columns: str) -> Column:
    """Check that all columns match ``pattern`` in a single regex evaluation. The pattern must not match commas."""
    return concat_ws(",", *columns).rlike(rf"\A{','.join([pattern] * len(columns))}\z")
