"""Explicit input schemas. Schema inference is avoided because it would read the product code 071080 as 71080."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT_TYPE = StringType()
_AMOUNT_TYPE = DecimalType(18, 3)

# Year, exporter code, importer code, product code, value in thousand USD, weight in metric tons.
_FLOW_COLUMNS = {
    "t": IntegerType(),
    "i": LongType(),
    "j": LongType(),
    "k": _TEXT_TYPE,
    "v": _AMOUNT_TYPE,
    "q": _AMOUNT_TYPE,
}
_LISTING_COLUMNS = dict.fromkeys(
    ("country", "good", "child_labor", "forced_labor", "forced_child_labor"), _TEXT_TYPE
)
_LINE_COLUMNS = {
    "file_name": _TEXT_TYPE,
    "line_no": LongType(),
    "line_text": _TEXT_TYPE,
}

_TABLE_COLUMNS = {
    "trade_flows": _FLOW_COLUMNS,
    "countries": {
        "country_code": LongType(),
        "country_name": _TEXT_TYPE,
        "country_iso2": _TEXT_TYPE,
        "country_iso3": _TEXT_TYPE,
    },
    "risk_list": _LISTING_COLUMNS,
    "good_codes": {"good": _TEXT_TYPE, "hts_code_us": _TEXT_TYPE},
    "alias_overrides": {"name_key": _TEXT_TYPE, "iso3": _TEXT_TYPE},
    "bloc_members": {"bloc": _TEXT_TYPE, "iso3": _TEXT_TYPE},
    "risk_editions": {"edition_year": IntegerType(), **_LISTING_COLUMNS},
    "watch_rules": {
        "watchlist_id": LongType(),
        "origin_iso3": _TEXT_TYPE,
        "good": _TEXT_TYPE,
        "hs_code": _TEXT_TYPE,
    },
    "flow_revisions": {
        "revision_id": LongType(),
        "published_at": TimestampType(),
        "received_at": TimestampType(),
        "change_kind": _TEXT_TYPE,
        **_FLOW_COLUMNS,
    },
    "trade_lines": _LINE_COLUMNS,
    "lookup_lines": _LINE_COLUMNS,
}

SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _TABLE_COLUMNS.items()
}

# Extra column on country tables read from CSV. For duplicate country codes, the last line takes precedence.
LINE_ORDER_COL = "line_no"
