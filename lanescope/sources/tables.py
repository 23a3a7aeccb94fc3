"""Load input tables from Parquet, well-formed CSV or the built-in presets."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    inline,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from lanescope import presets
from lanescope.functions.csv_fields import has_unbalanced_quotes, try_cast_field
from lanescope.functions.keys import PRODUCT_DIGITS
from lanescope.sources import files
from lanescope.sources.schemas import LINE_ORDER_COL, SCHEMAS

_CORRUPT_RECORD_COL = "_misshapen_line"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``<table_name>.parquet`` in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    schema = SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(*schema.names)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as plain Parquet, replacing any existing table, and return a DataFrame over the written files."""
    spark = rows.sparkSession
    files.replace_directory(spark, path, rows.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


class TableFolder(Mapping[str, DataFrame]):
    """The tables of a data directory, keyed by name. Tables load lazily, so only those a job reads need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = read_table(self._spark, self._folder, table_name)
        return self._opened[table_name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def conform_to_schema(
    df: DataFrame, table_name: str, *passthrough_cols: str
) -> DataFrame:
    """Select a table's declared columns by name and cast them to their declared types. Failed casts become null.

    Product codes stored as integers are zero-padded. ``passthrough_cols`` are appended unchanged.
    """
    target_schema = SCHEMAS[table_name]
    source_schema = df.select(*target_schema.names).schema
    return df.select(
        *map(_cast_to_declared_type, source_schema, target_schema), *passthrough_cols
    ).toDF(*target_schema.names, *passthrough_cols)


def _cast_to_declared_type(found: StructField, declared: StructField) -> Column:
    column = col(declared.name)
    if isinstance(found.dataType, StringType):
        return try_cast_field(column, declared.dataType)
    if declared.name == "k" and isinstance(found.dataType, IntegralType):
        return when(column.isNotNull(), format_string(f"%0{PRODUCT_DIGITS}d", column))
    return column.try_cast(declared.dataType)


def read_csv_table(
    spark: SparkSession, path: str, table_name: str, multi_line: bool = False
) -> DataFrame:
    """Read UTF-8 CSV files that share a header, matching columns case-insensitively and ignoring extra ones.

    Strings are preserved as is, and a header mismatch between files fails the job. The countries table also gets a
    ``line_no`` column. Use :mod:`lanescope.sources.deliveries` for files with mixed headers or malformed lines.

    Allowing line breaks inside quoted fields makes a file non-splittable. Lookup tables always allow them.
    Flows allow them only with ``multi_line``; otherwise a multiline record fails the job.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if table_name == "trade_flows" and not multi_line:
        # Disable column pruning: Spark only detects a line with too few fields when it parses every column.
        schema = StructType(
            [*reader.csv(path).schema, StructField(_CORRUPT_RECORD_COL, StringType())]
        )
        raw_df = (
            reader.schema(schema)
            .options(columnPruning=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL)
            .csv(path)
        )
        return conform_to_schema(
            _fail_on_split_records(raw_df, SCHEMAS[table_name].names), table_name
        )
    records = reader.csv(path, multiLine=True)
    if table_name != "countries":
        return conform_to_schema(records, table_name)
    indexed_df = records.withColumns(
        {"_file": input_file_name(), "_place": monotonically_increasing_id()}
    )
    line_no = 1 + row_number().over(Window.partitionBy("_file").orderBy("_place")).cast(
        "long"
    )
    return conform_to_schema(
        indexed_df.withColumn(LINE_ORDER_COL, line_no), table_name, LINE_ORDER_COL
    )


def _fail_on_split_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail on records split across lines. The check wraps every column so that no filter can drop them first."""
    error_message = "A quoted field is not closed on its line. Read such files with multi_line (--multi-line). The line is: "
    raise_if_split = when(
        has_unbalanced_quotes(col(_CORRUPT_RECORD_COL)),
        raise_error(concat(lit(error_message), col(_CORRUPT_RECORD_COL))),
    )
    return df.select(
        *[raise_if_split.otherwise(col(column)).alias(column) for column in columns]
    )


def read_input_table(
    spark: SparkSession, path: str, table_name: str, multi_line: bool = False
) -> DataFrame:
    """Read an input table from Parquet if its path ends in ``.parquet``, and from CSV otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), table_name)
    return read_csv_table(spark, path, table_name, multi_line)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this does not start a Python worker."""
    structs = [
        struct(*[lit(value).alias(column) for column, value in zip(columns, row)])
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_preset_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Create default tables of curated country aliases and EU and EFTA members, for callers without their own."""
    members = [
        (group, iso3)
        for group, countries in presets.GROUP_MEMBERS.items()
        for iso3 in countries
    ]
    return {
        "alias_overrides": create_literal_df(
            spark, SCHEMAS["alias_overrides"].names, presets.ALIAS_OVERRIDES.items()
        ),
        "bloc_members": create_literal_df(
            spark, SCHEMAS["bloc_members"].names, members
        ),
    }
