"""Write reports as CSV directories and read them back.

A report is a directory of UTF-8 part files, each with a header. Sorting the files by name gives the report's row order.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    split_part,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lanescope.functions.csv_fields import has_unbalanced_quotes
from lanescope.functions.measures import VALUE_COLUMN, WEIGHT_COLUMN
from lanescope.operators.cleaning import format_amount_columns
from lanescope.operators.materialize import KeySet, broadcast_if_small
from lanescope.operators.ordering import sort_with_salt
from lanescope.sources import files
from lanescope.sources.text_lines import read_lines

MAX_RECORDS_PER_FILE = 5_000_000

_REPORT_PART_PATTERN = re.compile(r"part-.*\.csv|for_\w+=.*")
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "lineSep": "\n", "escape": '"'}
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # A first field that starts with the comment character gets quoted. Fields with quotes are quoted anyway.
    "comment": '"',
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}


def format_report_columns(rows: DataFrame) -> DataFrame:
    """Format values and weights as integers with thousands separators, and booleans as True or False."""
    measure_cols = [
        name for name in rows.columns if name.endswith((VALUE_COLUMN, WEIGHT_COLUMN))
    ]
    boolean_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, BooleanType)
    ]
    boolean_labels = {
        name: when(col(name), "True").when(~col(name), "False") for name in boolean_cols
    }
    return format_amount_columns(rows, measure_cols).withColumns(boolean_labels)


def write_report_csv(
    rows: DataFrame,
    order: Sequence[Column | str],
    path: str,
    folder_per: str | None = None,
) -> None:
    """Sort, format and write a report with minimal quoting, overwriting any previous report.

    If ``folder_per`` is set, the output is partitioned by that column, which is also retained in the files.
    Raises ``FileExistsError`` if ``path`` contains anything other than a previous report.
    """
    if unexpected_files := [
        name
        for name in files.list_names(rows.sparkSession, path)
        if not _REPORT_PART_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not replaced, because {unexpected_files[0]} in it is no part of a report."
        )
    partition_cols = {f"for_{folder_per}": col(folder_per)} if folder_per else {}
    formatted_df = format_report_columns(
        sort_with_salt(rows.withColumns(partition_cols), [*partition_cols, *order])
    )
    files.replace_directory(
        rows.sparkSession,
        path,
        formatted_df.write.partitionBy(*partition_cols)
        .options(**_CSV_OPTIONS, **_CSV_WRITE_OPTIONS)
        .csv,
    )


def read_report_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read a report as string columns, with empty fields as empty strings rather than nulls."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(path).fillna("")


def read_report_lines(
    spark: SparkSession, base_dir: str, report_names: Iterable[str]
) -> DataFrame:
    """Read the raw CSV records of the given reports as ``report``, ``line_no`` and ``line_text``.

    The header is line 0 and appears once per report, regardless of the number of part files.
    """
    lines = read_lines(
        spark, [f"{base_dir}/{report_name}" for report_name in report_names]
    )
    unbalanced_lines = lines.filter(has_unbalanced_quotes(col("line_text")))
    if not unbalanced_lines.isEmpty():
        multiline_files = KeySet(unbalanced_lines, ["file_name"])
        lines = multiline_files.exclude(lines).unionByName(
            _merge_multiline_records(multiline_files.keep(lines))
        )

    task_id, file_index = (
        regexp_extract("file_name", r"/part-(\d+)-[^/]*c(\d+)\.csv$", n).cast("int")
        for n in (1, 2)
    )
    report_window = Window.partitionBy("report").orderBy(task_id, file_index)
    part_offsets = (
        lines.groupBy("file_name")
        .agg((count("*") - 1).alias("rows"))
        .withColumn("report", split_part("file_name", lit("/"), lit(-2)))
        .withColumn("rows_before", F.sum("rows").over(report_window) - col("rows"))
        .withColumn("is_first_part", row_number().over(report_window) == 1)
    )
    is_header = col("line_no") == 1
    line_no = when(is_header, 0).otherwise(col("rows_before") + col("line_no") - 1)
    return (
        lines.join(broadcast_if_small(part_offsets), "file_name")
        .filter(~is_header | col("is_first_part"))
        .select("report", line_no.alias("line_no"), "line_text")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record and renumber the records. A task holds one part file at a time."""
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    record_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return (
        lines.withColumn(
            "ends_record",
            1 - count_if(has_unbalanced_quotes(col("line_text"))).over(file_window) % 2,
        )
        .withColumn(
            "record", F.sum("ends_record").over(file_window) - col("ends_record") + 1
        )
        .groupBy("file_name", "record")
        .agg(array_join(record_lines, "\n"))
        .toDF(*lines.columns)
    )
