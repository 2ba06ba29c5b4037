"""Batch readers for inputs stored as Parquet tables or in their raw upload format."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import StructType

from tercet.execution import spread
from tercet.functions.markup import normalise_line_breaks
from tercet.operators.ordered import OrderedGroups
from tercet.sources import schemas
from tercet.sources.folders import Folder

# Fields are double-quoted, embedded quotes are escaped by doubling, and whitespace is preserved.
QUOTED_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLES` from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), struct_type.fieldNames()), struct_type
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet table, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    if not Folder(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def read_meter_lines(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read numbered meter lines. ``raw`` reads text files, splitting large ones across tasks."""
    if not raw:
        return spark.read.schema(schemas.METER_LINES).parquet(path)
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line_text"),
    )
    file_groups = OrderedGroups.of(
        lines_df, ["file_name"], ["split_start", "place_in_split"]
    )
    return file_groups.with_position(lines_df, "position").select(
        "file_name", (col("position") + 1).alias("line_no"), "line_text"
    )


def read_meter_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.METER_READINGS).parquet(path)


def read_meter_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.METER_MESSAGES).parquet(path)


def read_meter_partials(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read partial sums as string columns. ``raw`` reads headerless ``key,sum,count`` CSV."""
    reader = spark.read.schema(schemas.METER_PARTIALS)
    return reader.csv(path, recursiveFileLookup=True) if raw else reader.parquet(path)


def read_meter_hours(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read hourly load deliveries. ``raw`` reads headerless CSV."""
    reader = spark.read.schema(schemas.METER_HOURS)
    return reader.csv(path, recursiveFileLookup=True) if raw else reader.parquet(path)


def _read_columns(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str], raw: bool
) -> DataFrame:
    """Read the given columns from a Parquet table or, if ``raw``, from CSV files with a header."""
    if not raw:
        return spark.read.schema(schema).parquet(path).select(*columns)
    raw_df = spark.read.options(**QUOTED_CSV_OPTIONS).csv(
        path, header=True, multiLine=True
    )
    struct_type = StructType.fromDDL(schema)
    return raw_df.select(
        *(col(c).try_cast(struct_type[c].dataType).alias(c) for c in columns)
    )


def read_pages(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Fetched pages. ``raw`` reads ``Webpage_id,Html`` CSV whose fields may span lines."""
    reader = spark.read.schema(schemas.WEB_PAGES)
    if not raw:
        return spread(reader.parquet(path), "webpage_id")
    pages_df = reader.options(**QUOTED_CSV_OPTIONS).csv(
        path, header=True, multiLine=True
    )
    return spread(pages_df, "webpage_id").withColumn(
        "html", normalise_line_breaks(col("html"))
    )


def read_page_tags(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read page IDs and training labels. ``raw`` reads CSV with ``Webpage_id`` and ``Tag``."""
    return _read_columns(spark, path, schemas.PAGE_TAGS, ["webpage_id", "tag"], raw)


def read_page_requests(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read the IDs of the pages to classify. ``raw`` reads CSV with a ``Webpage_id`` column."""
    return _read_columns(spark, path, schemas.PAGE_REQUESTS, ["webpage_id"], raw)


def as_report_files(text_df: DataFrame) -> DataFrame:
    """Select the file name and contents from a batch or streaming ``wholetext`` DataFrame."""
    return text_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("json_text")
    )


def empty_report_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return a directory's zero-byte ``*.json`` files, which Spark lists but does not scan."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.json", **options)
    # Fetch the whole file listing in one Py4J call; `inputFiles` would make one call per file.
    paths = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", files_df._jdf.inputFiles()
    )
    listed_df = spark.createDataFrame(
        pa.table({"value": pa.array(paths.split(), pa.string())})
    )
    listed_df, scanned_df = (
        df.select(regexp_replace(path_col, r"^\w+:/+", "").alias("path"))
        for df, path_col in ((listed_df, "value"), (files_df, "_metadata.file_path"))
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    return listed_df.join(scanned_df, "path", "left_anti").select(
        file_name, lit("").alias("json_text")
    )


def read_report_files(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read annotation exports, one per row. ``raw`` reads a directory's ``*.json`` files."""
    if raw:
        text_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
        return as_report_files(text_df).union(empty_report_files(spark, path))
    return spread(spark.read.schema(schemas.REPORT_FILES).parquet(path), "file_name")


def read_case_reports(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(schemas.CASE_REPORTS).parquet(path), "file_name")


def read_token_corpus(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TOKEN_CORPUS).parquet(path)
