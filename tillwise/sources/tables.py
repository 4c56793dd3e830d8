"""Readers for raw tables, job inputs and file streams, plus small DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, substring_index, upper, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tillwise.errors import DataError
from tillwise.functions.columns import as_column, nan_to_null
from tillwise.sources.delimited import read_csv_table
from tillwise.sources.files import Location
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import SCHEMAS

Source = DataFrame | str

CATALOG_PREFIX = "table:"
# Limit the micro-batch size so that a backlog is processed and committed incrementally.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    required: Iterable[str] = (),
    rename: Callable[[str], str] | None = None,
) -> DataFrame:
    """Read a job input from a DataFrame, `table:<name>`, or a path to Parquet or CSV (with header) files.

    Columns are matched by name after applying `rename`. Columns declared in `schema` are cast to their
    declared types, and the rest pass through unchanged. Missing `required` columns raise an error, as do
    fractional values in integer columns.
    """
    df = source if isinstance(source, DataFrame) else _read_path(spark, str(source))
    if rename:
        df = df.toDF(*map(rename, df.columns))
    require_columns(df, required)
    target_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    casts = {
        field.name: _cast_column(field.name, field.dataType, target_types[field.name])
        for field in df.schema
        if target_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def read_job_output(
    spark: SparkSession,
    source: Source,
    table_name: str,
    schema: str | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Like `read_source`, but resolve a job output directory to the latest version of `table_name`."""
    if isinstance(source, str) and not source.startswith(CATALOG_PREFIX):
        if version := Output(spark, source).latest():
            source = version.read(table_name)
    return read_source(spark, source, schema, required)


def read_parquet_stream(
    spark: SparkSession,
    source: Source,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files at a path as a stream. A streaming DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    # With the default maxFileAge, Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if Location(spark, source).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise DataError(f"Required columns are absent: {', '.join(missing)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or model results, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _read_path(spark: SparkSession, source: str) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    filename = Location(spark, source).first_data_file()
    if filename is None:
        raise FileNotFoundError(f"No data files at {source}")
    return (
        read_csv_table(spark, source)
        if ".csv" in filename.lower()
        else spark.read.parquet(source)
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    column = (
        nan_to_null(name)
        if DoubleType() in (source_type, target_type)
        else as_column(name)
    )
    if not (
        isinstance(target_type, IntegralType)
        and isinstance(source_type, StringType | FractionalType)
    ):
        return column.cast(target_type)
    integer_part = column
    has_fraction = column % 1 != 0
    if isinstance(source_type, StringType):
        # Spreadsheets export integers as 123.0 or 1.23E2. Casting to double would lose precision on long IDs.
        has_exponent = upper(column).contains("E")
        decimal_string = column.cast("decimal(38, 0)").cast("string")
        integer_part = when(has_exponent, decimal_string).otherwise(
            substring_index(column, ".", 1)
        )
        has_nonzero_decimals = column.rlike(r"\.0*[1-9]")
        has_fraction = when(has_exponent, column.cast("double") % 1 != 0).otherwise(
            has_nonzero_decimals
        )
    error_message = concat(
        lit(f"{name} must be a whole number, not "), column.cast("string")
    )
    return when(has_fraction, raise_error(error_message)).otherwise(
        integer_part.cast(target_type)
    )
