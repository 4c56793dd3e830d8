"""Read and write spreadsheet-style UTF-8 CSV files with a header row (RFC 4180).

Quotes, backslashes, line breaks and surrounding whitespace survive a round trip; empty strings become
null. Lines may end in LF, CRLF or CR, and blank lines are skipped. Large files are read in parallel.
"""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.errors import DataError
from tillwise.functions.columns import nan_to_null
from tillwise.sources.csv_records import read_records, has_multiline_values

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV files with a common header. All columns are strings unless a schema is given.

    The read fails on a header or type mismatch. `line_breaks` specifies whether values may span lines;
    if omitted, it is detected with a parallel scan of the raw lines. Multiline values require an extra
    pass to assemble lines into records and do not affect how other rows are parsed.
    """
    if line_breaks is None:
        line_breaks = has_multiline_values(spark, path)
    if not line_breaks:
        return spark.read.options(**_DIALECT, **_STRICT_OPTIONS).csv(
            path, schema=schema
        )

    headers, records = read_records(spark, path)
    for (header,) in headers.distinct().toLocalIterator():
        names = _column_names(header)
        schema = schema or StructType(
            [StructField(name, StringType()) for name in names]
        )
        if [name.lower() for name in names] != [name.lower() for name in schema.names]:
            raise DataError(
                f"A file at {path} has the header {names}, and not {schema.names}"
            )
    if not schema:
        return records.select()
    fields = from_csv(
        "record",
        schema.toDDL(),
        {"escape": _DIALECT["escape"], "mode": _STRICT_OPTIONS["mode"]},
    )
    return records.select(inline(array(fields)))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv_table` output. Each file was written by one task and is read without splitting."""
    return spark.read.options(**_DIALECT, **_STRICT_OPTIONS, multiLine=True).csv(
        path, schema=schema
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with NaN as an empty field. Sort order is preserved across files."""
    double_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    df.withColumns(double_cols).write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).csv(path)


def _column_names(header: str) -> list[str]:
    names = next(csv.reader(io.StringIO(header, newline="")))
    if len({name.lower() for name in names if name}) < len(names):
        raise DataError(f"The CSV header {names} has an empty or repeated name")
    return names
