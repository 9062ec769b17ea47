"""File sources and sinks with declared schemas.

Tables are read with their declared ``StructType`` (never inferred) and
written from the executors. Summaries, which have one row per key, are
written as a single sorted CSV file with a header; detail tables are
written in parallel, one file per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from precinct import schemas

# CSV dialect shared by writer and reader: RFC 4180 quoting with doubled
# inner quotes, nulls as empty unquoted fields, empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# When reading, a quoted empty field comes back as this marker and is turned
# into empty text afterwards; an unquoted empty field is null. No real text
# is likely to equal it.
EMPTY_MARKER = "\u0000empty text\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "quoteAll": "false", "escapeQuotes": "true"}

TABLE_SCHEMAS: dict[str, StructType] = {
    "incidents": schemas.RAW,
    "incident_pages": schemas.PAGES,
    "risk_scores": schemas.RISK_SCORES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, file_pattern: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet tables in ``folder`` whose names match ``file_pattern``, read as a stream of their files.

    A table is a file or, as Spark writes it, a folder of files. The braces make every name a pattern:
    a stream from the plain path of a single file fails.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_pattern}}}")


def csv_read_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Options to read the CSV files at ``path``: in parallel pieces, unless a quoted field may hold a line break.

    A record that spans lines leaves a line with an odd number of quotes. One parallel pass over the
    lines looks for such; only then does one task read one file.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.option("lineSep", CSV_OPTIONS["lineSep"]).text(path)
    return {**CSV_READ_OPTIONS, "multiLine": "false" if lines.where(quotes % 2 == 1).isEmpty() else "true"}


def read_incidents(spark: SparkSession, path: str, schema: StructType | None = schemas.RAW,
                   fmt: str = "csv") -> DataFrame:
    """Read a raw incident extract; CSV with a header by default.

    With ``schema=None`` the CSV types are inferred, as an exploratory
    option; jobs always pass a schema. Times stay text, so that no session
    time zone shifts them.
    """
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    if schema is not None:
        return read_csv_table(spark, path, schema)
    inferred = spark.read.options(**csv_read_options(spark, path)).option("inferSchema", "true").csv(path).schema
    times = (DateType, TimestampType, TimestampNTZType)
    return read_csv_table(spark, path, StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, times) else f.dataType) for f in inferred]))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Overwrite a detail table at ``path`` as Parquet or headered CSV.

    With ``partition_by`` the rows of one value are gathered first, and large
    values split, so that a task does not write a small file for each value.
    """
    writer = (df.hint("rebalance", F.col(partition_by)) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV files written by ``write_table`` with the declared schema.

    Null stays null and empty text stays empty: the writer leaves a null
    field empty and quotes empty text as "".
    """
    df = spark.read.options(**csv_read_options(spark, path)).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_summary(df: DataFrame, path: str, order: Sequence[tuple[str, bool]] = ()) -> None:
    """Overwrite one summary as a single sorted CSV file with a header.

    The input is a small aggregate (one row per key), so one task writes it;
    ``order`` is a list of (column, descending) pairs, ascending keys with
    nulls last.
    """
    cols = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in order]
    one = df.coalesce(1)
    if cols:
        one = one.sortWithinPartitions(*cols)
    one.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_summaries(tables: dict[str, DataFrame], folder: str,
                    orders: dict[str, Sequence[tuple[str, bool]]] | None = None) -> None:
    """Write each named summary as ``folder/<name>``, one sorted CSV file with a header."""
    for name, df in tables.items():
        write_summary(df, f"{folder.rstrip('/')}/{name}", (orders or {}).get(name, ()))
