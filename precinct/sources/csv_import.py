"""Loading a raw CSV extract that comes without a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from precinct.sources.files import CSV_READ_OPTIONS, read_csv_table, write_table

REPORT_SCHEMA = "column_name string, inferred_type string, n_values bigint, n_empty bigint, n_nulls bigint"
_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_NO_NUMBER = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"

# Each type with its Spark type and the test that a text must pass, in order of preference.
_TYPES = {
    "integer": ("bigint", lambda text: text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()),
    "double": ("double", lambda text: text.rlike(_DECIMAL) | text.rlike(_NO_NUMBER)),
    "boolean": ("boolean", lambda text: text.rlike(r"(?i)\A(?:true|false)\z")),
}


def _profile(text: Column) -> Column:
    fits = [F.bool_and(F.when(text.isNotNull(), test(text))).alias(name) for name, (_, test) in _TYPES.items()]
    return F.struct(F.count(text).alias("n_values"), F.count_if(text == "").alias("n_empty"),
                    F.count_if(text.isNull()).alias("n_nulls"), *fits)


def import_raw_csv(spark: SparkSession, path: str, out: str, text_columns: Sequence[str] = ("date",)) -> DataFrame:
    """Load headered CSV files into a Parquet table at ``out`` with inferred types; report each column.

    A column is an 'integer' (64 bits), 'double' or 'boolean' when every value that is not null fits,
    else a 'string'. All values are looked at, in one pass over the files. White space is never
    trimmed, and times stay text, so no time zone shifts them. ``text_columns`` and columns without
    values are strings.

    Files are read in parallel pieces. Only where a quoted field may hold a line break does one task read
    one file; split such an extract into several.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    texts = read_csv_table(spark, path, StructType([StructField(name, StringType()) for name in header]))
    found = texts.agg(*[_profile(texts[name]).alias(name) for name in header]).first()
    kinds = {name: next((kind for kind in _TYPES if name not in text_columns and found[name][kind]), "string")
             for name in header}
    write_table(texts.select([
        texts[name].cast(_TYPES[kind][0]).alias(name) if kind in _TYPES else texts[name]
        for name, kind in kinds.items()]), out)
    return spark.createDataFrame(
        [(name, kinds[name], *found[name][:3]) for name in header], REPORT_SCHEMA)
