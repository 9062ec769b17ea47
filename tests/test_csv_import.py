"""Type inference and lossless loading of CSV files without a schema."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from precinct import schemas
from precinct.sources.csv_import import import_raw_csv
from precinct.sources.files import read_incidents, read_table, write_table


def test_types_counts_and_values(spark, tmp_path):
    # Invented values, one column for each rule.
    columns = {
        "whole": ["7", "-12", None], "large": ["9223372036854775808", "1", "2"], "real": ["1.5", "-2e3", "NaN"],
        "endless": ["Infinity", "-Infinity", "0"], "flag": ["TRUE", "false", None], "spaced": [" 5", "6", "7"],
        "blank": ["", None, ""], "nothing": [None, None, None], "date": ["20240310", "20240311", None],
        "text": ['says "stop",\nleaves', "\u0000", "é\r\n"],
    }
    schema = StructType([StructField(name, StringType()) for name in columns])
    rows = list(zip(*columns.values()))
    write_table(spark.createDataFrame(rows, schema).coalesce(1), f"{tmp_path}/csv", fmt="csv")
    report = {r.column_name: tuple(r)[1:] for r in import_raw_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/out").collect()}
    assert report == {
        "whole": ("integer", 2, 0, 1), "large": ("double", 3, 0, 0), "real": ("double", 3, 0, 0),
        "endless": ("double", 3, 0, 0), "flag": ("boolean", 2, 0, 1), "spaced": ("string", 3, 0, 0),
        "blank": ("string", 2, 2, 1), "nothing": ("string", 0, 0, 3), "date": ("string", 2, 0, 1),
        "text": ("string", 3, 0, 0),
    }
    loaded = spark.read.parquet(f"{tmp_path}/out").collect()
    assert [r.whole for r in loaded] == [7, -12, None] and [r.flag for r in loaded] == [True, False, None]
    assert [r.real for r in loaded][:2] == [1.5, -2000.0] and math.isnan(loaded[2].real)
    for name in ("spaced", "blank", "nothing", "date", "text"):
        assert [r[name] for r in loaded] == columns[name]


def test_extract_comes_back_whole(spark, tables_root, tmp_path):
    raw = read_table(spark, f"{tables_root}/odd", "incidents")
    write_table(raw, f"{tmp_path}/csv", fmt="csv")
    import_raw_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    loaded = spark.read.parquet(f"{tmp_path}/out")
    back = loaded.select([loaded[f.name].cast(f.dataType) for f in schemas.RAW])
    texts = ("arrest", "domestic")  # may have become booleans, whose text is lower case
    assert raw.drop(*texts).exceptAll(back.drop(*texts)).count() == 0 and back.count() == raw.count()


def test_one_large_file_is_read_in_pieces(spark, tables_root, tmp_path):
    raw = read_table(spark, f"{tables_root}/sf0.01", "incidents")
    lines = raw.where(~F.coalesce(F.col("description").contains("\n"), F.lit(False))).coalesce(1)
    write_table(lines, f"{tmp_path}/lines", fmt="csv")
    write_table(lines.withColumn("description", F.lit("two\nlines")), f"{tmp_path}/breaks", fmt="csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        pieces, whole = (read_incidents(spark, f"{tmp_path}/{name}") for name in ("lines", "breaks"))
        assert pieces.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert pieces.exceptAll(lines).isEmpty() and pieces.count() == lines.count() == whole.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
