"""Feature files: the flat CSV layout, a multi-file reader and per-file / per-fold sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chainsleuth.functions.columns import NEW_RATIO_NAMES, Z_LISTED
from chainsleuth.session import fresh_path
from chainsleuth.sources.tables import EXPORT_FEATURE_FIELDS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stands for quoted empty text while a CSV is read, which would else turn into null (a private-use character).
EMPTY = "\uE000"

# Flat preprocessed CSV columns: 37 raw (value as double, block_timestamp as a timestamp), z_*, new ratios, is_sus.
_RAW_PREPROCESSED_TYPES = {
    "block_timestamp": T.TimestampType(),
    "value": T.DoubleType(),
    "rn": T.IntegerType(),
    "contract_interact": T.IntegerType(),
    "contract_lifetime_days": T.IntegerType(),
    "sender_lifetime_days": T.IntegerType(),
    "depth": T.IntegerType(),
}
PREPROCESSED_CSV = T.StructType(
    [T.StructField(n, _RAW_PREPROCESSED_TYPES.get(n, t)) for n, t in EXPORT_FEATURE_FIELDS]
    + [T.StructField(f"z_{c}", T.DoubleType()) for c in Z_LISTED]
    + [T.StructField(r, T.DoubleType()) for r in NEW_RATIO_NAMES]
    + [T.StructField("is_sus", T.IntegerType())]
)


def write_per_value(df: DataFrame, path: str, column: str, fmt: str = "parquet", header: bool = True) -> None:
    """Write one output folder per value of ``column`` (one file each), to a new path.

    Rows are hash-partitioned on the column first so each value is written by one task into one
    file; the column becomes the folder name and is restored on read.
    """
    w = df.repartition(column).write.mode("errorifexists").partitionBy(column)
    if fmt == "csv":
        w = w.options(header=header, timestampFormat=TIMESTAMP_FORMAT, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    w.format(fmt).save(path)


def saved(df: DataFrame, label: str, by: str | None = None, one_file: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared one, partitioned by the column ``by`` if given, and
    read it back. With ``one_file``, each value is written by one task; else by all tasks that have it."""
    path = fresh_path(df.sparkSession, label)
    writer = (df.repartition(by) if by and one_file else df).write
    (writer.partitionBy(by) if by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def saved_run(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` as a further run under ``path``, one file per value of ``by``, and read for each
    value the rows of the last run that wrote it. Earlier runs are kept as they are."""
    spark = df.sparkSession
    try:
        last = spark.read.parquet(path).agg(F.max("run")).first()[0]
    except AnalysisException:
        last = 0
    df.repartition(by).write.partitionBy(by).parquet(f"{path}/run={last + 1}")
    rows = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("run", T.IntegerType())])).parquet(path)
    newest = rows.groupBy(F.col(by).alias("_value")).agg(F.max("run").alias("_run"))
    return rows.join(newest, (F.col(by) == F.col("_value")) & (F.col("run") == F.col("_run"))).select(*(c for c in df.columns if c != "run"))


def read_preprocessed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flat preprocessed CSVs written by ``write_per_value(..., 'source_file', 'csv')``."""
    schema = T.StructType(PREPROCESSED_CSV.fields + [T.StructField("source_file", T.StringType())])
    options = dict(header=True, timestampFormat=TIMESTAMP_FORMAT, mode="FAILFAST", escape='"', emptyValue=EMPTY, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in PREPROCESSED_CSV.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_feature_csv_folder(spark: SparkSession, path: str, most_columns: int = 64) -> DataFrame:
    """Raw feature rows of every CSV below ``path``; source_file is the file's path below it.

    Columns are found by the names in each file's first row, in any order; one that a file lacks is
    null, others than the feature columns are left out. Files have at most ``most_columns`` columns.
    A file is read by one task, since quoted text may hold line ends.
    """
    cells = [f"c{i}" for i in range(most_columns)]
    read = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("recursiveFileLookup", True)
    read = read.options(header=False, multiLine=True, escape='"', emptyValue=EMPTY, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    below = re.sub(r"^[a-zA-Z0-9+.-]+:(//[^/]*)?", "", path).rstrip("/") + "/"
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = read.csv(path).select(F.substring_index(file, below, -1).alias("source_file"), F.array(*(F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in cells)).alias("cells"), F.monotonically_increasing_id().alias("place"))
    names = rows.groupBy("source_file").agg(F.min_by("cells", "place").alias("names"))
    named = rows.join(names, "source_file").where("NOT cells <=> names")
    return named.select("source_file", *(F.get("cells", (F.array_position("names", n) - 1).cast("int")).cast(t).alias(n) for n, t in EXPORT_FEATURE_FIELDS))
