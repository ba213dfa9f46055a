"""Reading raw exports with their delivery order.

Where a job keeps the "first" row of a key it means the row delivered first:
files in name order, then rows in file order. Parquet exposes each row's index
inside its file (``_metadata.row_index``), so the order is exact however the
files are split into tasks. The order travels with the rows as the struct
column ``delivery_seq`` = (delivery, file, row): ``delivery`` numbers whole
deliveries of the same table (a redelivery comes after the first delivery
regardless of its file name), ``file`` is the file's path and ``row`` the row's
index inside the file. Streams and batch reads give a row the same order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..config import fit_shuffles
from .csv_files import read_csv_table

DELIVERY_SEQ = "delivery_seq"


def table_path(folder: str, table: str) -> str:
    """Location of one exported table (Parquet) inside an export folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def csv_path(folder: str, table: str) -> str:
    """Location of one exported table written as CSV inside an export folder."""
    return f"{folder.rstrip('/')}/{table}.csv"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def fit_shuffles_to(spark: SparkSession, path: str) -> None:
    """Let shuffles start with enough partitions for the files at ``path``, a file, folder or pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath) or []
    fit_shuffles(spark, sum(fs.getContentSummary(f.getPath()).getLength() for f in found))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick columns by name, cast to the declared types, put in declared order.

    Extra columns such as ``delivery_seq`` are kept after the declared ones.
    """
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def delivery_seq(delivery: int = 0) -> Column:
    """Delivery order of the rows of a Parquet read or stream."""
    return F.struct(
        F.lit(delivery).alias("delivery"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


#: Where the exports are: a folder that holds them all, or the path of each by table name.
Exports = str | Mapping[str, str]


def read_export(
    spark: SparkSession,
    folder: Exports,
    table: str,
    delivery: int = 0,
    with_order: bool = True,
) -> DataFrame:
    """Read one raw export with its declared schema and delivery order.

    ``folder/table.parquet`` may be one file or a folder of files. When there
    is no Parquet export but ``folder/table.csv`` exists, the CSV export is
    read instead (see ``csv_files.read_csv_table``). Where each export has a path
    of its own, one that ends in ``.csv`` is read as CSV.
    """
    if isinstance(folder, str):
        parquet, csv = table_path(folder, table), csv_path(folder, table)
        is_csv = not _exists(spark, parquet) and _exists(spark, csv)
    else:
        parquet = csv = folder[table]
        is_csv = csv.rstrip("/").endswith(".csv")
    fit_shuffles_to(spark, csv if is_csv else parquet)
    if is_csv:
        df = read_csv_table(spark, csv, schemas.schema_of(table), delivery)
        return df if with_order else df.drop(DELIVERY_SEQ)
    raw = spark.read.parquet(parquet)
    if with_order:
        raw = raw.withColumn(DELIVERY_SEQ, delivery_seq(delivery))
    return conform_schema(raw, schemas.schema_of(table))
