"""CSV exports with a header row, written and read back without loss.

Spark's CSV writer trims leading and trailing white space by default and
writes an empty string and a null the same way unless told otherwise. The
options here keep both apart (an empty string is written quoted, a null as
nothing), keep padding in text, and write instants to the microsecond in
UTC. On reading, an unquoted empty field is null and a quoted one is the
empty string: the reader's null marker is set to a control character that
never occurs in the exports, so only truly empty fields become null. Reading matches columns by header name and casts to the declared types,
so column order in the file does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
READ_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
}


#: A value may hold a line break, so one task reads a whole file; files stay small.
ROWS_PER_FILE = 1_000_000


def write_csv_export(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a folder of CSV files with a header and no index column.

    ``compression`` may be "gzip"; readers tell it from the files' names.
    """
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("compression", compression)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export by header name into the declared schema.

    Every column is read as text first, picked by name, then cast, so a file
    with another column order (or extra columns) still lines up.
    """
    raw = (
        spark.read.options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.to_timestamp(c, TIMESTAMP_FORMAT)
        cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


#: Session setting for exports whose values hold no line breaks: with "false",
#: Spark splits large files among tasks. Otherwise one task reads a whole file.
LINE_BREAKS = "subscriber_analytics.csv.lineBreaks"

#: Cell texts that a CSV export uses for a missing value (the defaults of the
#: tool that wrote the exports); they are read as null. Case and white space count.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


class MalformedValue(ValueError):
    """A CSV cell cannot be read as its declared type."""


def _integral(text: Column, lenient: bool) -> Column:
    """Whole numbers written as '7' or '7.0' become 7; '7.5' is rejected.

    Exports write integer columns that contain gaps as floating text, so the
    text goes through an exact decimal before the 64-bit cast.
    """
    exact = text.try_cast("decimal(38,6)")
    whole = exact == F.floor(exact)
    good = F.when(whole, exact.cast("bigint"))
    if lenient:
        return good
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(
        whole, exact.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), text)).cast("bigint"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    delivery: int = 0,
    null_tokens: list[str] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Read a headered CSV export by column name, with its delivery order.

    Every cell is read as text; the null tokens become null; whole-number
    columns accept '7.0'; decimals and instants are cast to the declared
    types. Delivery order is (file, split start, position in the split):
    rows of one split are read in file order, and splits are ordered by
    their start offset, so the order holds however the file is split.
    ``lenient=True`` turns malformed values into null instead of failing.

    Values may hold line breaks, so one task reads a whole file: a large export
    should come as a folder of several files or, if its values hold no line
    breaks, be read with the session setting ``LINE_BREAKS`` at "false".
    """
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", spark.conf.get(LINE_BREAKS, "true"))
        .csv(path)
    )
    raw = raw.withColumn("_block", F.col("_metadata.file_block_start")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    raw = raw.withColumn(
        "delivery_seq",
        F.struct(
            F.lit(delivery).alias("delivery"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_block").alias("block"),
            F.col("_row").alias("row"),
        ),
    )
    cols = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        text = F.when(text.isin(tokens), F.lit(None).cast("string")).otherwise(text) if tokens else text
        if isinstance(field.dataType, T.LongType):
            value = _integral(text, lenient)
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType) if lenient else text.cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols, "delivery_seq")
