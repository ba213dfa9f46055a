"""Stand-in exports with the project's dirt, generated as Spark jobs.

Every random value is a hash of (seed, field, row number), so a row's values
never depend on how the rows are split into tasks, and the same seed always
gives the same tables.

Skewed customer ids: every id gets a Zipf(2)-like weight, and each fact row
draws an id with probability proportional to its weight. The draw is a range
lookup on the cumulative weights: the weight axis is cut into equal buckets,
each id's interval is listed in every bucket it overlaps, each draw goes to
the bucket of its point, and an equi-join on the bucket plus a range filter
finds the id. Draws are uniform on the axis, so buckets stay balanced even
when one id holds a large share of the weight.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import shared_dir

TWO_53 = float(1 << 53)
ZETA_2 = math.pi**2 / 6
#: Ids that a draw is compared with on average, however many ids there are.
IDS_PER_BUCKET = 16

# Invented syllables for stand-in names, and invented mail domains.
NAME_SYLLABLES = ["ba", "ko", "la", "mi", "nu", "se", "ta", "yo", "ze", "du", "fe", "gi", "ha", "jo", "ke", "ru"]
MAIL_DOMAINS = ["mailhub.example", "postbox.example", "inboxly.example", "netmail.example"]
# Currency spellings drawn with equal chance (None is a missing value).
CURRENCY_CHOICES = ["NGN", "ngn", "Naira", None]


def uniform(seed: int, field: str, row: Column) -> Column:
    """A value in (0, 1) from the hash of (seed, field, row)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), row)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def zipf2_weight(u: Column) -> Column:
    """A Zipf(2)-like positive integer: P(weight > k) is about 1 / (zeta(2) k)."""
    return F.greatest(F.lit(1), F.floor(F.lit(1.0 / ZETA_2) / u + F.lit(0.5))).cast("bigint")


def _cumulative(weights: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Add [lo, hi) cumulative weight bounds in id order without a global window."""
    w = weights.withColumn("_blk", F.floor((F.col("id") - 1) / F.lit(block)))
    sums = w.groupBy("_blk").agg(F.sum("weight").alias("_bsum"))
    # One row per block of ids, a bound fixed by the id count.
    offsets = sums.withColumn(
        "_boff",
        F.coalesce(F.sum("_bsum").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    inside = Window.partitionBy("_blk").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    out = w.withColumn("_run", F.sum("weight").over(inside)).join(offsets.select("_blk", "_boff"), "_blk")
    hi = F.col("_boff") + F.col("_run")
    return out.select("id", "weight", (hi - F.col("weight")).alias("lo"), hi.alias("hi"))


def skewed_ids(spark: SparkSession, n_ids: int, draws: DataFrame, row: str, seed: int, buckets: int | None = None) -> DataFrame:
    """Add ``customer_id`` to every row of ``draws``: ids 1..n weighted by Zipf(2)."""
    weights = spark.range(1, n_ids + 1).select(
        F.col("id"), zipf2_weight(uniform(seed, "weight", F.col("id"))).alias("weight")
    )
    bounds = _cumulative(weights).checkpoint(eager=True)
    total = bounds.agg(F.max("hi")).first()[0]
    m = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 64, n_ids // IDS_PER_BUCKET)
    scale = F.lit(m / float(total))
    spans = bounds.select(
        F.col("id").alias("customer_id"),
        "lo",
        "hi",
        F.explode(
            F.sequence(F.floor(F.col("lo") * scale).cast("bigint"), F.floor((F.col("hi") - F.lit(1)) * scale).cast("bigint"))
        ).alias("_bucket"),
    )
    point = F.floor(uniform(seed, "draw", F.col(row)) * F.lit(float(total)))
    located = draws.withColumn("_point", point).withColumn("_bucket", F.floor(F.col("_point") * scale).cast("bigint"))
    return (
        located.join(spans, "_bucket")
        .where((F.col("_point") >= F.col("lo")) & (F.col("_point") < F.col("hi")))
        .drop("_bucket", "_point", "lo", "hi")
    )


def _with_copies(base: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Generated rows plus copies; the rows are made once (checkpointed), not per branch."""
    shared_dir(base.sparkSession)
    return inject_duplicates(base.checkpoint(eager=True), fraction, seed)


def inject_duplicates(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """All rows, then exact copies of a hash-chosen ``fraction`` of them.

    A row is copied at most once. Whether it is copied depends on its values,
    its number among equal rows and the seed, never on partitioning.
    """
    equal = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    single = equal.withColumn("_number", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    u = uniform(seed, "duplicate", F.xxhash64(*df.columns, "_number"))
    return df.unionByName(single.where(u < F.lit(fraction)).select(*df.columns))


def _pick(options: list, u: Column) -> Column:
    idx = F.floor(u * F.lit(len(options))).cast("int")
    expr = F.lit(None).cast("string")
    for i, value in enumerate(options):
        expr = F.when(idx == i, F.lit(value).cast("string")).otherwise(expr)
    return expr


def _word(seed: int, field: str, row: Column, syllables: int = 2) -> Column:
    parts = [
        _pick(NAME_SYLLABLES, uniform(seed, f"{field}{i}", row)) for i in range(syllables)
    ]
    word = F.concat(*parts)
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 100))


def synth_customers(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42, dup_fraction: float = 0.01) -> DataFrame:
    """Customers 1..n with invented names and emails, 3% missing countries, 1% copies."""
    row = F.col("id")
    name = F.concat_ws(" ", _word(seed, "first", row), _word(seed, "last", row, 3))
    start = F.add_months(F.lit(as_of), -36).cast("timestamp")
    stop = F.add_months(F.lit(as_of), -6).cast("timestamp")
    span = F.unix_seconds(stop) - F.unix_seconds(start)
    created = F.timestamp_seconds(F.unix_seconds(start) + F.floor(uniform(seed, "created", row) * span))
    base = spark.range(1, n + 1).select(
        row.alias("customer_id"),
        name.alias("name"),
        F.concat(F.regexp_replace(F.lower(name), " ", "."), F.lit("@"), _pick(MAIL_DOMAINS, uniform(seed, "domain", row))).alias(
            "email"
        ),
        F.when(uniform(seed, "country", row) < 0.03, F.lit(None).cast("string")).otherwise(F.lit("Nigeria")).alias("country"),
        created.alias("created_at"),
    )
    return _with_copies(base, dup_fraction, seed)


def _within_year_before(as_of: dt.date, u: Column) -> Column:
    end = F.unix_seconds(F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp"))
    return F.timestamp_seconds(end - F.floor(u * F.lit(365 * 86400)) - F.lit(1))


def synth_billing(spark: SparkSession, m: int, n: int, as_of: dt.date, seed: int = 42, dup_fraction: float = 0.02) -> DataFrame:
    """Transactions 1..m: skewed customers, exponential amounts with spikes, dirt."""
    row = F.col("transaction_id")
    draws = spark.range(1, m + 1).withColumnRenamed("id", "transaction_id")
    facts = skewed_ids(spark, n, draws, "transaction_id", seed)
    base = F.lit(-2000.0) * F.log(uniform(seed, "amount", row))
    spiked = F.when(uniform(seed, "spike", row) < 0.1, base * 10).otherwise(base)
    amount = F.when(uniform(seed, "null_amount", row) < 0.03, F.lit(None)).otherwise(F.round(spiked, 2))
    out = facts.select(
        "transaction_id",
        "customer_id",
        amount.cast("decimal(10,2)").alias("amount"),
        _pick(CURRENCY_CHOICES, uniform(seed, "currency", row)).alias("currency"),
        _within_year_before(as_of, uniform(seed, "date", row)).alias("transaction_date"),
    )
    return _with_copies(out, dup_fraction, seed)


def synth_sessions(spark: SparkSession, m: int, n: int, as_of: dt.date, seed: int = 42, dup_fraction: float = 0.02) -> DataFrame:
    """Sessions 1..m: three duration bands, 2% inverted, usage outliers, nulls."""
    row = F.col("session_id")
    draws = spark.range(1, m + 1).withColumnRenamed("id", "session_id")
    facts = skewed_ids(spark, n, draws, "session_id", seed + 1)

    def between(lo: int, hi: int, field: str) -> Column:
        return F.lit(lo) + F.floor(uniform(seed, field, row) * F.lit(hi - lo + 1))

    band = uniform(seed, "band", row)
    band2 = uniform(seed, "band2", row)
    duration = (
        F.when(band < 0.7, between(10, 300, "d1"))
        .when(band2 < 0.9, between(300, 1800, "d2"))
        .otherwise(between(1800, 7200, "d3"))
    )
    start = _within_year_before(as_of, uniform(seed, "start", row))
    inverted = uniform(seed, "inverted", row) < 0.02
    end_sec = F.when(inverted, F.unix_seconds(start) - between(1, 300, "back")).otherwise(F.unix_seconds(start) + duration)
    rate = F.lit(0.01) + uniform(seed, "rate", row) * F.lit(0.19)
    used = duration * rate
    used = F.when(uniform(seed, "outlier", row) < 0.01, used * 50).otherwise(used)
    used = F.when(uniform(seed, "null_mb", row) < 0.02, F.lit(None)).otherwise(F.round(used, 2))
    fmt = "yyyy-MM-dd HH:mm:ss"
    out = facts.select(
        "session_id",
        "customer_id",
        F.date_format(start, fmt).alias("start_time"),
        F.date_format(F.timestamp_seconds(end_sec), fmt).alias("end_time"),
        used.cast("decimal(10,2)").alias("data_used_mb"),
    )
    return _with_copies(out, dup_fraction, seed)
