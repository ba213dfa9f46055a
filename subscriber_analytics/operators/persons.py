"""Accounts of the same person, joined by email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import value_segment
from .components import smallest_linked
from .marts import REVENUE, agg_user_revenue
from .skew import join_customers


def person_of_account(raw_customers: DataFrame) -> DataFrame:
    """``person_id`` of every customer: the smallest id among the accounts that share an email with it.

    Any delivered row of an account counts, and accounts may be linked through
    others. Case and surrounding white space of an email are ignored; a missing
    or blank one links nothing.
    """
    email = F.lower(F.regexp_replace("email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    uses = raw_customers.select("customer_id", email.alias("email")).where("email <> ''").distinct()
    owners = uses.groupBy("email").agg(F.min("customer_id").alias("to"), F.count("*").alias("users")).where("users > 1")
    links = join_customers(uses, owners, "customer_id", on="email").select(F.col("customer_id").alias("id"), "to")
    ids = raw_customers.select("customer_id").distinct()
    roots = smallest_linked(links).withColumnRenamed("id", "customer_id")
    return ids.join(roots, "customer_id", "left").select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))


def person_value_segments(raw_customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Revenue and value segment of every account and of the person who owns it. Takes staged billing."""
    revenue = agg_user_revenue(billing).select("customer_id", F.col("total_revenue").cast(REVENUE).alias("account_revenue"))
    accounts = person_of_account(raw_customers).join(revenue, "customer_id", "left")
    accounts = accounts.withColumn("account_revenue", F.coalesce("account_revenue", F.lit(0).cast(REVENUE)))
    persons = accounts.groupBy("person_id").agg(F.count("*").alias("accounts"), F.sum("account_revenue").cast(REVENUE).alias("person_revenue"))
    return join_customers(accounts, persons, "customer_id", on="person_id").select(
        "customer_id",
        "person_id",
        "accounts",
        "account_revenue",
        "person_revenue",
        value_segment(F.col("account_revenue")).alias("account_segment"),
        value_segment(F.col("person_revenue")).alias("person_segment"),
    )
