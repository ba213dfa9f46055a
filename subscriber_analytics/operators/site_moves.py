"""How customers move between cell sites from one session to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import parse_wallclock


def site_movement_flows(landed_sessions: DataFrame, landed_sites: DataFrame) -> DataFrame:
    """Moves from site to site, and the customers who made them.

    A move is a session on another site than the customer's session before it.
    Sessions without a customer, a start or a site are passed over.

    A customer's sessions are put in order day by day, so that a busy customer is
    spread over many tasks. The first session of a day follows the last one of the
    customer's day before; only these two of each day are put in order over all days.
    """
    timed = landed_sessions.select("session_id", "customer_id", parse_wallclock("start_time").alias("start_time"))
    timed = timed.where("customer_id IS NOT NULL AND start_time IS NOT NULL")
    placed = timed.join(landed_sites.where("site_id IS NOT NULL").select("session_id", "site_id"), "session_id")
    in_day = Window.partitionBy("customer_id", F.to_date("start_time")).orderBy("start_time", "session_id")
    in_order = Window.partitionBy("customer_id").orderBy("start_time", "session_id")
    days = placed.select("*", F.lag("site_id").over(in_day).alias("came_from"), F.lead("site_id").over(in_day).alias("goes_to"))
    ends = days.where("came_from IS NULL OR goes_to IS NULL")
    over_night = ends.withColumn("last_site", F.lag("site_id").over(in_order)).where("came_from IS NULL")
    steps = days.select("customer_id", F.col("came_from").alias("from_site_id"), F.col("site_id").alias("to_site_id")).unionByName(
        over_night.select("customer_id", F.col("last_site").alias("from_site_id"), F.col("site_id").alias("to_site_id"))
    )
    route = ["from_site_id", "to_site_id"]
    by_customer = steps.where("from_site_id <> to_site_id").groupBy(*route, "customer_id").agg(F.count("*").alias("moves"))
    return by_customer.groupBy(*route).agg(F.sum("moves").alias("moves"), F.count("*").alias("customers"))
