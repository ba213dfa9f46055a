"""A Merkle manifest of a dataset: digests that prove what every row held.

Rows are leaves. In each group (a language, say) they stand in the order of
their keys, and every eight neighbours are joined under one digest, then every
eight of those, up to the group's digest. The groups' digests are joined in the
same way up to the root. Each digest is stored with its children, so the table
is a graph that is addressed by content.

To prove a leaf, a request descends from the root. The digits of the leaf's
place in base eight name the child to follow at each step, and the other
children are collected. Read backwards, they lead from the leaf to the root.
Requests that share the beginning of their way walk it once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.config import new_run_dir

#: Children of a node.
FAN = 8
#: Fields of a document's leaf, in the order in which they are joined.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class Manifest:
    """Tables of a written manifest; ``root`` is null for an empty dataset.

    ``leaves`` has the dataset's rows with their ``tree`` (number of the group)
    and ``rank`` (place in it). ``trees`` has one row per group. The folders hold
    the nodes of each level with their children, the lowest level first.
    """

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    levels: list[str]
    tops: list[str]


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's fields, each written with its length so that no two rows read alike; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def write_manifest(rows: DataFrame, path: str) -> Manifest:
    """Write the manifest of rows with ``group`` (string), ``key`` (integer) and ``leaf`` (digest) to a new folder.

    Other columns stay with their leaf. Groups are ordered by name, a null group
    first. Rows are ordered by key, null keys first; rows that repeat a key are
    ordered by digest and each is a leaf of its own. An empty table has no root.
    """
    spark = rows.sparkSession
    _ranked(rows, path).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    trees, levels = _joined(leaves.select("tree", "rank", "left", F.col("leaf").alias("digest")), f"{path}/level")
    names = leaves.groupBy("tree").agg(F.first("group").alias("group"))
    trees.join(names, "tree").write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")
    n_trees = trees.count()
    subroots = trees.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(n_trees).alias("left"), "digest")
    roots, tops = _joined(subroots, f"{path}/top")
    root = roots.first()
    return Manifest(root and root["digest"], leaves, trees, levels, tops)


def _ranked(rows: DataFrame, path: str) -> DataFrame:
    """Number the rows of every group without bringing a group together.

    The rows are sorted over ranges. A small table of the rows of each group in
    each range gives what stands before a range.
    """
    order = ["group", "key", "leaf", "tie"]
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    ordered = tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).write.parquet(f"{path}/ordered")
    ordered = rows.sparkSession.read.parquet(f"{path}/ordered")
    sizes = ordered.groupBy("part", "group").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("part").alias("in_part"),
        F.col("group").alias("of"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(whole).alias("left"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("group"))) - 1).alias("tree"),
    )
    placed = ordered.join(offsets, (F.col("part") == F.col("in_part")) & F.col("group").eqNullSafe(F.col("of")))
    return placed.withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "in_part", "of", "shift")


def _joined(nodes: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """Join every ``FAN`` neighbours until each tree has one node; ``left`` is the number of nodes it has now.

    Returns each tree's last node with the number of levels below it, and the
    folders of the levels.
    """
    spark, levels = nodes.sparkSession, []
    most = nodes.agg(F.max("left")).first()[0] or 0
    roots = nodes.where("left = 1").select("tree", "digest", F.lit(0).alias("depth"))
    while most > 1:
        place, left = F.expr(f"rank div {FAN}").alias("rank"), F.expr(f"(left + {FAN - 1}) div {FAN}").alias("left")
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        runs = nodes.where("left > 1").groupBy("tree", place, left).agg(children)
        levels.append(f"{path}-{len(levels) + 1}")
        runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(levels[-1])
        nodes = spark.read.parquet(levels[-1])
        roots = roots.union(nodes.where("left = 1").select("tree", "digest", F.lit(len(levels))))
        most = -(-most // FAN)
    return roots, levels


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``path`` to rows of the manifest's leaves.

    ``path`` holds one entry per step from the leaf to the root: the digests that
    stand ``before`` and ``after`` the node on the way, joined to one text each.
    """
    trees = manifest.trees.withColumn("subroot", F.col("digest"))
    starts = trees.limit(1).select(F.lit(0).alias("tree"), F.lit(manifest.root).alias("digest"), F.lit(len(manifest.tops)).alias("depth"))
    starts = starts.select("*", F.lit(None).cast("string").alias("subroot"), F.expr(_NO_PATH).alias("path"))
    named = trees.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.struct("tree", "digest", "depth", "subroot").alias("row"))
    reached = _descend(manifest.tops, starts, named).select("row.*", "path")
    asked = requests.select("tree", "rank", F.struct(requests.columns).alias("row"))
    found = _descend(manifest.levels, reached, asked)
    return found.select("row.*", "subroot", F.reverse("path").alias("path"))


def _descend(levels: list[str], starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow requests (``tree``, ``rank``, ``row``) down from the ``starts`` of their trees.

    Above the last step only the distinct beginnings of the ways are followed,
    one row each, so no node is met by more than ``FAN`` rows.
    """
    spark = requests.sparkSession
    columns = ["tree", "digest", "subroot", "path"]
    found = requests.join(starts.where("depth = 0").select(columns), "tree").select("row", "subroot", "path")
    at = None
    for level in range(len(levels), 0, -1):
        begun = starts.where(F.col("depth") == level).select(*columns, F.lit(0).cast("long").alias("above"))
        at = begun if at is None else at.union(begun)
        records = spark.read.parquet(levels[level - 1]).select("digest", "children").dropDuplicates(["digest"])
        opened = at.join(records, "digest").drop("digest")
        asked = requests
        if level > 1:
            asked = requests.select("tree", F.expr(f"rank div {FAN ** (level - 1)}").alias("rank")).distinct()
        met = asked.withColumn("above", F.expr(f"rank div {FAN}")).join(opened, ["tree", "above"])
        digit = F.expr(f"cast(rank % {FAN} as int)")
        others = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(FAN)), "").alias("after"),
        )
        path = F.concat("path", F.array(others)).alias("path")
        if level == 1:
            return found.union(met.select("row", "subroot", path))
        at = met.select("tree", F.get("children", digit).alias("digest"), "subroot", path, F.col("rank").alias("above"))
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda own, others: F.sha2(F.concat(others["before"], own, others["after"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, and show that a change of letter case in a third of them is noticed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in FIELDS]
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest([*fields[:-1], lowered]))
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), row_digest(fields).alias("leaf"), changed.alias("changed"))
    manifest = write_manifest(rows, new_run_dir(spark, "manifest"))
    proved = prove(manifest, manifest.leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = proved.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        F.lit(manifest.root).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
