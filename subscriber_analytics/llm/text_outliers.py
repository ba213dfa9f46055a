"""Texts whose statistics are far from those of their language and source.

Plain rules come first: a text needs enough words, and not most of them may stand
in repeated phrases. The others are described by a vector of transformed
statistics. In every group the minimum covariance determinant gives a centre and
a covariance that outliers do not move: of the half or more of the texts that lie
closest together, mean and covariance are taken, distances are measured anew by
them, and so on until the closest texts stay the same. Several first guesses are
followed, and the one with the smallest determinant counts. A text is rejected by
its Mahalanobis distance.

All of it is DataFrame expressions and mergeable aggregates: a group is summed up
in every task first, so a group with most of the texts is no harder than others.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.stored import stored

#: Rules that come first: fewest words, and largest percentage of words in repeated phrases.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Words of a phrase that counts as repeated.
PHRASE = 3
#: Share of a group's texts that centre and covariance are taken from.
CORE = 0.75
#: Chance that a text of a normally distributed group is rejected.
REJECTED = 1e-5
#: Steps towards the closest texts; the determinant falls with every step and settles within a few.
STEPS = 4
#: Smaller groups are judged together with the other small groups of their language.
LEAST_GROUP = 50
#: Tables of at most so many groups (under 300 bytes each) are sent to every executor.
BROADCAST_GROUPS = 50_000
#: Least standard deviation of each statistic. Many statistics are 0 in most texts, and a
#: difference that no reader would notice is no reason to reject.
SPREAD = {"length": 0.08, "symbols": 0.1, "lines": 0.1, "phrases": 0.15}
_NAMES = list(SPREAD)
_SPACE = r"[\x20\x09-\x0D]"


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Statistics of whole texts, one row per input row.

    Returns the id, ``groups`` (an array of the two group values), ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line)
    and ``n_repeat_words`` (words in phrases of three that stand in the text
    twice or more). Null texts are empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kept = [F.col(id_column).alias("id"), F.array(*[F.col(c).cast("string") for c in groups]).alias("groups")]
    split = docs.select(
        *kept,
        F.filter(F.split(text, f"{_SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    )
    size = F.size("words")
    starts = F.when(size >= PHRASE, F.sequence(F.lit(0), size - PHRASE)).otherwise(F.array().cast("array<int>"))
    counted = split.select(
        "id",
        "groups",
        size.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(starts, lambda k: F.xxhash64(*[F.get("words", k + n) for n in range(PHRASE)])).alias("phrases"),
    )
    placed = F.sort_array(F.transform("phrases", lambda p, k: F.struct(p.alias("phrase"), k.alias("at"))))
    repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    sorted_ = counted.withColumn("places", F.when(repeats, placed)).drop("phrases")

    def again(place: Column, k: Column) -> Column:
        beside = [F.get("places", k + step)["phrase"] == place["phrase"] for step in (-1, 1)]
        return F.when(beside[0] | beside[1], place["at"])

    repeated = F.sort_array(F.filter(F.transform("places", again), lambda at: at.isNotNull()))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda state, at: F.struct(
            (at + PHRASE).alias("end"), (state["words"] + at + PHRASE - F.greatest(state["end"], at)).alias("words")
        ),
        lambda state: state["words"],
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    counts = [F.col(c).cast("long").alias(c) for c in names]
    return sorted_.select(F.col("id").alias(id_column), "groups", *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Statistics of every text with ``base_failed`` and ``kept``, one row per input row.

    ``base_failed`` is true for texts that fail the plain rules: null, empty and
    short texts and those that mostly repeat themselves. They take no part in
    the estimates and are not kept. The others are kept unless they are
    outliers of their group. A null language or source is a group like any
    other; a text alone in its group is kept. Repeated rows are judged alike.
    """
    short = F.col("n_words") < LEAST_WORDS
    failed = short | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = stored(text_statistics(docs, id_column, text_column, groups).withColumn("base_failed", failed))
    words = F.col("n_words")
    vector = {
        "length": F.log(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / words),
        "phrases": F.sqrt(F.col("n_repeat_words") / words),
    }
    sizes = found.where("not base_failed").groupBy("groups").agg((F.count("*") < LEAST_GROUP).alias("small"))
    pooled = F.when(F.coalesce("small", F.lit(True)), F.slice("groups", 1, 1)).otherwise(F.col("groups"))
    rows = _with(found, sizes, ["groups"]).withColumn("group", pooled).drop("small", "groups")
    rows = rows.select("*", *[F.when(~F.col("base_failed"), v).alias(f"x_{k}") for k, v in vector.items()])
    centres = _centres(stored(rows.where("not base_failed").select("group", *[f"x_{k}" for k in _NAMES])))
    near = _distance() <= chi_square_quantile(1 - REJECTED, len(_NAMES))
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(near, F.lit(True)))
    columns = [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return _with(rows, centres, ["group"]).select(*columns, kept.alias("kept"))


def _with(rows: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of a table with one row per group, which is sent to every executor if it is small."""
    if per_group.count() <= BROADCAST_GROUPS:
        per_group = F.broadcast(per_group)
    return rows.join(per_group, keys, "left")


def _centres(rows: DataFrame) -> DataFrame:
    """Centre and whitening matrix of each ``group`` by the minimum covariance determinant."""
    xs = [F.col(f"x_{k}") for k in _NAMES]
    medians = stored(rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5).alias(f"m_{k}") for k, x in zip(_NAMES, xs)]))
    off = [F.abs(x - F.col(f"m_{k}")) for k, x in zip(_NAMES, xs)]
    centred = _with(rows, medians, ["group"])
    widths = stored(centred.groupBy("group").agg(*[F.percentile_approx(d, 0.5).alias(f"w_{k}") for k, d in zip(_NAMES, off)]))
    scaled = [d / F.sqrt((1.4826 * F.col(f"w_{k}")) ** 2 + SPREAD[k] ** 2) for k, d in zip(_NAMES, off)]
    # First guesses: the closest texts by the sum of squared distances, and by the largest one.
    guesses = F.array(sum((s * s for s in scaled[1:]), scaled[0] * scaled[0]), F.greatest(*scaled))
    names = [f"x_{k}" for k in _NAMES]
    measured = _with(centred, widths, ["group"]).select("group", *names, F.posexplode(guesses).alias("guess", "distance"))
    centres = _core(measured)
    for _ in range(STEPS):
        guessed = rows.withColumn("guess", F.explode(F.array(F.lit(0), F.lit(1))))
        centres = _core(_with(guessed, centres, ["group", "guess"]).select("group", "guess", *names, _distance().alias("distance")))
    best = F.min_by(F.struct(*[c for c in centres.columns if c[:2] in ("m_", "i_")]), F.struct("determinant", "guess"))
    return stored(centres.groupBy("group").agg(best.alias("best")).select("group", "best.*"))


def _core(measured: DataFrame) -> DataFrame:
    """Mean and inverse covariance root of the texts with the smallest ``distance`` of each group and guess."""
    keys = ["group", "guess"]
    measured = stored(measured)
    edges = measured.groupBy(keys).agg(F.percentile_approx("distance", CORE).alias("edge"))
    core = _with(measured, edges, keys).where("distance <= edge")
    pairs = [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[: i + 1]]
    means = [F.avg(f"x_{k}").alias(f"m_{k}") for k in _NAMES]
    sums = core.groupBy(keys).agg(*means, *[F.covar_pop(f"x_{a}", f"x_{b}").alias(f"c_{a}_{b}") for a, b in pairs])
    return stored(_whitened(sums))


def _whitened(sums: DataFrame) -> DataFrame:
    """Cholesky factor of each covariance (``c_``), its inverse (``i_``) and the determinant.

    The closest texts spread less than all texts, so their covariance is enlarged
    as it has to be for a normal distribution.
    """
    edge = chi_square_quantile(CORE, len(_NAMES))
    larger = CORE / chi_square(edge, len(_NAMES) + 2)
    for j, b in enumerate(_NAMES):
        before = [F.col(f"l_{b}_{k}") for k in _NAMES[:j]]
        own = larger * F.col(f"c_{b}_{b}") + SPREAD[b] ** 2 - sum((x * x for x in before), F.lit(0.0))
        sums = sums.withColumn(f"l_{b}_{b}", F.sqrt(own))
        below = {
            f"l_{a}_{b}": (larger * F.col(f"c_{a}_{b}") - sum((F.col(f"l_{a}_{k}") * x for k, x in zip(_NAMES, before)), F.lit(0.0))) / F.col(f"l_{b}_{b}")
            for a in _NAMES[j + 1 :]
        }
        sums = sums.withColumns(below) if below else sums
    for i, a in enumerate(_NAMES):
        row = {f"i_{a}_{a}": 1 / F.col(f"l_{a}_{a}")}
        for j, b in enumerate(_NAMES[:i]):
            row[f"i_{a}_{b}"] = -sum((F.col(f"l_{a}_{k}") * F.col(f"i_{k}_{b}") for k in _NAMES[j:i]), F.lit(0.0)) / F.col(f"l_{a}_{a}")
        sums = sums.withColumns(row)
    determinant = sum((F.log(F.col(f"l_{k}_{k}")) for k in _NAMES), F.lit(0.0))
    return sums.withColumn("determinant", determinant).select("group", "guess", "determinant", *[c for c in sums.columns if c[:2] in ("m_", "i_")])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x_`` from ``m_`` by the inverse root ``i_``."""
    total = F.lit(0.0)
    for i, a in enumerate(_NAMES):
        part = sum((F.col(f"i_{a}_{b}") * (F.col(f"x_{b}") - F.col(f"m_{b}")) for b in _NAMES[: i + 1]), F.lit(0.0))
        total = total + part * part
    return total


def chi_square(x: float, freedom: int) -> float:
    """Chance that a chi-square variable with an even number of degrees of freedom is at most ``x``."""
    term = total = 1.0
    for k in range(1, freedom // 2):
        term *= x / 2 / k
        total += term
    return 1 - exp(-x / 2) * total


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return high


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
