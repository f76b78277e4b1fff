"""Gaussian naive Bayes over sparse term weights, without a dense matrix.

For class c with n_c training posts and term t with S1 = sum of x and S2 = sum of
x squared over those posts (absent terms count as 0):

    mean = S1 / n_c
    sd   = sqrt((n_c * S2 - S1^2) / (n_c * (n_c - 1))), or 0.03 when that is <= 0 or n_c = 1
    g(x) = -ln(sd) - ln(2 pi)/2 - z^2/2 with z = (x - mean)/sd, or ln(0.03) when |z| > 38.57
    score_c(d) = ln(prior_c) + sum over the vocabulary of g(x_t)

The vocabulary sum splits into a per-class constant, the sum of g(0), plus the
correction g(x) - g(0) for the few terms a post holds. Scoring is thus one join
of the post's non-zero cells to the per-term statistics and one aggregation per
post; its cost follows the non-zero cells. S1, S2 and n_c add up across batches,
so a model grows by adding sums instead of refitting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SD_FLOOR = 0.03
Z_LIMIT = 38.57
HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)
CLASSES = (0, 1)
# The log density at 0 of a term that no training post of the class holds.
ABSENT = -math.log(SD_FLOOR) - HALF_LOG_2PI
# Statistics tables up to this size are broadcast to the scoring join;
# larger vocabularies fall back to a shuffle join with adaptive skew handling.
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_BYTES = 80

STATS_COLUMNS = ["label", "term", "n_docs", "prior", "mean", "sd"]
WIDE_SUM_COLUMNS = ("s1_0", "s2_0", "s1_1", "s2_1")


def class_sums(weights: DataFrame, labels: DataFrame, value: str = "tf") -> DataFrame:
    """``(label, term, s1, s2)`` over the labelled posts' non-zero cells."""
    return (
        weights.join(labels.select("doc_id", "label"), "doc_id")
        .groupBy("label", "term")
        .agg(F.sum(F.col(value).cast("double")).alias("s1"), F.sum(F.col(value).cast("double") ** 2).alias("s2"))
    )


def class_sizes(labels: DataFrame) -> dict[int, int]:
    """Number of posts per class (a handful of numbers)."""
    return {int(r["label"]): int(r["n"]) for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def statistics(sums: DataFrame, sizes: dict[int, int], vocab: DataFrame) -> DataFrame:
    """Per (class, term) over every class with rows and every vocabulary term."""
    present = sorted(c for c, n in sizes.items() if n > 0)
    if not present:
        spark = sums.sparkSession
        return spark.createDataFrame([], "label int, term string, n_docs bigint, prior double, mean double, sd double")
    total = sum(sizes[c] for c in present)
    n_c = F.element_at(F.create_map(*[x for c in present for x in (F.lit(c), F.lit(sizes[c]))]), F.col("label"))
    grid = vocab.select("term").distinct().withColumn("label", F.explode(F.array(*[F.lit(c) for c in present])))
    joined = grid.join(sums, ["label", "term"], "left").withColumn("n_docs", n_c.cast("bigint"))
    s1 = F.coalesce(F.col("s1"), F.lit(0.0))
    s2 = F.coalesce(F.col("s2"), F.lit(0.0))
    n = F.col("n_docs").cast("double")
    var = (n * s2 - s1 * s1) / (n * (n - 1))
    return joined.select(
        F.col("label").cast("int").alias("label"),
        "term",
        "n_docs",
        (n / F.lit(float(total))).alias("prior"),
        (s1 / n).alias("mean"),
        F.when((F.col("n_docs") > 1) & (var > 0), F.sqrt(var)).otherwise(F.lit(SD_FLOOR)).alias("sd"),
    )


def fit(weights: DataFrame, labels: DataFrame, value: str = "tf", vocab: DataFrame | None = None) -> DataFrame:
    """Fit statistics on labelled posts; the vocabulary defaults to their terms."""
    labels = labels.filter(F.col("label").isNotNull())
    train_cells = weights.join(labels.select("doc_id"), "doc_id", "left_semi")
    if vocab is None:
        vocab = train_cells.select("term").distinct()
    return statistics(class_sums(train_cells, labels, value), class_sizes(labels), vocab)


def log_density(x: Column, mean: Column, sd: Column) -> Column:
    z = (x - mean) / sd
    return F.when(F.abs(z) > Z_LIMIT, F.lit(math.log(SD_FLOOR))).otherwise(
        -F.log(sd) - F.lit(HALF_LOG_2PI) - z * z / 2
    )


def _wide(stats: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """One row per term with each class's mean, sd and g(0); and the class constants."""
    with_g0 = stats.withColumn("g0", log_density(F.lit(0.0), F.col("mean"), F.col("sd")))
    consts = {
        int(r["label"]): float(r["c"])
        for r in with_g0.groupBy("label").agg((F.log(F.first("prior")) + F.sum("g0")).alias("c")).collect()
    }
    aggs = []
    for c in CLASSES:
        sel = F.col("label") == c
        aggs += [
            F.max(F.when(sel, F.col("mean"))).alias(f"mean_{c}"),
            F.max(F.when(sel, F.col("sd"))).alias(f"sd_{c}"),
            F.max(F.when(sel, F.col("g0"))).alias(f"g0_{c}"),
        ]
    return with_g0.groupBy("term").agg(*aggs), consts


def wide_terms(stats: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """Per-term ``mean_c, sd_c, g0_c`` columns and the class constants of a statistics table."""
    return _wide(stats)


def table_bytes(per_term: DataFrame) -> int:
    """About how much memory a table of statistics per term takes."""
    return per_term.agg(F.sum(F.octet_length("term") + ROW_BYTES)).first()[0] or 0


def _sized_join(cells: DataFrame, per_term: DataFrame, n_bytes: int | None = None, how: str = "inner") -> DataFrame:
    n_bytes = table_bytes(per_term) if n_bytes is None else n_bytes
    side = F.broadcast(per_term) if n_bytes <= MAX_BROADCAST_BYTES else per_term
    return cells.join(side, "term", how)


def _summed_corrections(cells: DataFrame, value: str) -> DataFrame:
    """``(doc_id, d_0, d_1)``: the sums of g(x) - g(0) over each post's cells."""
    x = F.col(value).cast("double")
    return cells.groupBy("doc_id").agg(
        *[
            F.sum(log_density(x, F.col(f"mean_{c}"), F.col(f"sd_{c}")) - F.col(f"g0_{c}")).alias(f"d_{c}")
            for c in CLASSES
        ]
    )


def _with_constants(sums: DataFrame, consts: dict[int, float]) -> DataFrame:
    return sums.select(
        "doc_id",
        *[
            (F.lit(consts[c]) + F.coalesce(F.col(f"d_{c}"), F.lit(0.0))).alias(f"score_{c}")
            if c in consts
            else F.lit(None).cast("double").alias(f"score_{c}")
            for c in CLASSES
        ],
    )


def scores_of_all(stats: DataFrame, cells: DataFrame, value: str = "tf") -> DataFrame:
    """``(doc_id, score_0, score_1)`` for every post in ``cells``, in one pass over them.

    A post without terms must have a cell with a null term. ``doc_id`` may be a struct that
    carries further columns of the post.
    """
    per_term, consts = _wide(stats)
    return _with_constants(_summed_corrections(_sized_join(cells, per_term, how="left"), value), consts)


def scores(stats: DataFrame, weights: DataFrame, docs: DataFrame, value: str = "tf") -> DataFrame:
    """``(doc_id, score_0, score_1)`` for every row of ``docs``; unknown terms are ignored.

    A class without statistics has a null score.
    """
    per_term, consts = _wide(stats)
    return scores_from_terms(per_term, consts, weights, docs, value)


def scores_from_terms(
    per_term: DataFrame,
    consts: dict[int, float],
    weights: DataFrame,
    docs: DataFrame,
    value: str = "tf",
    n_bytes: int | None = None,
    all_known: bool = False,
) -> DataFrame:
    """Scores from per-term ``mean_c, sd_c, g0_c`` columns and the class constants.

    Terms that ``per_term`` lacks are ignored or, with ``all_known``, are terms that no training post
    holds. ``n_bytes`` is the size of ``per_term`` where it is known.
    """
    cells = weights.join(docs.select("doc_id"), "doc_id", "left_semi")
    joined = _sized_join(cells, per_term, n_bytes, "left" if all_known else "inner")
    if all_known:
        absent = {"mean": 0.0, "sd": SD_FLOOR, "g0": ABSENT}
        joined = joined.na.fill({f"{name}_{c}": value for name, value in absent.items() for c in CLASSES})
    sums = _summed_corrections(joined, value)
    return _with_constants(docs.select("doc_id").join(sums, "doc_id", "left"), consts)


def wide_sums(weights: DataFrame, labels: DataFrame, value: str = "tf") -> DataFrame:
    """``(term, s1_0, s2_0, s1_1, s2_1)``: per-term sums of each class in one row."""
    x = F.col(value).cast("double")
    cols = []
    for c in CLASSES:
        sel = F.col("label") == c
        cols += [
            F.coalesce(F.sum(F.when(sel, x)), F.lit(0.0)).alias(f"s1_{c}"),
            F.coalesce(F.sum(F.when(sel, x * x)), F.lit(0.0)).alias(f"s2_{c}"),
        ]
    return weights.join(labels.select("doc_id", "label"), "doc_id").groupBy("term").agg(*cols)


def _class_moments(sizes: dict[int, int]) -> dict[int, tuple[Column, Column]]:
    """``mean`` and ``sd`` columns of each class over a wide sums table.

    A class without rows gets mean 0 and the floor sd; it has no constant and
    is never predicted.
    """
    out = {}
    for c in CLASSES:
        n = float(sizes.get(c, 0))
        if n <= 0:
            out[c] = (F.lit(0.0), F.lit(SD_FLOOR))
            continue
        s1, s2 = F.col(f"s1_{c}"), F.col(f"s2_{c}")
        if n > 1:
            var = (F.lit(n) * s2 - s1 * s1) / F.lit(n * (n - 1))
            sd = F.when(var > 0, F.sqrt(var)).otherwise(F.lit(SD_FLOOR))
        else:
            sd = F.lit(SD_FLOOR)
        out[c] = (s1 / F.lit(n), sd)
    return out


def _present(sizes: dict[int, int]) -> list[int]:
    return [c for c in CLASSES if sizes.get(c, 0) > 0]


def per_term_from_wide_sums(state: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Per-term ``mean_c, sd_c, g0_c`` of a wide sums table: a narrow projection, no shuffle."""
    moments = _class_moments(sizes)
    cols = ["term"]
    for c in CLASSES:
        mean, sd = moments[c]
        cols += [mean.alias(f"mean_{c}"), sd.alias(f"sd_{c}")]
    per_term = state.select(*cols)
    return per_term.select(
        "*",
        *[
            (log_density(F.lit(0.0), F.col(f"mean_{c}"), F.col(f"sd_{c}")) if c in _present(sizes) else F.lit(0.0)).alias(
                f"g0_{c}"
            )
            for c in CLASSES
        ],
    )


def constant_aggregates(sizes: dict[int, int]) -> list[Column]:
    """Aggregates over a wide sums table giving, per class with rows, the sum of g(0) over all terms.

    They can ride along with any pass over the table, for example as observed
    metrics of the write that stores it.
    """
    moments = _class_moments(sizes)
    return [F.sum(log_density(F.lit(0.0), *moments[c])).alias(f"g{c}") for c in _present(sizes)]


def class_constants(sizes: dict[int, int], g0_sums) -> dict[int, float]:
    """ln(prior) plus the summed g(0) of each class with rows."""
    present = _present(sizes)
    total = float(sum(sizes[c] for c in present))
    return {c: math.log(sizes[c] / total) + float(g0_sums[f"g{c}"] or 0.0) for c in present}


def terms_from_wide_sums(
    state: DataFrame, sizes: dict[int, int], n_terms: int | None = None
) -> tuple[DataFrame, dict[int, float]]:
    """Per-term ``mean_c, sd_c, g0_c`` from a wide sums table, and the class constants.

    A narrow projection of the state (no shuffle) plus one aggregation for the
    constants; classes without rows are left out of the constants. ``n_terms`` is the size of the
    vocabulary where ``state`` leaves out the terms that no training post holds.
    """
    per_term = per_term_from_wide_sums(state, sizes)
    sums = state.agg(F.count(F.lit(1)).alias("n"), *constant_aggregates(sizes)).first().asDict()
    left_out = 0 if n_terms is None else n_terms - sums.pop("n")
    return per_term, class_constants(sizes, {g: (v or 0.0) + left_out * ABSENT for g, v in sums.items()})


def statistics_from_wide_sums(state: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The long ``(label, term, n_docs, prior, mean, sd)`` table of a wide sums state."""
    per_term, _ = terms_from_wide_sums(state, sizes)
    present = [c for c in CLASSES if sizes.get(c, 0) > 0]
    total = float(sum(sizes[c] for c in present))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"),
                F.lit(sizes[c]).cast("bigint").alias("n_docs"),
                F.lit(sizes[c] / total).alias("prior"),
                F.col(f"mean_{c}").alias("mean"),
                F.col(f"sd_{c}").alias("sd"),
            )
            for c in present
        ]
    )
    return per_term.select("term", F.explode(rows).alias("r")).select(
        F.col("r.label").cast("int").alias("label"), "term", "r.n_docs", "r.prior", "r.mean", "r.sd"
    )


def predicted(score_0: Column, score_1: Column) -> Column:
    """The class with the larger score; 0 on a tie."""
    return (
        F.when(score_0.isNull() & score_1.isNull(), F.lit(None))
        .when(score_0.isNull(), F.lit(1))
        .when(score_1.isNull(), F.lit(0))
        .when(score_1 > score_0, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def posterior_1(score_0: Column, score_1: Column) -> Column:
    """P(class 1) = 1 / (1 + exp(score_0 - score_1)), without overflow or 0/0."""
    d = score_0 - score_1
    stable = F.when(d > 0, F.exp(-d) / (1 + F.exp(-d))).otherwise(1 / (1 + F.exp(d)))
    return F.when(score_0.isNull(), F.lit(1.0)).when(score_1.isNull(), F.lit(0.0)).otherwise(stable)


def label_with_confidence(scored: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence``, the posterior of the predicted class."""
    p1 = posterior_1(F.col("score_0"), F.col("score_1"))
    return scored.withColumn("predicted", predicted(F.col("score_0"), F.col("score_1"))).withColumn(
        "confidence", F.when(F.col("predicted") == 1, p1).otherwise(1 - p1)
    )


def posteriors(scored: DataFrame) -> DataFrame:
    """``(doc_id, label, posterior)``, two rows per post."""
    p1 = posterior_1(F.col("score_0"), F.col("score_1"))
    return scored.select(
        "doc_id", F.explode(F.array(F.struct(F.lit(0).alias("label"), (1 - p1).alias("posterior")),
                                    F.struct(F.lit(1).alias("label"), p1.alias("posterior")))).alias("p")
    ).select("doc_id", F.col("p.label").cast("int").alias("label"), F.col("p.posterior").alias("posterior"))


def save(stats: DataFrame, path: str) -> None:
    stats.select(*STATS_COLUMNS).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STATS_COLUMNS)


class RunningSums:
    """Class sizes and per-term sums that grow batch by batch.

    ``sums`` is ``(label, term, s1, s2)``; ``sizes`` maps class to post count.
    Adding a batch unions its sums and re-aggregates, which equals a fit from
    scratch on all rows seen so far.
    """

    def __init__(self, sums: DataFrame, sizes: dict[int, int]):
        self.sums = sums
        self.sizes = dict(sizes)

    @classmethod
    def of(cls, weights: DataFrame, labels: DataFrame, value: str = "tf") -> "RunningSums":
        labels = labels.filter(F.col("label").isNotNull())
        return cls(class_sums(weights, labels, value), class_sizes(labels))

    def add(self, weights: DataFrame, labels: DataFrame, value: str = "tf") -> "RunningSums":
        new = RunningSums.of(weights, labels, value)
        merged = (
            self.sums.unionByName(new.sums)
            .groupBy("label", "term")
            .agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
        )
        sizes = dict(self.sizes)
        for c, n in new.sizes.items():
            sizes[c] = sizes.get(c, 0) + n
        return RunningSums(merged, sizes)

    def statistics(self, vocab: DataFrame) -> DataFrame:
        return statistics(self.sums, self.sizes, vocab)
