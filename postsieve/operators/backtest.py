"""Naive Bayes tried on each period with a model of all earlier ones, for all periods at once.

Every labelled post trains the models of all later periods, so the work grows with the posts times the
number of periods. All statistics are keyed by the period that they are tried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators import bayes, metrics
from postsieve.operators.posts import CLASS_NAMES
from postsieve.operators.ranking import positions_by_key
from postsieve.operators.sampling import NEGATIVES_PER_POSITIVE

REPORT = ["n_actual", "n_predicted", "tp", "accuracy", "precision", "recall", "f1", "f2"]


def earlier_posts(posts: DataFrame, period: str) -> DataFrame:
    """``(period, doc_id, label)``: for each period the balanced posts of all earlier ones.

    All relevant posts stay, and 2.6 times as many others, those with the lowest ids.
    """
    periods = [r[0] for r in posts.select(period).distinct().orderBy(period).collect()]
    later = F.filter(F.array(*map(F.lit, periods)), lambda p: p > F.col(period))
    pairs = posts.select(F.explode(later).alias("tried"), "doc_id", "label").withColumnRenamed("tried", period)
    relevant = pairs.filter("label = 1")
    ratio = NEGATIVES_PER_POSITIVE
    wanted = relevant.groupBy(period).agg(
        F.floor(F.count(F.lit(1)) * ratio.numerator / ratio.denominator).alias("wanted")
    )
    others = positions_by_key(pairs.filter("label = 0"), "doc_id", "place", within=(period,))
    kept = others.join(wanted, period).filter("place <= wanted").select(*pairs.columns)
    return relevant.unionByName(kept)


def backtest(posts: DataFrame, counts: DataFrame, period: str) -> DataFrame:
    """Test metrics per period and class of ``posts (doc_id, label, <period>)`` with term ``counts (doc_id, term, tf)``.

    A period whose earlier posts lack a class has no rows.
    """
    train = earlier_posts(posts, period).persist()
    sizes = train.groupBy(period).agg(*[F.count_if(F.col("label") == c).alias(f"n_{c}") for c in bayes.CLASSES])
    sizes = sizes.filter("n_0 > 0 AND n_1 > 0")
    x, sums = F.col("tf").cast("double"), []
    for c in bayes.CLASSES:
        own = F.when(F.col("label") == c, x).otherwise(0.0)
        sums += [F.sum(own).alias(f"s1_{c}"), F.sum(own * own).alias(f"s2_{c}")]
    terms = counts.join(train, "doc_id").groupBy(period, "term").agg(*sums).join(sizes, period)
    moments = []
    for c in bayes.CLASSES:
        n, s1, s2 = F.col(f"n_{c}"), F.col(f"s1_{c}"), F.col(f"s2_{c}")
        spread = F.when(n > 1, F.try_divide(n * s2 - s1 * s1, n * (n - 1)))
        sd = F.when(spread > 0, F.sqrt(spread)).otherwise(bayes.SD_FLOOR)
        moments += [(s1 / n).alias(f"mean_{c}"), sd.alias(f"sd_{c}")]
    terms = terms.select(period, "term", *moments)
    at_zero = {c: bayes.log_density(F.lit(0.0), F.col(f"mean_{c}"), F.col(f"sd_{c}")) for c in bayes.CLASSES}
    constants = terms.groupBy(period).agg(*[F.sum(g).alias(f"g_{c}") for c, g in at_zero.items()]).join(sizes, period)

    shifts = []
    for c in bayes.CLASSES:
        density = bayes.log_density(x, F.col(f"mean_{c}"), F.col(f"sd_{c}"))
        shifts.append(F.sum(density - at_zero[c]).alias(f"d_{c}"))
    tried = posts.withColumnRenamed("label", "actual").join(constants, period)
    cells = counts.join(posts.select("doc_id", period), "doc_id").join(terms, [period, "term"])
    scored = tried.join(cells.groupBy("doc_id").agg(*shifts), "doc_id", "left")
    prior = {c: F.log(F.col(f"n_{c}") / (F.col("n_0") + F.col("n_1"))) for c in bayes.CLASSES}
    score = [prior[c] + F.col(f"g_{c}") + F.coalesce(f"d_{c}", F.lit(0.0)) for c in bayes.CLASSES]
    labelled = scored.select(period, "actual", bayes.predicted(*score).alias("predicted"))
    report = metrics.class_metrics(metrics.confusion_counts(labelled, [period]), [period]).join(sizes, period)
    n_train = F.when(F.col("class") == CLASS_NAMES[1], F.col("n_1")).otherwise(F.col("n_0"))
    return report.select(period, "class", n_train.alias("n_train"), *REPORT)
