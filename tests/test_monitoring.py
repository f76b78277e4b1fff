"""Episodes and backtests against plain recomputations."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import dense_bayes

from postsieve.operators import trends
from postsieve.operators.backtest import earlier_posts
from postsieve.operators.episodes import episodes
from postsieve.plans import monitoring
from postsieve.plans.corpus import Corpus


def test_episodes_end_after_a_week_without_posts(spark):
    rng = random.Random(2)
    start = datetime.date(2014, 12, 20)
    posts = [(rng.choice("abc"), start + datetime.timedelta(rng.randrange(120))) for _ in range(90)] * 2
    rng.shuffle(posts)
    expected = []
    for user in "abc":
        days, last = Counter(d for u, d in posts if u == user), None
        for day in sorted(days):
            if last and (day - last[2]).days <= 7:
                last[2:5] = day, last[3] + days[day], last[4] + 1
            else:
                last = [user, day, day, days[day], 1, (day - last[2]).days if last else None]
                expected.append(last)
    got = episodes(spark.createDataFrame(posts, "user_id string, day date")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(e)) for e in expected)
    assert len(expected) > 10


def test_each_month_is_tried_with_a_model_of_earlier_months(spark, sf001):
    corpus = Corpus(spark, sf001)
    day = trends.utc_day(corpus.classified["created_at"]).alias("day")
    posts = [r for r in corpus.classified.select("doc_id", "label", day).collect() if r["day"]]
    cells = defaultdict(dict)
    for r in corpus.labeled_dtm.collect():
        cells[r["doc_id"]][r["term"]] = r["tf"]
    expected = {}
    for month in sorted({r["day"].replace(day=1) for r in posts}):
        train = dense_bayes.balanced({r["doc_id"]: r["label"] for r in posts if r["day"] < month})
        own = {r["doc_id"]: r["label"] for r in posts if r["day"].replace(day=1) == month}
        if len(set(train.values())) == 2:
            sizes = Counter(train.values())
            for name, counts in dense_bayes.report(own, dense_bayes.predict(cells, train, list(own))).items():
                expected[month, name] = (sizes[int(name == "Relevant")], *counts)
    rows = monitoring.monthly_backtest(spark, sf001).collect()
    assert {(r["month"], r["class"]): (r["n_train"], r["n_actual"], r["n_predicted"], r["tp"]) for r in rows} == expected
    assert len(expected) > 10


def test_first_period_has_nothing_to_learn_from(spark):
    rows = [(i, i % 2, i // 10) for i in range(30)]
    posts = spark.createDataFrame(rows, "doc_id long, label int, period int")
    got = Counter((r["period"], r["label"]) for r in earlier_posts(posts, "period").collect())
    assert got == {(1, 0): 5, (1, 1): 5, (2, 0): 10, (2, 1): 10}
