import hashlib
import os
import random

from helpers_llm import documents, prose, words

from postsieve.llm.repeated_passages import repeated_passages


def brute_force(rows, window):
    """Look every window up in a dictionary of the first document that has it."""
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    result = {}
    for doc_id, text in rows:
        w, gone = words(text), set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        result[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def digests(df, window):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(df, window).collect()}


def test_matches_window_lookup_on_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)
    assert sum(removed for _, removed, _ in expected.values())
    assert digests(docs, 50) == expected


def test_spliced_passages_of_every_length(spark):
    rng = random.Random(1)
    common = prose(rng, 80, 10**6).split()
    texts = ["", None, " \n", "one", " ".join(common), "a " * 300, "a " * 70, " ".join(common)]
    for length in (1, 5, 11, 12, 13, 20, 40, 79, 80):
        for _ in range(3):
            at = rng.randrange(80 - length + 1)
            texts.append(" ".join([prose(rng, rng.randrange(30), 10**6), *common[at : at + length], prose(rng, 9, 10**6)]))
    assert digests(documents(spark, texts), 12) == brute_force(list(enumerate(texts)), 12)


def test_factors_are_the_removed_spans_and_odd_keys_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (2, f"x {text} y"), (None, text)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    found = sorted((r.doc_id or 0, r.n_removed, [tuple(f) for f in r.factors]) for r in got)
    assert found == [(0, 0, []), (1, 0, []), (1, 0, []), (2, 20, [(1, 21)])]
    assert repeated_passages(documents(spark, [])).count() == 0
