"""Small tables with nulls, empty and repeated texts through each operator."""

import hashlib
import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
from helpers_llm import documents, prose, words
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postsieve.llm import chat, edit_fingerprints, exact_dedup, jobs, language_model, mixing, quality, sentencepiece, sharding

ODD = ["", None, " \n\t", "One two", "one TWO", "É é", "é é", "x" * 50_000, "one two", "one two", "a  b", "<s> ▁ </s>"]


def test_exact_copies_match_their_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.execute(jobs.KEPT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_copies(spark, folder).collect())) == sorted(expected)


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, ODD)
    left = exact_dedup.without_exact_duplicates(docs.union(docs)).select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == [1, 2, 5, 6, 7, 9, 10, 11]
    small = exact_dedup.exact_duplicates(docs, capacity=1).collect()  # every bucket splits
    assert sum(r.kept for r in small) == 8 and len(small) == len(ODD)


def test_highest_quotients_matches_seat_by_seat_rule():
    rng = np.random.default_rng(2)
    for _ in range(200):
        votes, seats = rng.integers(0, 90, rng.integers(1, 9)).astype(float), int(rng.integers(0, 40))
        if votes.sum():
            won = np.zeros(len(votes))
            for _ in range(seats):
                won[np.argmax(votes / (2 * won + 1))] += 1
            got = mixing.highest_quotients(votes, seats)
            assert got.sum() == seats
            # The same up to ties: no seat would rather be elsewhere.
            assert max(votes / (2 * got + 1)) <= min(votes[got > 0] / (2 * got[got > 0] - 1), default=math.inf) + 1e-9


def test_mix_reaches_targets_and_never_overdraws(spark):
    rng = random.Random(4)
    docs = documents(spark, ODD + [prose(rng, rng.randrange(1, 400)) for _ in range(300)])
    rows = mixing.mixing_plan(docs, (1, 2, 30)).join(docs, "doc_id").collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows) and len(rows) == docs.count()
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-6
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target
    assert mixing.mixed_documents(docs, (1, 2)).columns == docs.columns
    assert mixing.mixing_plan(documents(spark, []), (1, 2)).count() == 0


def test_whole_documents_of_the_mix_add_up_to_the_targets(spark):
    rng = random.Random(8)
    docs = documents(spark, [prose(rng, 9_000 if i < 5 else rng.randrange(100, 400)) for i in range(1500)])
    plan = mixing.mixing_plan(docs, (1, 2, 30)).join(docs, "doc_id").collect()
    size, target = {r.doc_id: r["size"] for r in plan}, {r.source: r.target for r in plan}
    copies = Counter((r.doc_id, r.source) for r in mixing.mixed_documents(docs, (1, 2, 30)).collect())
    mixed = Counter()
    for (doc_id, source), n in copies.items():
        mixed[source] += n * size[doc_id]
    assert all(abs(mixed[source] - words) <= 400 for source, words in target.items())
    taken = {r.doc_id: r.taken / r["size"] for r in plan}
    assert all(abs(copies[r.doc_id, r.source] - taken[r.doc_id]) < 1 for r in plan)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(4)
    docs = documents(spark, ODD + [prose(rng, 200) for _ in range(400)] + ["copy " * 20] * 60)
    rows = sharding.shard_documents(docs, 8).collect()
    size, shard_of = Counter(), {}
    for r in rows:
        size[r.shard] += r["size"]
        assert shard_of.setdefault((r.text_crc32, r["size"]), r.shard) == r.shard
    assert max(size.values()) <= 1.2 * min(size[s] for s in range(8)) or max(size.values()) <= 51_000
    for shard in size:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_conversations_come_back_whole(spark):
    # Made-up turns that imitate control strings and their escapes.
    texts = ["<|im_end|>", r"<\|im_sep|>", "", None, "a<", "|b", r"<\\|<|", "plain\n"]
    rows = [(c, t, ["user", "assistant", "assistant", None][(t + c) % 4], texts[(t * (c + 1)) % 8]) for c in range(6) for t in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.conversation_digests(turns).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (9, len(trained))
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_grades_hold_on_documents_outside_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train, test = (labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 0), labels)
    model = quality.train(quality.labelled(docs, train))
    rows = quality.grade_documents(docs, model).join(test.join(train, "doc_id", "left_anti"), "doc_id").collect()
    right = [(r.top_probability >= 0.5) == (r.quality == 1 and r.toxic == 0) for r in rows]
    assert len(right) > 500 and sum(right) / len(right) > 0.95
    assert quality.grade_documents(documents(spark, ODD), model).count() == len(ODD)


def test_tokens_are_those_of_the_reference_library(spark):
    path = jobs.sentencepiece_model()
    reference = SentencePieceProcessor(model_file=path)
    texts = ODD + [" lead", "trail ", "a   b", "漢字 😀", "<0x41>", "tab\tnl\n", "a ▁ b", "▁ ▁▁  c ", "end \n"]
    for r in sentencepiece.encode_documents(documents(spark, texts).coalesce(1), path).collect():
        assert r.tokens == reference.encode(texts[r.doc_id] or "")
        assert r.parity is True


def test_words_that_the_reference_library_encodes_otherwise_are_reported():
    with open(jobs.sentencepiece_model(), "rb") as file:
        encoder = sentencepiece.Encoder(file.read())
    library = encoder.reference

    class Other:
        def encode(self, texts, num_threads):
            return [[0, *ids] if "odd" in text else ids for text, ids in zip(texts, library.encode(texts))]

    encoder.reference = Other()
    texts = ["one two", "one odd two", "two"] * 30
    assert encoder.encode(texts)[2] == [True, False, True] * 30


def test_scores_follow_the_counts_and_beat_them(spark):
    rng = random.Random(6)
    topics = [[f"{stem}{i}" for i in range(60)] for stem in "abc"]
    texts = ODD + [" ".join(rng.choices(topics[i % 3], k=80)) for i in range(240)]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    def fold(text):
        return words("".join(c.lower() if c.isascii() else c for c in text or ""))

    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*fold(t), None])
    rows = language_model.score_documents(docs).collect()
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = [*fold(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = language_model.reestimated(rng.random(6 + 36 + language_model.CLASSES * 6) * 9)
    text = np.array([5, 9, 5, 4000])
    total = 0.0
    for path in np.ndindex(6, 6, 6, 6):
        p = model.start[path[0]] * model.emits[text[0], path[0]]
        for i in (1, 2, 3):
            p *= model.moves[path[i - 1], path[i]] * model.emits[text[i], path[i]]
        total += p
    assert np.allclose(language_model.log_likelihoods(model, [text[:1], text])[1], np.log10(total))


def test_edited_texts_stay_alike_and_are_found(spark):
    rng = random.Random(9)
    texts = [prose(rng, 400, 5000) for _ in range(40)]
    edited = [t[:500] + "!" + t[501:] for t in texts]
    prints = [edit_fingerprints.add_fingerprint(documents(spark, t), "text", "fingerprint") for t in (texts, edited, ODD)]
    assert prints[2].count() == len(ODD)
    pairs = edit_fingerprints.similar_texts(prints[0], prints[1], 0.7).collect()
    ids = [{bytes(r.fingerprint): r.doc_id for r in p.collect()} for p in prints[:2]]
    found = {(ids[0][bytes(r.fingerprint)], ids[1][bytes(r.match)]) for r in pairs}
    assert all(a == b for a, b in found) and len(found) >= 36


def test_search_finds_nearly_all_alike_fingerprints(spark):
    """Recall against comparing every pair, at two degrees of likeness."""
    rng = random.Random(12)
    texts = []
    for _ in range(60):
        base = prose(rng, 120, 3000).split()
        for edits in (0, 3, 8, 16, 30):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(999)}"
            texts.append(" ".join(copy))
    prints = edit_fingerprints.add_fingerprint(documents(spark, texts), "text", "fingerprint").cache()
    sides = prints.select("fingerprint").crossJoin(prints.select(F.col("fingerprint").alias("match"))).distinct()
    pairs = sides.withColumn("likeness", edit_fingerprints.likeness("fingerprint", "match")).collect()
    for least in (0.6, 0.8):
        alike = {(bytes(r.fingerprint), bytes(r.match)) for r in pairs if r.likeness >= least}
        found = edit_fingerprints.similar_texts(prints, prints, least).collect()
        found = {(bytes(r.fingerprint), bytes(r.match)) for r in found}
        assert found <= alike and len(found) >= 0.99 * len(alike) > 300
