"""Personal data: forms against plain regular expressions, and codes found by their neighbours.

All addresses, numbers and codes are made up for the test.
"""

import re
from collections import Counter

from helpers_llm import documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve.llm import personal_data

FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
ODD = [
    None,
    "",
    "no data here",
    "a@b.c_x@d.e a@b.c@d.e .@-.- a@b x@y..z",
    "1.2.3.4.5.6.7.8.9 256.1.1.1 0001.02.3.255 1.2.3",
    "é🙂 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 0000000000000000000 00000000000000000000",
    "+1 (555) 010-9999 +4 +44 20 7946 0958+1 555 010 9999) + 1 555 +12345678901234567",
    "a" * 60_000 + " " + "1" * 60_000 + " " + "1.1." * 9_000 + "x@" + "y." * 9_000 + "z",
    "4111111111111111 4111111111111111",
]


def card_holds(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def seeds(text):
    found = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for match in form.finditer(text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                (kind == "ip" and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in match[0].split(".")))
                or (kind == "card" and not card_holds(digits))
                or (kind == "phone" and not 10 <= len(digits) <= 15)
            ):
                continue
            found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for *_, span in sorted(found))


def test_seeds_match_plain_expressions(spark):
    docs = documents(spark, ODD).union(documents(spark, ODD[3:7]))
    docs = docs.union(docs.limit(6).withColumn("doc_id", F.lit(None).cast("long"))).withColumn("row", F.lit("x"))
    rows = personal_data.personal_data(docs.withColumn("kind", F.lit("x"))).collect()
    expected = Counter((r.doc_id, seeds(r.text)) for r in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.seeds) for r in rows) == expected
    for r in rows:
        kinds = Counter(s.split(":")[0] for s in r.seeds.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds[k] for k in FORMS]
        assert set(filter(None, r.seeds.split(","))) <= set(r.spans.split(","))
    assert personal_data.personal_data(documents(spark, [])).collect() == []


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab1259@.+-_ ()%é🙂", max_size=60), min_size=40, max_size=60))
def test_seeds_of_random_texts(spark, texts):
    rows = personal_data.matches(documents(spark, texts)).filter("kind < 4").collect()
    found = Counter((r.doc_id, f"{personal_data.KINDS[r.kind]}:{r.start}:{r.end}") for r in rows)
    assert found == Counter((i, s) for i, t in enumerate(texts) for s in seeds(t).split(",") if s)


def test_codes_among_the_same_words_are_found(spark):
    def card(i):
        digits = f"41111111{i:07d}"
        return next(digits + c for c in "0123456789" if card_holds(digits + c))

    texts = [f"paid from account {card(i)} last week" for i in range(20)]
    texts += ["wired to account AB-1234567 today", "order 7654321 has shipped", "AB-1234567 came back", "account of 1999"]
    texts += [f"order {1000000 + i} has shipped" for i in range(20)]
    rows = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert rows[20].spans == "id:17:27" and rows[20].seeds == "" and rows[20].n_id == 1
    assert rows[22].spans == "id:0:10"  # the same code among other words
    assert all(r.spans == r.seeds for i, r in rows.items() if i not in (20, 22))
