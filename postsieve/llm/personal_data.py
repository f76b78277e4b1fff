"""Find personal data by its form, and more of it by the words it stands among.

1. **Seeds.** E-mail addresses, IP addresses, card numbers with a valid check digit and phone numbers
   have forms that regular expressions find.
2. **Graph.** Every code with enough digits is an instance, known if it is part of a seed anywhere in the
   corpus. The words before and after it are the patterns that it stands in.
3. **Bootstrapping.** A pattern's score is the share of its instances that are known. The instances of
   patterns with a high score become known in turn, which raises the scores of their other patterns.
   After a few rounds, known codes outside of seeds are reported as further identifiers.

All steps are DataFrame expressions. Matches leave their text as narrow rows, so that positions are
running sums over a text's matches and no step is slower on long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.store import Workspace

# Each form is matched from the left without overlaps. Runs of characters that the form repeats are
# taken whole and entered at their start only, so no text makes a search slow.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Codes: a word with digits, with dots and hyphens inside, after a country or area code if there is one.
CODE = (
    r"(?<![0-9A-Za-z.-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?)?"
    r"[0-9A-Za-z.-]*[0-9][0-9A-Za-z]*+(?:[.-][0-9A-Za-z]++)*+"
)
FORMS = (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE), ("id", CODE))
KINDS = [name for name, _ in FORMS]
SEEDS = len(FORMS) - 1
LEAST_DIGITS = 6
SMALL_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

CONTEXT_CHARS = 40
ROUNDS = 4
LEAST_SCORE = 0.8
LEAST_KNOWN = 5
SALTS = 16


def _gaps(text: Column, pattern: str) -> Column:
    """What stands before, between and after the matches of ``pattern``: its length and both its ends."""
    return F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(
            F.length(gap).alias("length"),
            F.left(gap, F.lit(CONTEXT_CHARS)).alias("head"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail"),
        ),
    )


def _passes_luhn(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the check digit of the others."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.instr(F.lit("0123456789"), F.substring(backwards, i, F.lit(1))) - 1
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _holds(kind: Column, hit: Column) -> Column:
    """Whether a match of the form is an entity: the conditions that its pattern leaves open."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == KINDS.index("email"), True)
        .when(kind == KINDS.index("ip"), hit.rlike(SMALL_PARTS))
        .when(kind == KINDS.index("card"), F.when(n.between(14, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == KINDS.index("phone"), n.between(10, 15))
        .otherwise(n >= LEAST_DIGITS)
    )


def matches(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, end, hit, before, after)`` of every seed and code, start and end in code points.

    ``row`` tells rows of ``docs`` apart. Each row also has one match without a kind, so that none is lost.
    """
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        *[_gaps(text, pattern).alias(f"gaps_{kind}") for kind, pattern in FORMS],
        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"hits_{kind}") for kind, pattern in FORMS],
    )

    def found(number: int, kind: str) -> Column:
        gaps, hits = F.col(f"gaps_{kind}"), F.col(f"hits_{kind}")
        zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
        whole = F.filter(zipped, lambda m: m["hit"].isNotNull())
        return F.transform(
            whole,
            lambda m: F.struct(
                F.lit(number).alias("kind"),
                m["gap"]["length"].alias("gap"),
                m["hit"].alias("hit"),
                m["gap"]["tail"].alias("before"),
                m["next"]["head"].alias("after"),
            ),
        )

    lists = [F.coalesce(found(i, kind), F.array()) for i, (kind, _) in enumerate(FORMS)]
    none = F.from_json(F.lit("[{}]"), "array<struct<kind: int, gap: int, hit: string, before: string, after: string>>")
    listed = parts.select("row", "doc_id", F.posexplode(F.concat(none, *lists)).alias("place", "m"))
    listed = listed.select("row", "doc_id", "place", "m.*").repartition("row")
    end = F.sum(F.col("gap") + F.length("hit")).over(Window.partitionBy("row", "kind").orderBy("place"))
    placed = listed.select("*", (end - F.length("hit")).alias("start"), end.alias("end"))
    return placed.filter(F.col("kind").isNull() | _holds(F.col("kind"), F.col("hit"))).drop("place", "gap")


def _with(rows: DataFrame, found: DataFrame, key: str, spread: str) -> DataFrame:
    """Add the columns of ``found``, which has each ``key`` once, where ``rows`` has it.

    Rows of one key are spread over ``SALTS`` tasks by column ``spread``, so no word or code is too common.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    copies = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "salt"], "left").drop("salt")


def known_codes(edges: DataFrame, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """``(code)``: all codes that are known after ``rounds`` rounds over ``edges (pattern, code, known)``."""
    for _ in range(rounds):
        scores = edges.groupBy("pattern").agg(F.count_if("known").alias("n_known"), F.count(F.lit(1)).alias("n"))
        trusted = (F.col("n_known") >= LEAST_KNOWN) & (F.col("n_known") / (F.col("n") + 1) >= LEAST_SCORE)
        trusted = scores.filter(trusted).select("pattern", F.lit(True).alias("trusted"))
        reached = _with(edges.filter("NOT known"), trusted, "pattern", "code").filter("trusted").select("code").distinct()
        grown = _with(edges, reached.withColumn("reached", F.lit(True)), "code", "pattern")
        edges = work.keep(grown.select("pattern", "code", (F.col("known") | F.coalesce("reached", F.lit(False))).alias("known")))
    return edges.filter("known").select("code").distinct()


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` in order of start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    written = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(written, ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs``, which has ``doc_id`` and ``text``.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, n_id, seeds, spans``. ``seeds`` lists what has a
    known form, ``spans`` also the codes that stand among the same words, as kind ``id``. Both are lists
    of ``kind:start:end`` by start, in code points, end exclusive. A null text is empty. Rows that repeat
    a doc_id each get their own result.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    by_start = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_seed, is_code = F.col("kind") < SEEDS, F.col("kind") == SEEDS
    within = F.coalesce(F.max(F.when(is_seed, F.col("end"))).over(by_start) >= F.col("end"), F.lit(False))
    found = matches(docs).withColumn("within", within).withColumn("code", F.when(is_code, F.md5(F.lower("hit"))))
    found = work.keep(found.drop("hit"))

    word_before = F.regexp_extract(F.lower("before"), r"(\p{L}+)[^\p{L}]*$", 1)
    word_after = F.regexp_extract(F.lower("after"), r"^[^\p{L}]*(\p{L}+)", 1)
    sides = F.array(F.concat(word_before, F.lit(" _")), F.concat(F.lit("_ "), word_after))
    codes = found.filter(is_code)
    edges = codes.select("code", F.explode(sides).alias("pattern")).filter(F.length("pattern") > 2).distinct()
    seeds = codes.groupBy("code").agg(F.max("within").alias("known"))
    edges = work.keep(_with(edges, seeds, "code", "pattern"))
    known = known_codes(edges, work).union(seeds.filter("known").select("code")).distinct()
    further = _with(codes.filter("NOT within"), known.withColumn("known", F.lit(True)), "code", "row").filter("known")

    span = F.struct("start", "kind", "end")
    further = further.groupBy("row").agg(F.collect_list(span).alias("added"))
    counts = [F.count_if(F.col("kind") == i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:SEEDS])]
    rows = found.groupBy("row", "doc_id").agg(*counts, F.collect_list(F.when(is_seed, span)).alias("own"))
    added = F.coalesce("added", F.filter("own", lambda s: F.lit(False)))
    return rows.join(further, "row", "left").select(
        "doc_id",
        *[f"n_{kind}" for kind in KINDS[:SEEDS]],
        F.size(added).cast("long").alias("n_id"),
        _listed(F.col("own")).alias("seeds"),
        _listed(F.concat("own", added)).alias("spans"),
    )
