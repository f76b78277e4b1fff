"""Fingerprints under which texts that differ by few edits stay alike.

1. **Pieces.** A text is cut where two neighbouring characters have a certain hash, so an edit
   moves no cut but those beside it.
2. **Random walks.** A pointer runs over each piece. At every step it reads the character it stands
   on and stays or moves on by a coin that step and character decide, the same for all texts. After
   an edit two walks soon fall into step again, so the characters read differ in few places: edit
   distance becomes Hamming distance.
3. **Bit sampling.** Fixed steps of each walk are sampled, in groups that each make a code. Pieces
   with few edits keep most of their codes.
4. **Fingerprint.** Each of ``SLOTS`` bytes comes from the smallest of all codes under its own hash.
   Two texts agree in a slot as often as they share codes.

To search, fingerprints are banded: texts that agree in all slots of a band are compared. The less alike
texts may be, the narrower the bands, so that few are missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postsieve.llm.words import map_slices, mixed
from postsieve.session import ship_package

SLOTS = 64
MOST_MISSED = 0.001
PIECE, LONGEST = 64, 256
CODES = 4
SAMPLED_STEPS = np.array([3, 8, 14, 22, 32, 44, 58, 74, 92, 112, 134, 158, 190, 240, 320, 450])
_RNG = np.random.default_rng(5)
_COINS = _RNG.integers(0, 2, (SAMPLED_STEPS[-1] + 1, 256), dtype=np.uint8).astype(bool)
_SLOT_KEYS = _RNG.integers(1, 2**63, SLOTS, dtype=np.uint64) | np.uint64(1)


def _pieces(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin, given all code points and where texts begin."""
    pair = points[1:] * np.uint32(0x9E3779B1) + points[:-1] * np.uint32(0x85EBCA6B)
    cuts = np.union1d(np.flatnonzero((pair >> np.uint32(20)) % np.uint32(PIECE) == 0) + 1, starts)
    gaps = np.diff(np.append(cuts, len(points)))
    extra = (gaps - 1) // LONGEST  # pieces without a cut for long are cut at a fixed length
    steps = np.arange(extra.sum() + len(cuts)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
    return np.repeat(cuts, extra + 1) + steps * LONGEST


def _walks(symbols: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The symbols that each piece's walk reads at the sampled steps; 0 once it has left the piece."""
    order = np.argsort(-lengths, kind="stable")
    at, end = begin[order].copy(), (begin + lengths)[order]
    longest_first = -3 * lengths[order]
    read = np.zeros((len(begin), len(SAMPLED_STEPS)), np.uint64)
    sampled = {int(step): i for i, step in enumerate(SAMPLED_STEPS)}
    last = len(symbols) - 1
    for step in range(SAMPLED_STEPS[-1] + 1):
        n = int(np.searchsorted(longest_first, -step, side="left"))
        if not n:
            break
        symbol = symbols[np.minimum(at[:n], last)]
        if step in sampled:
            read[order[:n], sampled[step]] = np.where(at[:n] < end[:n], symbol.astype(np.uint64) + np.uint64(1), 0)
        at[:n] += _COINS[step][symbol]
    return read


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as ``SLOTS`` bytes; a null is an empty text."""
    encoded = [(text or "").encode("utf-32-le") for text in texts.to_pylist()]
    sizes = np.array([len(e) // 4 for e in encoded])
    slots = np.zeros((len(encoded), SLOTS), np.uint8)
    points = np.frombuffer(b"".join(encoded), np.uint32)
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        begin = _pieces(points, starts)
        symbols = ((points * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
        read = _walks(symbols, begin, np.diff(np.append(begin, len(points))))
        codes = np.zeros((len(begin), CODES), np.uint64)
        for code in range(CODES):
            for column in range(code, len(SAMPLED_STEPS), CODES):
                codes[:, code] = mixed(codes[:, code] * np.uint64(257) + read[:, column] + np.uint64(code + 1))
        first = np.searchsorted(begin, starts) * CODES
        flat = codes.ravel()
        for slot, key in enumerate(_SLOT_KEYS):
            smallest = np.minimum.reduceat(flat * key, first)
            slots[filled, slot] = mixed(smallest) >> np.uint64(56)
    return pa.array([row.tobytes() for row in slots], pa.binary())


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in place of the text, as binary column ``name``."""
    columns = [c for c in docs.columns if c != text]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns(["text"]).append_column(name, fingerprints(batch.column("text")))

    renamed = docs.select(*(F.col(f"`{c}`") for c in columns), F.col(f"`{text}`").alias("text"))
    return map_slices(renamed, step, f"{fields}, `{name}` binary")


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of content that two texts have in common by their fingerprints, from 0 to 1."""
    left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, SLOTS) for s in (a, b))
    equal = (left == right).mean(axis=1)
    common = np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)  # unlike slots agree by chance
    return pd.Series(2 * common / (1 + common))


def band_slots(least: float) -> int:
    """The widest band with which at most ``MOST_MISSED`` of the texts that are just alike enough share none."""
    common = least / (2 - least)  # the share of slots in which such texts agree
    fits = [n for n in range(1, 9) if (1 - common**n) ** (SLOTS // n) <= MOST_MISSED]
    return max(fits, default=1)


def _bands(fingerprint: str, slots: int) -> Column:
    starts = F.array(*(F.lit(1 + i) for i in range(0, SLOTS - slots + 1, slots)))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(fingerprint, at, F.lit(slots)).alias("bytes")))


def similar_texts(queries: DataFrame, index: DataFrame, least: float = 0.8) -> DataFrame:
    """``(fingerprint, match, likeness)``: fingerprints of both tables that are alike enough, each pair once.

    Both tables have a column ``fingerprint``. Each different fingerprint is searched once, however many
    texts share it; texts follow by joining on the fingerprint. Pairs that are just alike enough are missed
    with odds of at most ``MOST_MISSED``, others with lower odds.
    """
    ship_package(queries.sparkSession)
    sides = [
        df.select(F.col("fingerprint").alias(name)).distinct().withColumn("band", F.explode(_bands(name, band_slots(least))))
        for df, name in ((queries, "fingerprint"), (index, "match"))
    ]
    pairs = sides[0].join(sides[1], "band").select("fingerprint", "match").distinct()
    return pairs.withColumn("likeness", likeness("fingerprint", "match")).filter(F.col("likeness") >= least)
