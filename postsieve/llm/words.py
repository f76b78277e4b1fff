"""Words and word-sequence hashes of whole Arrow batches, without a loop over words.

A word is a run of bytes other than the space and the control characters tab to
carriage return. Texts stay UTF-8 bytes in one buffer; every step works on the whole
buffer, so a batch costs a few array passes however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postsieve.session import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1_000_000
SLICE_ROWS = 4_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between batches."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Hashes of all words of some texts in order; text i owns [bounds[i], bounds[i+1])."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte buffer and the offsets of each text in it; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hashed_words(texts: pa.Array, lower: bool) -> Words:
    """Hash every word of ``texts``; ``lower`` folds A-Z first."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none)
    if lower:
        data = _LOWER[data]
    separator = _SEPARATOR[data]
    before, after = np.empty_like(separator), np.empty_like(separator)
    before[1:], after[:-1] = separator[:-1], separator[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = True, True
    before[0] = after[-1] = True
    starts = np.flatnonzero(~separator & before)
    ends = np.flatnonzero(~separator & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_STEP, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_STEP_INVERSE, len(data))[starts]
    return Words(mixed(hashes), np.searchsorted(starts, bounds), starts, ends)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of bounded size, so that arrays over their bytes stay small."""
    column = batch.column(text)
    if not len(column):
        return
    _, bounds = text_bytes(column)
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def map_slices(
    df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, text: str = "text"
) -> DataFrame:
    """Apply ``step`` to slices of ``df`` in which column ``text`` has a bounded size."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield step(part)

    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Group flat ``values`` into one list for each count."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, kind))
