"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two of its token boundaries into prefix, middle and suffix, and the middle moves
to the end. Markers tell the parts apart, so the text can be put together again.

The boundaries of all texts of a batch form one long rising list of offsets. It is kept as a
learned index: straight lines that map a boundary's rank to its offset, each at most ``BOUND``
off, and a one-byte residual for every boundary. A cut is drawn as a rank; its line predicts the
offset and the residual corrects it, so cuts are exact and need no search through the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.words import hashed_words, map_slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEGMENT = 4096
BOUND = 127


@dataclass(frozen=True)
class Rule:
    """How many texts in a hundred are rearranged, and how many of those begin with the suffix."""

    percent: int = 50
    suffix_first: int = 80
    seed: int = 42


@dataclass(frozen=True)
class RankIndex:
    """Offsets by rank: segment i is a line from rank ``firsts[i]`` on."""

    firsts: np.ndarray
    starts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> "RankIndex":
        """Lines through the end points of segments, halved until no offset is more than ``BOUND`` off."""
        residuals = np.zeros(len(offsets), np.int8)
        firsts = np.arange(0, len(offsets), SEGMENT)
        counts = np.minimum(SEGMENT, len(offsets) - firsts)
        fitted = []
        while len(firsts):
            begin = np.cumsum(counts) - counts
            segment = np.repeat(np.arange(len(firsts)), counts)
            rank = np.arange(len(segment)) + (firsts - begin)[segment]
            starts = offsets[firsts]
            slopes = (offsets[firsts + counts - 1] - starts) / np.maximum(counts - 1, 1)
            error = offsets[rank] - _on_line(starts[segment], slopes[segment], rank - firsts[segment])
            fits = np.maximum.reduceat(np.abs(error), begin) <= BOUND
            fitted.append((firsts[fits], starts[fits], slopes[fits]))
            residuals[rank[fits[segment]]] = error[fits[segment]]
            left, right = counts[~fits] // 2, counts[~fits] - counts[~fits] // 2
            firsts = np.concatenate([firsts[~fits], firsts[~fits] + left])
            counts = np.concatenate([left, right])
        firsts, starts, slopes = (np.concatenate(column) for column in zip(*fitted))
        order = np.argsort(firsts)
        return cls(firsts[order], starts[order], slopes[order], residuals)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        line = _on_line(self.starts[segment], self.slopes[segment], ranks - self.firsts[segment])
        return line + self.residuals[ranks]


def _on_line(start: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return start + np.floor(slope * steps).astype(np.int64)


def boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens begin and end, in code points over all texts, and how many tokens each text has.

    A token is a word with the white space before it; white space at the end of a text is a token
    too. Text i has its start and the ends of its tokens in the list, one more than tokens.
    """
    data, bounds = text_bytes(texts)
    words = hashed_words(texts, lower=False)
    last = np.zeros(len(texts), np.int64)
    filled = np.flatnonzero(words.counts)
    last[filled] = words.ends[words.bounds[1:][filled] - 1]
    open_end = bounds[1:] > np.maximum(last, bounds[:-1])
    places = np.sort(np.concatenate([bounds[:-1], words.ends, bounds[1:][open_end]]))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points[places], words.counts + open_end


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Turn the two draws of each text into cuts, in code points."""
    offsets, counts = boundaries(batch.column("text"))
    index = RankIndex.fit(offsets)
    first_rank = np.cumsum(counts + 1) - counts - 1
    ranks = [batch.column(name).to_numpy() % (counts + 1) for name in ("draw_1", "draw_2")]
    start = index.offsets(first_rank)
    cuts = [index.offsets(first_rank + pick(*ranks)) - start for pick in (np.minimum, np.maximum)]
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "text": batch.column("text"),
            "form": batch.column("form"),
            "n_tokens": pa.array(counts, pa.int64()),
            "first": pa.array(cuts[0], pa.int64()),
            "second": pa.array(cuts[1], pa.int64()),
        }
    )


def _form(text: Column, draws: list[Column], rule: Rule) -> Column:
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draws[2] % 100 >= rule.percent)
    return F.when(plain, "plain").when(draws[3] % 100 < rule.suffix_first, "spm").otherwise("psm")


def fill_in_middle(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Rearrange every row of ``docs``, which has ``doc_id`` and ``text``; other columns are left out.

    Returns ``doc_id, n_tokens, form, prefix_chars, middle_chars, output``. ``form`` is ``psm`` for
    prefix, suffix, middle, ``spm`` for suffix, prefix, middle, or ``plain`` for a text that stays as
    it is: one that isn't drawn, is empty or contains a marker. Lengths are in code points and null for
    plain texts. All draws follow from the seed and the doc_id, so rows that repeat a doc_id get the
    same ones, as do all rows with a null doc_id. A null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(key, 256).alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = rows.select(
        "doc_id", "text", _form(F.col("text"), draws, rule).alias("form"), draws[0].alias("draw_1"), draws[1].alias("draw_2")
    )
    cut = map_slices(drawn, _cut, "doc_id long, text string, form string, n_tokens long, first long, second long")
    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    plain = F.col("form") == "plain"
    in_order = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    suffix_first = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    return cut.select(
        "doc_id",
        "n_tokens",
        "form",
        F.when(~plain, F.col("first")).alias("prefix_chars"),
        F.when(~plain, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(plain, F.col("text")).when(F.col("form") == "psm", in_order).otherwise(suffix_first).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), 4)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (
        F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    )
