"""Chat formatting with DataFrame expressions only, with a loss mask and a way back.

A block opens with its role and holds one text or several: adjacent turns of one role merge,
and a break stands between their texts. Control strings inside a text get a backslash, and those
that already have some get one more, so reading a conversation back gives every turn as it was.

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi!<|im_sep|>How are you?<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BREAK, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text that holds no control string: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_mask)``, one row per conversation of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; rows stand in order of turn, then role and text
    where a turn repeats. A null role or text is empty. ``loss_mask`` lists the spans of
    ``formatted``, in code points from 0, that hold the texts of ``trained_role``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    row = F.struct("turn", escaped(role).alias("role"), escaped(text).alias("text"), (role == trained_role).alias("trained"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(OPEN), t["role"], F.lit(BREAK))).otherwise(BREAK).alias("lead"),
            t["text"].alias("text"),
            F.when(closes, CLOSE).otherwise("").alias("tail"),
            t["trained"].alias("trained"),
        )

    def span(p: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("lengths", 1, i), F.lit(0), lambda total, n: total + n) + F.length(p["lead"])
        return F.struct(start.alias("start"), (start + F.length(p["text"])).alias("end"), p["trained"].alias("trained"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    parts = pieces.select(
        "conv_id",
        "pieces",
        F.transform("pieces", lambda p: F.concat(p["lead"], p["text"], p["tail"])).alias("parts"),
        F.transform("pieces", lambda p: F.length(p["lead"]) + F.length(p["text"]) + F.length(p["tail"])).alias("lengths"),
    )
    spans = F.filter(F.transform("pieces", span), lambda s: s["trained"])
    return parts.select(
        "conv_id",
        _joined(F.col("parts")).alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""

    def pattern(control: str) -> str:
        return control.replace("|", r"\|")

    def block(b: Column) -> Column:
        parts = F.split(b, pattern(BREAK))
        role = unescaped(F.substring(parts[0], len(OPEN) + 1, 2**31 - 1))
        texts = F.slice(parts, 2, F.size(parts))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, pattern(CLOSE))
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return _joined(
        F.transform(loss_mask, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds, as counts and digests.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    formatted = format_conversations(turns)
    back = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(_joined(lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
