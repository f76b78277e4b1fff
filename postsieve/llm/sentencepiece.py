"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is a protobuf. Its pieces, scores, normaliser table and byte pieces are
rebuilt as a ``tokenizers`` pipeline, which encodes whole batches on several threads and keeps
merged words in a cache. The ids are those of the ``sentencepiece`` library. To prove it, that
library encodes every different word as well.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from postsieve.llm.words import lists, map_slices

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
REMEMBERED = 400_000
RUN = 500
WORD = re.compile(r" +[^ ]*(?: +\Z)?")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, best score of the whole first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, len(found), left, right))
    return [(left, right) for _, _, left, right in sorted(found)]


def _normalizer(spec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", SPACE))
    return normalizers.Sequence(steps)


def build_tokenizer(model: bytes) -> Tokenizer:
    """The ``tokenizers`` equivalent of a serialized SentencePiece model, unigram or BPE."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces, kind = proto.pieces, proto.trainer_spec.model_type
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    fallback = proto.trainer_spec.byte_fallback
    if kind == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=fallback)
    elif kind == BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        merges = _merges({p.piece: p.score for p in pieces if p.type in (NORMAL, USER_DEFINED)})
        core = models.BPE(ids, merges, unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"SentencePiece model type {kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = _normalizer(proto.normalizer_spec)
    # Where no piece continues past a space marker, the text can be cut there, and the
    # model's cache then works word by word.
    if not any(SPACE in p.piece.lstrip(SPACE) for p in pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    own = [AddedToken(p.piece, normalized=False) for p in pieces if p.type == USER_DEFINED]
    tokenizer.add_tokens(own)
    decoding = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    if proto.normalizer_spec.add_dummy_prefix:
        decoding.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(decoding)
    return tokenizer


class Encoder:
    """Encodes texts, compares with the ``sentencepiece`` library and the text, and remembers words.

    Where the model neither rewrites characters nor has pieces that continue past a space, a
    text's tokens are those of its words, so each different word is encoded and compared only once.
    Texts that contain the space marker itself are taken whole, as it may join two words.
    """

    def __init__(self, model: bytes):
        self.reference = SentencePieceProcessor(model_proto=model)
        self.tokenizer = build_tokenizer(model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.opens = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        spec = proto.normalizer_spec
        plain = spec.add_dummy_prefix and not (spec.precompiled_charsmap or spec.remove_extra_whitespaces)
        self.by_word = plain and self.tokenizer.pre_tokenizer is not None
        if self.by_word:  # words come with the space that would be put before a text
            self.tokenizer.normalizer = normalizers.Replace(" ", SPACE)
        self.known: dict[str, bytes] = {}
        self.lossy: set[str] = set()
        self.differing: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """The ids of each text as 32-bit integers, whether they decode to the text, and whether the library agrees."""
        if not self.by_word:
            return self._encode_whole(texts)
        cut = [[" " + t] if SPACE in t else WORD.findall(" " + t) if t else [] for t in texts]
        new = list({word for words in cut for word in words if word not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.lossy, self.differing = {}, set(), set()
            new = list({word for words in cut for word in words})
        self._learn(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        exact, same = (
            [odd.isdisjoint(words) for words in cut] if odd else [True] * len(texts) for odd in (self.lossy, self.differing)
        )
        return found, exact, same

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each of which starts with a space, in runs of ``RUN`` at a time.

        In a run, a word's tokens start at each piece that begins with the space marker. Words
        with more than one space or marker are left out of runs, as are runs that don't decode or that the library encodes otherwise.
        """
        simple = [word for word in words if word.rfind(" ") == 0 and len(word) > 1 and SPACE not in word]
        single = [word for word in words if not (word.rfind(" ") == 0 and len(word) > 1 and SPACE not in word)]
        runs = [simple[at : at + RUN] for at in range(0, len(simple), RUN)]
        for run, ids, exact, same in zip(runs, *self._encode_whole(["".join(run) for run in runs])):
            starts = (np.flatnonzero(self.opens[np.frombuffer(ids, np.int32)]) * 4).tolist()
            if exact and same and len(starts) == len(run):
                self.known.update(zip(run, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))
            else:
                single += run
        for word, ids, exact, same in zip(single, *self._encode_whole(single)):
            self.known[word] = ids
            if not exact:
                self.lossy.add(word)
            if not same:
                self.differing.add(word)

    def _encode_whole(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        given = [text[1:] for text in texts] if self.by_word else texts
        expected = self.reference.encode(given, num_threads=1)
        exact, same = ([a == b for a, b in zip(*pair)] for pair in ((back, given), (ids, expected)))
        return [np.array(i, np.int32).tobytes() for i in ids], exact, same


@lru_cache(maxsize=2)
def _loaded(path: str) -> Encoder:
    with open(path, "rb") as file:
        return Encoder(file.read())


def _encoded(path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    encoder = _loaded(path)
    texts = batch.column("text").fill_null("").to_pylist()
    found, restored, parity = encoder.encode(texts)
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(ids) // 4 for ids in found], pa.int64()),
            "restored": pa.array(restored, pa.bool_()),
            "parity": pa.array(parity, pa.bool_()),
            "tokens": lists(np.frombuffer(b"".join(found), np.int32), np.array([len(i) // 4 for i in found]), pa.int32()),
        }
    )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens, restored, parity, tokens)`` for every row of ``docs``.

    ``restored`` says whether decoding the tokens gives the text back. ``parity`` says whether
    the ``sentencepiece`` library gives the same ids. A null text is empty and has no tokens.
    The model file travels with the job, so only the driver needs to see ``model_path``.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    schema = "doc_id long, n_tokens long, restored boolean, parity boolean, tokens array<int>"
    columns = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
    return map_slices(columns, lambda batch: _encoded(SparkFiles.get(name), batch), schema)
