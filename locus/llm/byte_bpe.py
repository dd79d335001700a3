"""Byte-level BPE with a sentencepiece model that is written from the vocabulary.

A vocabulary file gives every token's bytes and its rank. Each byte becomes one
printable character, each token a piece scored by its negative rank, so that
sentencepiece merges in the order of the ranks. The model normalises nothing. Texts
are first split by the vocabulary's pattern, and each part is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, table, with_columns_from

#: How texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of texts whose ids a task keeps, and the longest such part.
KEPT_PARTS, KEPT_LENGTH = 300_000, 40
#: Texts encoded together.
TEXTS = 250


def _byte_letters() -> dict[int, str]:
    """One printable character for each byte: itself, or the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


LETTERS = _byte_letters()


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from lines of base64 and rank. Ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def _number(n: int) -> bytes:
    """A protocol buffer's variable-length integer."""
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3) + _number(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model with piece i for token i, and an unknown piece after them that no text needs."""
    pieces = [_field(1, "".join(map(LETTERS.__getitem__, token)).encode()) + _field(2, -float(rank)) + _field(3, 1) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    none = 2**64 - 1  # -1
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + _field(41, none) + _field(42, none) + _field(43, none)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts to 32-bit ids; keeps the ids of short parts it has met."""

    def __init__(self, tokens: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.whole = {token: i for i, token in enumerate(tokens)}
        self.split = regex.compile(SPLIT)
        self.kept: dict[str, bytes] = {}

    def _add(self, parts: set[str]) -> dict[str, bytes]:
        raw = [part.encode() for part in parts]
        letters = [data.decode("latin-1").translate(LETTERS) for data in raw]
        ids = self.model.encode(letters, num_threads=1)
        # a part that is a token as it stands is that token, even where no merges lead to it
        return {part: np.array([self.whole[data]] if data in self.whole else own, dtype=np.int32).tobytes() for part, data, own in zip(parts, raw, ids, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. New parts of all texts are encoded together."""
        split = [self.split.findall(text) for text in texts]
        missing = set().union(*split).difference(self.kept)
        own = self._add(missing) if missing else {}
        if len(self.kept) + len(own) > KEPT_PARTS:
            own = {part: self.kept[part] for part in set().union(*split).intersection(self.kept)} | own
            self.kept = {}
        long = {part: ids for part, ids in own.items() if len(part) > KEPT_LENGTH}
        self.kept.update(own)
        ids = [b"".join(map(self.kept.__getitem__, parts)) for parts in split]
        for part in long:
            del self.kept[part]
        return ids


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def _decode(tokens: tuple[bytes, ...], ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, verify: bool = False) -> DataFrame:
    """Add `ids` (array of int), the tokens of `text`, to the columns of `docs`.

    `ranks_path` names a file of base64 tokens and ranks on the machine that plans the
    job; tasks get its content. Special tokens in a text are ordinary text. Null and
    empty texts have no ids. With `verify`, `intact` says whether the ids decode to the
    very text. Columns `ids` and `intact` are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(sent.value)
        column = batch.column("row").field("text")
        ids, intact = [], []
        for begin in range(0, len(column), TEXTS):
            texts = [text or "" for text in column.slice(begin, TEXTS).to_pylist()]
            ids.extend(encoder.encode(texts))
            if verify:
                intact.extend(_decode(sent.value, np.frombuffer(own, np.int32)) == text.encode() for own, text in zip(ids[begin:], texts, strict=True))
        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        columns = {"row": batch.column("row"), "ids": pa.ListArray.from_arrays(pa.array(ends), values)}
        return pa.record_batch(columns | ({"intact": pa.array(intact, pa.bool_())} if verify else {}))

    rows = docs.select(F.struct("*").alias("row"))
    more = ", intact boolean" if verify else ""
    encoded = map_batches(rows, each, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>{more}")
    return with_columns_from(encoded, {"ids": "ids"} | ({"intact": "intact"} if verify else {}))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded` (binary), the bytes that `ids` stand for; null ids give null."""
    sent = encoded.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = sent.value
        decoded = [None if ids is None else _decode(tokens, ids) for ids in (x.values.to_numpy() if x.is_valid else None for x in batch.column("row").field("ids"))]
        return pa.record_batch({"row": batch.column("row"), "decoded": pa.array(decoded, pa.binary())})

    rows = encoded.select(F.struct("*").alias("row"))
    decoded = map_batches(rows, each, f"row {rows.schema['row'].dataType.simpleString()}, decoded binary")
    return with_columns_from(decoded, {"decoded": "decoded"})


def token_report(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """For every document: how many tokens it has, and digests of its ids and of the text read back from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encoded, path).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
