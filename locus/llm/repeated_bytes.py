"""Removal of every byte string of some length that occurs twice or more, wherever it stands.

A window is `length` bytes of one text. It is filed under the rarest-looking of its grams (the
one with the least hash), so equal windows are filed together, and neighbouring windows mostly
share a gram. A stretch is such a run of neighbours with the bytes they cover. Stretches under a
gram that occurs once can't repeat and go no further. Equal stretches become one, with a count.
The rest is dealt into shards by gram; each shard's suffix array and common prefixes tell which
of its windows occur more than once.

Where very many different texts share a passage, its gram's stretches would fill a shard. They
are cut again by longer grams, up to whole windows, which no two different stretches share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import table
from locus.llm.suffix_arrays import common_prefixes, suffix_array
from locus.llm.words import mix, range_codes
from locus.session import reliable_checkpoint

#: Bytes of text that one suffix array is built of; a task needs about 100 bytes for each.
SHARD_BYTES = 4 << 20

#: Bytes of text looked at together, and windows of one stretch at most.
CHUNK_BYTES, MOST_WINDOWS = 1 << 20, 1 << 12

#: A byte that UTF-8 never has.
_SEPARATOR = 0xFF
_PLACE = np.uint64((1 << 22) - 1)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each `width` neighbours."""
    blocks = np.append(x, np.full(-len(x) % width, ~np.uint64(0))).reshape(-1, width)
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(left[: len(x) - width + 1], right[width - 1 : len(x)])


def _runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of joined texts: first window, number of windows, gram, and whether the gram stands there twice.

    `ends` has the end of the text that each byte belongs to.
    """
    n = len(data) - gram + 1
    at = np.arange(n)
    codes = range_codes(_BYTE_CODES[data], at, at + gram)
    place = (_lowest((codes & ~_PLACE) | at.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
    at = at[: len(place)]
    inside = at + length <= ends[: len(place)]
    key = codes[place]
    new = inside.copy()
    new[1:] &= (key[1:] != key[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append((key[1:] != key[:-1]) | ~inside[1:], True)) + 1
    pieces = -(-(stop - begin) // MOST_WINDOWS)
    piece = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(begin, pieces) + piece * MOST_WINDOWS
    count = np.minimum(np.repeat(stop, pieces) - first, MOST_WINDOWS)
    twice = (pieces > 1)[np.repeat(np.arange(len(pieces)), pieces)] | (place[first] != place[first + count - 1])
    return first, count, key[first], twice


def _chunks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of about CHUNK_BYTES: the bytes, the end of each byte's text, and each text's row and offset.

    A longer text comes in several chunks, with length - 1 bytes in common, so that no window is lost or doubled.
    """
    held, rows, offsets, size = [], [], [], 0

    def joined():
        sizes = np.array([len(t) for t in held])
        return np.frombuffer(b"".join(held), np.uint8), np.repeat(np.cumsum(sizes), sizes), np.repeat(rows, sizes), np.repeat(offsets, sizes) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    for row, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), CHUNK_BYTES):
            part = text[offset : offset + CHUNK_BYTES + length - 1]
            held.append(part)
            rows.append(row)
            offsets.append(offset)
            size += len(part)
            if size >= CHUNK_BYTES:
                yield joined()
                held, rows, offsets, size = [], [], [], 0
    if held:
        yield joined()


def _bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _stretches(length: int, gram: int, with_text: bool):
    """A function that lists the stretches of texts; the other columns of the batch go with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select([c for c in batch.schema.names if c != "text"])
            for data, ends, rows, offsets in _chunks(_bytes(batch["text"]), length):
                first, count, key, twice = _runs(data, ends, length, gram)
                view = data.tobytes()
                parts = [view[a:b] for a, b in zip(first.tolist(), (first + count + length - 1).tolist(), strict=True)]
                code = np.frombuffer(b"".join(hashlib.blake2b(p, digest_size=8).digest() for p in parts), np.int64)
                out = [*others.take(pa.array(rows[first])).columns, key.view(np.int64), code, first + offsets[first], count, twice]
                names = [*others.schema.names, "gram", "code", "at", "windows", "twice"]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in out] + ([pa.array(parts, pa.binary())] if with_text else []), names + (["text"] if with_text else []))

    return run


def _schema(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in names)


def _list_stretches(texts: DataFrame, length: int, gram: int, with_text: bool) -> DataFrame:
    others = _schema(texts, [c for c in texts.columns if c != "text"])
    columns = f"{others}, gram long, code long, at long, windows long, twice boolean" + (", text binary" if with_text else "")
    return texts.mapInArrow(_stretches(length, gram, with_text), columns)


def _repeats(length: int, shard_bytes: int):
    """A function that finds the repeated windows of stretches, from rows that come gram by gram.

    Equal windows stand together in the suffix array. They repeat if there are two of them, or if
    one stands for several copies of its stretch.
    """

    def shard(held: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, _, text, _ in held]
        sizes = np.array([len(t) + 1 for t in texts])
        data = np.frombuffer(bytes([_SEPARATOR]).join(texts), np.uint8)
        begin = np.cumsum(sizes) - sizes
        previous, same = common_prefixes(data, suffix_array(data))
        left = np.repeat(begin + sizes - 1, sizes)[: len(data)] - np.arange(len(data))
        found = np.flatnonzero((same >= length) & (left >= length))
        repeated = np.zeros(len(data) + 1, dtype=bool)
        repeated[found] = repeated[previous[found]] = True
        copied = np.repeat([copies > 1 for *_, copies in held], sizes)[: len(data)]
        repeated[:-1] |= copied & (left >= length)
        edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
        if repeated[0]:
            edges = np.append(0, edges)
        at = np.searchsorted(edges, np.append(begin, len(data) + 1))
        spans = [(edges[at[i] : at[i + 1]] - begin[i]).tolist() for i in range(len(held))]
        return pa.RecordBatch.from_pydict(
            {"gram": [g for g, *_ in held], "code": [c for _, c, *_ in held], "spans": spans},
            pa.schema([("gram", pa.int64()), ("code", pa.int64()), ("spans", pa.list_(pa.int64()))]),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("gram", "code", "text", "copies")), strict=True):
                if size >= shard_bytes and row[0] != held[-1][0]:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield shard(held)

    return run


def _candidates(stretches: DataFrame, length: int, one: Column) -> DataFrame:
    """Different stretches whose gram occurs more than once, `one` of each, and how many bytes are filed under the gram.

    Both sides of the join use all columns of `different`, so that it is computed and shuffled once.
    """
    different = stretches.groupBy("gram", "code").agg(F.sum("copies").alias("copies"), F.max("twice").alias("twice"), one.alias("one"))
    filed = F.sum(F.col("one.windows") + length)
    per_gram = different.groupBy("gram").agg(F.sum("copies").alias("uses"), F.max("twice").alias("any_twice"), filed.alias("filed"))
    return different.join(per_gram.where("uses > 1 OR any_twice").select("gram", "filed"), "gram")


def _has_crowds(candidates: DataFrame, shard_bytes: int) -> bool:
    return not candidates.where(F.col("filed") > shard_bytes).isEmpty()


def _repeated_spans(candidates: DataFrame, crowds: bool, length: int, gram: int, shard_bytes: int) -> DataFrame:
    """gram, code and spans: the bounds of runs of repeated windows, counted from the stretch's first.

    `crowds` tells whether some gram has more stretches than a shard may hold.
    """
    fits = (F.col("filed") <= shard_bytes) if gram < length else F.lit(True)
    by_gram = candidates.where(fits).select("gram", "code", "text", "copies").repartition("gram").sortWithinPartitions("gram")
    found = by_gram.mapInArrow(_repeats(length, shard_bytes), "gram long, code long, spans array<long>")
    if gram == length or not crowds:
        return found
    crowded = candidates.where(~fits).select(F.struct("gram", "code").alias("parent"), "text", "copies")
    longer = (gram + length + 1) // 2
    inner = reliable_checkpoint(_list_stretches(crowded, length, longer, with_text=True))
    different = reliable_checkpoint(_candidates(inner, length, F.min(F.struct("windows", "text"))).withColumn("text", F.col("one.text")))
    spans = _repeated_spans(different, _has_crowds(different, shard_bytes), length, longer, shard_bytes)
    moved = inner.select("parent", "gram", "code", "at").join(spans, ["gram", "code"]).select("parent", F.transform("spans", lambda s: s + F.col("at")).alias("spans"))
    return found.unionByName(moved.groupBy("parent").agg(F.flatten(F.collect_list("spans")).alias("spans")).select("parent.*", "spans"))


def _cut(length: int):
    """A function that cuts the spans out of texts and describes what is left."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(_bytes(batch["text"]), batch["spans"].to_pylist(), strict=True):
                parts, at, gone, n = [], 0, 0, 0
                for begin, end in sorted(spans or []):
                    end += length - 1
                    if begin > at or not n:
                        parts.append(text[at:begin])
                        n += 1
                        at = begin
                    gone += max(0, end - at)
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(gone)
                runs.append(n)
            row = batch.select([c for c in batch.schema.names if c not in ("text", "spans")])
            sizes = [len(k) + r for k, r in zip(kept, removed, strict=True)]
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs))], [*row.schema.names, "kept", "n_bytes", "n_removed", "n_spans"])

    return each


def remove_repeated_bytes(documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts elsewhere in the corpus.

    All occurrences go, the first included; they may overlap, and what is left is not searched again.
    `documents` has doc_id and text. Null texts are empty; texts shorter than `length` stay as they are.
    Repeated rows are texts of their own, so long ones lose everything. Other columns are ignored.

    Returns doc_id, kept (binary, since a cut can fall inside a character), n_bytes, n_removed and
    n_spans (runs of removed bytes). An empty table gives no rows.
    """
    texts = documents.select("doc_id", F.hash("text").alias("version"), "text")
    gram = max(1, length // 4)
    stretches = _list_stretches(texts, length, gram, with_text=False)
    candidates = reliable_checkpoint(_candidates(stretches.withColumn("copies", F.lit(1)), length, F.min(F.struct("doc_id", "version", "at", "windows"))))
    wanted = candidates.groupBy("one.doc_id", "one.version").agg(F.collect_list(F.struct("gram", "code", "copies", "filed", "one.at", "one.windows")).alias("wanted"))
    # The same join as the last one, on the same side, so that texts are shuffled once.
    shown = texts.join(wanted, ["doc_id", "version"], "left").select("text", "wanted").mapInArrow(_show(length), "gram long, code long, copies long, filed long, text binary")
    spans = _repeated_spans(shown, _has_crowds(candidates, shard_bytes), length, gram, shard_bytes).where(F.size("spans") > 0)
    placed = stretches.select("doc_id", "version", "gram", "code", "at").join(spans, ["gram", "code"])
    pairs = F.transform(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)), lambda i: F.array(F.get("spans", i) + F.col("at"), F.get("spans", i + 1) + F.col("at")))
    by_text = placed.select("doc_id", "version", pairs.alias("spans")).groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    whole = texts.join(by_text, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(_cut(length), f"{_schema(documents, ['doc_id'])}, kept binary, n_bytes long, n_removed long, n_spans long")


def _show(length: int):
    """A function that gives the wanted stretches of texts their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["wanted"].is_valid())
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                text, wanted = text.as_py().encode(), wanted.as_py()
                parts = [text[w["at"] : w["at"] + w["windows"] + length - 1] for w in wanted]
                columns = [pa.array([w[c] for w in wanted], pa.int64()) for c in ("gram", "code", "copies", "filed")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["gram", "code", "copies", "filed", "text"])

    return run


def removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of the documents table without its repeated strings of 400 bytes."""
    cut = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
