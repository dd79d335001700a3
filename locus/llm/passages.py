"""Removal of passages that an earlier document, or the same one, already has.

A window is `length` consecutive words. Words covered by a window that also starts
earlier are removed.

Equal windows have to meet in one place without comparing every text with every
other. Each window names its smallest hash of six consecutive words as its meeting
key; neighbouring windows mostly share it, so a text gives one stretch of words for
each run of windows with one key. Only stretches whose key occurs again travel.
They meet by key in shards of bounded size. Each shard builds an FM-index over its
stretches and streams them through it by backward search; where a search ends with
several suffixes at full length, the window occurs again, and a comparison of whole
word sequences confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.fm_index import DEPTH, FmIndex
from locus.llm.frames import map_batches, table, with_columns_from
from locus.llm.words import SPACES, Words, mix, range_codes, runs_to_positions, sequence_codes, split_words, text_slices

KEY_WORDS = 6
#: Words in one shard's index, unless a single key has more.
SHARD_WORDS = 1_000_000
#: A key that occurs more often would fill a shard by itself. Its windows meet one by one instead and spread over all shards.
FREQUENT = 20_000


def _window_keys(words: Words, length: int) -> np.ndarray:
    """For each window start, the smallest hash of KEY_WORDS consecutive words inside the window."""
    keys, width, wanted = sequence_codes(words.codes, KEY_WORDS), 1, length - KEY_WORDS + 1
    while 2 * width <= wanted:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return np.minimum(keys[: len(keys) - (wanted - width)], keys[wanted - width :])


def _stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text with one key: their text, key, first window and number of windows."""
    n = len(words.codes) - length + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    keys, owner = _window_keys(words, length), words.owner
    whole = owner[:n] == owner[length - 1 :]
    new = np.ones(n, dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:n] != owner[: n - 1])
    begin = np.flatnonzero(new & whole)
    # a run ends where the next begins, or where windows start to cross into the next text
    stop = np.append(np.flatnonzero(new), n)
    stop = stop[np.searchsorted(stop, begin, side="right")]
    last = words.first[owner[begin] + 1] - length + 1
    return owner[begin], keys[begin], begin, np.minimum(stop, last) - begin


def _key_rows(length: int):
    """The meeting keys of each text."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for row, _, data, at in text_slices(batch.column("text")):
            words = split_words(data, at, SPACES)
            owner, key, _, windows = _stretches(words, length)
            # text that repeats itself closely can have both copies in one run, so its key counts twice
            choices = length - KEY_WORDS + 1
            codes = sequence_codes(words.codes, KEY_WORDS)
            close = np.unique(np.concatenate([codes[gap:][codes[gap:] == codes[:-gap]] for gap in range(1, choices)]))
            uses = 1 + ((windows > choices) | np.isin(key, close))
            rows.append(np.repeat(owner + row, uses))
            keys.append(np.repeat(key, uses))
        rows, keys = np.concatenate(rows), np.concatenate(keys)
        return pa.record_batch({"doc": batch.column("doc").take(pa.array(rows)), "key": pa.array(keys.view(np.int64))})

    return each


def _starts_earlier(same: list[np.ndarray], docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which entries have another one, equal in every array of `same`, that starts earlier."""
    order = np.lexsort((starts, docs, *same))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in same], axis=0)
    leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.zeros(len(order), dtype=bool)
    later[order] = (docs[leader] != docs) | (starts[leader] != starts)
    return later


def _listed(repeated: pa.Array, owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in its text's list of repeated keys, and whether it is frequent there."""
    entries = repeated.flatten()
    lengths = repeated.value_lengths().to_numpy(zero_copy_only=False)
    texts = np.repeat(np.arange(len(repeated), dtype=np.uint64), lengths)
    have = mix(entries.field("key").to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(texts))
    frequent = entries.field("frequent").to_numpy(zero_copy_only=False)
    order = np.argsort(have)
    want = mix(keys ^ mix(owner.astype(np.uint64)))
    place = order[np.minimum(np.searchsorted(have, want, sorter=order), len(order) - 1)]
    found = have[place] == want
    return found, found & frequent[place]


def _repeated_stretches(length: int):
    """Each text's stretches with a repeated key, ready to meet by `route`.

    Of equal stretches in a batch only the earliest travels on with its words in
    `passage`. The others are known to be repeated, so a passage that many documents
    share gives one row with text for each batch, not for each document.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        docs = batch.column("doc").to_numpy(zero_copy_only=False)
        found = []
        for row, to, data, at in text_slices(batch.column("text"), 2 << 20):
            words = split_words(data, at, SPACES)
            owner, keys, begin, windows = _stretches(words, length)
            again, frequent = _listed(batch.column("repeated").slice(row, to - row), owner, keys)
            plain = again & ~frequent
            single = runs_to_positions(begin[frequent], windows[frequent])
            first = np.concatenate([begin[plain], single])
            count = np.concatenate([windows[plain], np.ones(len(single), dtype=np.int64)])
            text = np.concatenate([owner[plain], np.repeat(owner[frequent], windows[frequent])])
            same = range_codes(words.codes, first, first + count + length - 1)
            route = np.concatenate([keys[plain], same[plain.sum() :]])
            bounds = words.begin[first], words.end[first + count + length - 2]
            later = _starts_earlier([same], docs[row + text], first - words.first[text])
            sizes = np.where(later, 0, bounds[1] - bounds[0])
            letters = data[runs_to_positions(bounds[0], sizes)]
            found.append((docs[row + text], first - words.first[text], count, route, later, sizes, letters))
        doc, start, count, route, later, sizes, letters = (np.concatenate(x) for x in zip(*found, strict=True))
        # what is known already needs no meeting and is spread by its document
        route = np.where(later, mix(doc.view(np.uint64)), route)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        passage = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())
        return pa.record_batch(
            {"doc": pa.array(doc), "start": pa.array(start.astype(np.int32)), "windows": pa.array(count.astype(np.int32)), "route": pa.array(route.view(np.int64)), "passage": passage}
        )

    return each


def _spans(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int) -> pa.RecordBatch:
    return pa.record_batch({"doc": pa.array(docs), "from": pa.array(starts.astype(np.int32)), "to": pa.array((starts + windows + length - 1).astype(np.int32))})


def _search_shard(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Index a shard's stretches, stream them through the index, and report spans that start earlier elsewhere."""
    docs, starts = rows.column("doc").to_numpy(), rows.column("start").to_numpy().astype(np.int64)
    codes, sizes = [], []
    for _, _, data, at in text_slices(rows.column("passage").combine_chunks()):
        words = split_words(data, at, SPACES)
        codes.append(words.codes)
        sizes.append(words.counts)
    codes, sizes = np.concatenate(codes), np.concatenate(sizes)
    first = np.cumsum(sizes) - sizes

    # words become 15 letters for a small index; each stretch is followed by a 0
    text = np.zeros(len(codes) + len(sizes), dtype=np.uint8)
    text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = 1 + codes % np.uint64(15)
    index = FmIndex(text)
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    at = runs_to_positions(first, windows)
    low, high = index.matches(text, at + owner + length, length)
    often = np.flatnonzero(high - low > 1)
    owner, at, low = owner[often], at[often], low[often]
    whole = range_codes(codes, at, at + length)
    offset = starts[owner] + at - first[owner]
    later = _starts_earlier([whole, low], docs[owner], offset)
    owner, offset = owner[later], offset[later]
    begins = np.ones(len(owner), dtype=bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(begins)
    return _spans(docs[owner[at]], offset[at], np.diff(np.append(at, len(owner))), length)


def _search(length: int):
    """Cut a partition, sorted by route, into shards at changes of route and search each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            known = batch.filter(pc.equal(batch.column("passage"), ""))
            if known.num_rows:
                yield _spans(*(known.column(c).to_numpy() for c in ("doc", "start", "windows")), length)
            batch = batch.filter(pc.not_equal(batch.column("passage"), ""))
            if not batch.num_rows:
                continue
            if size >= SHARD_WORDS:
                route = batch.column("route").to_numpy()
                cut = int(np.searchsorted(route, held[-1].column("route")[-1].as_py(), side="right"))
                if cut < len(route):
                    yield _search_shard(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += int(np.sum(batch.column("windows").to_numpy())) + (length - 1) * batch.num_rows
        if held:
            yield _search_shard(pa.Table.from_batches(held), length)

    return run


def _without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts without the words in their spans; all other words and white space stay as they are."""
    spans = batch.column("spans")
    texts, totals, removed = [], [], []
    for row, to, data, at in text_slices(batch.column("text")):
        words = split_words(data, at, SPACES)
        own = spans.slice(row, to - row)
        lengths = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        first = np.repeat(words.first[:-1], lengths)
        edges = np.zeros(len(words.codes) + 1, dtype=np.int64)
        entries = own.flatten()
        np.add.at(edges, first + entries.field("from").to_numpy(zero_copy_only=False), 1)
        np.add.at(edges, first + entries.field("to").to_numpy(zero_copy_only=False), -1)
        gone = np.cumsum(edges)[:-1] > 0
        totals.append(words.counts)
        running = np.concatenate([[0], np.cumsum(gone)])
        removed.append(running[words.first[1:]] - running[words.first[:-1]])
        # a removed word goes with the white space up to the next word, or the end of its text
        until = np.append(words.begin[1:], len(data))
        last = words.first[1:][words.counts > 0] - 1
        until[last] = at[1:][words.counts > 0]
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        edges[words.begin[gone]] += 1
        np.subtract.at(edges, until[gone], 1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[at].astype(np.int64)
        texts.append(pa.LargeStringArray.from_buffers(to - row, pa.py_buffer(ends), pa.py_buffer(data[kept])).cast(pa.string()))
    text = pa.concat_arrays(texts)
    text = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), text)
    return pa.record_batch({"row": batch.column("row"), "text": text, "total": pa.array(np.concatenate(totals)), "removed": pa.array(np.concatenate(removed))})


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Documents without the words of passages that start earlier elsewhere.

    `docs` has `doc_id` (long) and `text`. Earlier means in a document with a smaller
    `doc_id`, or before in the same document. Words are runs of anything but ASCII
    white space. Windows are judged on the texts as given, not on what is left.

    Returns the columns of `docs`, with `text` shortened, and `n_words` and `n_removed`
    (long), which replace columns of these names. A null text stays null and has no
    words. A null `doc_id` counts as smaller than all others. Rows that repeat with
    their id are copies of one document and don't make each other repeated.
    """
    if not KEY_WORDS < length <= DEPTH:
        raise ValueError(f"length must be over {KEY_WORDS} and at most {DEPTH}")
    # both joins below read `texts` whole, so Spark shuffles it once and reuses that shuffle
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    keys = map_batches(texts.select("doc", "text"), _key_rows(length), "doc long, key long")
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = (
        keys.join(counts, "key")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("key", (F.col("n") > FREQUENT).alias("frequent"))).alias("repeated"))
    )
    stretches = map_batches(texts.join(repeated, "doc"), _repeated_stretches(length), "doc long, start int, windows int, route long, passage string")
    spans = (
        stretches.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_search(length), "doc long, from int, to int")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    )
    joined = texts.join(spans, "doc", "left")
    kind = joined.schema["row"].dataType.simpleString()
    kept = map_batches(joined, _without_spans, f"row {kind}, text string, total long, removed long")
    return with_columns_from(kept, {"text": "text", "n_words": "total", "n_removed": "removed"})


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, how many repeat an earlier passage, and a digest of the others."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
