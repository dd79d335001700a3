"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words; the search runs over words, not
characters. A shift table over blocks of two words says how far the search may jump:
most blocks of a document are in no pattern, so most positions are never looked at.
Where a block ends a pattern, its hash selects the patterns with that ending, and a
comparison of all words confirms the occurrence. Many stretches of a batch are
scanned side by side as arrays.

A large benchmark is searched in parts, one pass over the documents for each. Every pass
reports the runs of words it hit, and the runs of all passes are put together per document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, table, with_columns_from
from locus.llm.words import PUNCTUATION, mix, range_codes, runs_to_positions, split_words, text_slices
from locus.session import reliable_checkpoint

TABLE_BITS = 18
#: Words scanned in one go by each of the searches that run side by side.
LANE = 256
#: Benchmark text, in bytes, that is sent to every task in one pass; its tables take about ten times as much.
PART_BYTES = 16 << 20
FOUND = "words long, spans array<struct<first: long, after: long>>, items array<string>"


def _block_codes(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words that end at each position."""
    return codes[ends] if size == 1 else mix(codes[ends] + codes[ends - 1] * np.uint64(0xD1342543DE82EF95))


@dataclass
class Patterns:
    """Distinct patterns of one length with their tables."""

    length: int
    codes: np.ndarray  # words of all benchmark texts
    starts: np.ndarray  # where each pattern starts in them
    items: np.ndarray  # items of all patterns, those of one pattern together
    items_at: np.ndarray
    shift: np.ndarray
    endings: np.ndarray  # sorted hashes of last blocks
    by_ending: np.ndarray
    block: int

    @classmethod
    def build(cls, length: int, codes: np.ndarray, starts: np.ndarray, items: np.ndarray) -> Patterns:
        same = range_codes(codes, starts, starts + length)
        order = np.lexsort((items, same))
        new = np.ones(len(order), dtype=bool)
        new[1:] = same[order][1:] != same[order][:-1]
        items_at = np.append(np.flatnonzero(new), len(order))
        starts = starts[order[new]]
        block = min(2, length)
        shift = np.full(1 << TABLE_BITS, length - block + 1, dtype=np.int64)
        for end in range(block - 1, length):
            np.minimum.at(shift, _block_codes(codes, starts + end, block) >> np.uint64(64 - TABLE_BITS), length - 1 - end)
        endings = _block_codes(codes, starts + length - 1, block)
        by_ending = np.argsort(endings)
        return cls(length, codes, starts, items[order], items_at, shift, endings[by_ending], by_ending, block)

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of each occurrence in `codes`."""
        length = self.length
        at = np.arange(0, len(codes), LANE)
        stop = np.minimum(at + LANE, len(codes))
        at = np.maximum(at, length - 1)
        stops = [np.zeros(0, dtype=np.int64)]
        while len(at := at[live := at < stop]):
            stop = stop[live]
            jump = self.shift[_block_codes(codes, at, self.block) >> np.uint64(64 - TABLE_BITS)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
        ends = np.concatenate(stops)
        block = _block_codes(codes, ends, self.block)
        low, high = np.searchsorted(self.endings, block), np.searchsorted(self.endings, block, side="right")
        begin = np.repeat(ends, high - low) - length + 1
        pattern = self.by_ending[runs_to_positions(low, high - low)]
        for word in range(length):
            same = codes[begin + word] == self.codes[self.starts[pattern] + word]
            begin, pattern = begin[same], pattern[same]
        return begin, pattern


def _benchmark_patterns(texts: list[str], window: int) -> list[Patterns]:
    codes, size = [np.zeros(0, dtype=np.uint64)], 0
    by_length: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for row, _, data, at in text_slices(pa.array(texts, pa.large_string())):
        words = split_words(data, at, PUNCTUATION, lower=True)
        for i, count in enumerate(words.counts):
            if count:
                length = min(window, int(count))
                starts, items = by_length.setdefault(length, ([], []))
                starts.append(size + np.arange(words.first[i], words.first[i + 1] - length + 1))
                items.append(np.full(len(starts[-1]), row + i))
        codes.append(words.codes)
        size += len(words.codes)
    every = np.concatenate(codes)
    return [Patterns.build(length, every, np.concatenate(s), np.concatenate(i)) for length, (s, i) in by_length.items()]


def _find(sent, kept: list[str]):
    """Add words, spans and items to the columns `kept`; texts are those of the struct column `row`."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        all_patterns, names = sent.value
        totals, spans, docs, items = [], [], [], []
        for row, _, data, at in text_slices(batch.column("row").field("text")):
            words = split_words(data, at, PUNCTUATION, lower=True)
            owner = words.owner
            edges = np.zeros(len(words.codes) + 1, dtype=np.int64)
            for patterns in all_patterns:
                length = patterns.length
                begin, pattern = patterns.search(words.codes)
                inside = owner[begin] == owner[begin + length - 1]
                begin, pattern = begin[inside], pattern[inside]
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + length, -1)
                count = patterns.items_at[pattern + 1] - patterns.items_at[pattern]
                docs.append(np.repeat(owner[begin] + row, count))
                items.append(patterns.items[runs_to_positions(patterns.items_at[pattern], count)])
            # a run of hit words ends where its text does
            hit = np.cumsum(edges)[:-1] > 0
            goes_on = hit[1:] & hit[:-1] & (owner[1:] == owner[:-1])
            first = np.flatnonzero(hit & np.append(True, ~goes_on)[: len(hit)])
            last = np.flatnonzero(hit & np.append(~goes_on, True)[: len(hit)])
            runs = pa.StructArray.from_arrays([pa.array(x - words.first[owner[first]]) for x in (first, last + 1)], ["first", "after"])
            spans.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.first), pa.int32()), runs))
            totals.append(words.counts)
        found: list[set[str]] = [set() for _ in range(batch.num_rows)]
        if docs:
            pairs = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1)
            for doc, item in pairs.T.tolist():
                if names[item] is not None:
                    found[doc].add(names[item])
        new = {"words": pa.array(np.concatenate(totals)), "spans": pa.concat_arrays(spans), "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))}
        return pa.record_batch({c: batch.column(c) for c in kept} | new)

    return each


def _covered(spans: Column) -> Column:
    """How many words lie in at least one span."""

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["after"] - F.greatest(span["first"], state["reach"]))
        return F.struct((state["total"] + new).alias("total"), F.greatest(state["reach"], span["after"]).alias("reach"))

    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["total"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark documents that hold passages of benchmark items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z folded. A
    passage is `window` consecutive words of an item, or a whole item that is
    shorter. `docs` needs `text`; `benchmark` has `item_id` and `text`. A benchmark of
    more than about `part_bytes` of text is searched in parts of that size, with the
    documents written to the checkpoint folder once and read for each part.

    Returns the columns of `docs` with `n_words` and `n_hit` (long: all words, and
    those inside a passage), `items` (array of item ids as text, sorted) and
    `contaminated` (at least one in `one_in` words is hit); these replace columns of
    the same names. Null and empty texts have no words and are clean. An item
    without words is never found; one without an id counts for hits but isn't listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))

    def search(rows: DataFrame, part: int, kept: list[str]) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = docs.sparkSession.sparkContext.broadcast((_benchmark_patterns([x["text"] for x in own], window), [x["item_id"] for x in own]))
        types = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept]
        return map_batches(rows, _find(sent, kept), ", ".join([*types, FOUND]))

    rows = docs.select(F.struct("*").alias("row"))
    if parts == 1:
        found = search(rows, 0, ["row"])
    else:
        rows = reliable_checkpoint(rows.withColumn("place", F.monotonically_increasing_id()))
        texts = rows.select("place", F.struct("row.text").alias("row"))
        # each part is searched before the next one is sent
        hits = [reliable_checkpoint(search(texts, part, ["place"]).where(F.size("spans") > 0).drop("words")) for part in range(1, parts)]
        others = reduce(DataFrame.unionByName, hits).groupBy("place").agg(*(F.flatten(F.collect_list(c)).alias(f"more_{c}") for c in ("spans", "items")))
        found = search(rows, 0, ["row", "place"]).join(others, "place", "left")
        found = found.withColumns({c: F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.concat(c, f"more_{c}")) for c in ("spans", "items")})
        found = found.withColumn("items", F.array_sort(F.array_distinct("items")))
    found = found.withColumn("hit", _covered(F.col("spans")))
    found = found.withColumn("contaminated", (F.col("hit") > 0) & (one_in * F.col("hit") >= F.col("words")))
    return with_columns_from(found, {"n_words": "words", "n_hit": "hit", "items": "items", "contaminated": "contaminated"})


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and which items they come from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
