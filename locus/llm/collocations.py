"""Collocations: pairs and triples of words that stand together more often than their parts would.

Counts come from truncated suffix trees over words, built in vertical parts. Every word
starts a suffix of up to three words of its piece. A suffix belongs to the part of its first
word; where that word starts a large share of what a part may hold, the first two words decide.
Each part is built alone, in one task, and the number of times a phrase occurs is the total
of the leaves below its node.

Tasks send every different suffix of a slice of text once, with its count, so a phrase that
fills a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from locus.llm.frames import table
from locus.llm.words import mix, text_slices
from locus.session import reliable_checkpoint

PIECE_ENDS, BLANKS = r"[.,;:!?\x0A-\x0D]", r"[\x20\x09]+"

#: Suffixes that one part of the tree may hold; a task needs about 100 bytes for each.
PART_SUFFIXES = 1 << 20

#: Bytes of text whose suffixes are counted together before they are sent.
SLICE_BYTES = 8 << 20

#: Tasks among which the phrases of one language are ranked first.
SHARES = 64

_NEXT, _LANG = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NODE = "w1 long, w2 long, w3 long, n long"


def _codes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) | np.uint64(1)


def _spoken(langs: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """For each word of some texts: its piece, its language's row in `langs`, its row in the different words."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_ENDS)
    words = pc.split_pattern_regex(pc.list_flatten(pieces), BLANKS)
    piece, flat = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    full = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    piece = piece[full.to_numpy(zero_copy_only=False)]
    return piece, pc.list_parent_indices(pieces).to_numpy()[piece], coded.indices.to_numpy(), coded.dictionary


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    texts = batch["text"].cast(pa.large_string()).fill_null("")
    langs = batch["lang"].dictionary_encode()
    of_text = langs.indices.to_numpy()
    for row, to, _, _ in text_slices(texts, SLICE_BYTES):
        piece, text, word, words = _spoken(batch["lang"], texts.slice(row, to - row))
        yield langs.dictionary, piece, of_text[row:to][text], word, words


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by language, and a row without word for all words of the language."""
    for langs, _, lang, word, words in chain.from_iterable(map(_slices, batches)):
        pair, n = np.unique(lang * np.int64(len(words) or 1) + word, return_counts=True)
        of_lang, of_word = np.divmod(pair, len(words) or 1)
        code = mix(_codes(words)[of_word] + _codes(langs)[of_lang] * _LANG) | np.uint64(1)
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(of_lang)), words.take(pa.array(of_word)), pa.array(code.view(np.int64)), pa.array(n)], ["lang", "word", "code", "n"])
        total = np.bincount(lang, minlength=len(langs))
        yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), words.type), pa.array(np.zeros(len(langs), np.int64)), pa.array(total)], ["lang", "word", "code", "n"])


def _merge(w1: np.ndarray, w2: np.ndarray, w3: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Suffixes in order, equal ones as one with the sum of their counts."""
    order = np.lexsort((w3, w2, w1))
    w1, w2, w3 = w1[order], w2[order], w3[order]
    at = _changes(w1, w2, w3)
    return w1[at], w2[at], w3[at], np.add.reduceat(n[order], at) if len(at) else n


def _changes(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the one before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _suffixes(parts: int, heavy: np.ndarray):
    """A function that sends the different suffixes of each slice to their parts, the first word once for all that share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, piece, lang, word, words in chain.from_iterable(map(_slices, batches)):
            rows: dict[str, list] = {c: [] for c in ("part", "w1", "runs", "w2", "w3", "n")}
            w1 = mix(_codes(words)[word] + _codes(langs)[lang] * _LANG) | np.uint64(1)
            w2, w3 = np.zeros_like(w1), np.zeros_like(w1)
            one, two = piece[1:] == piece[:-1], piece[2:] == piece[:-2]
            w2[:-1][one] = w1[1:][one]
            w3[:-2][two] = w1[2:][two]
            w1, w2, w3, n = _merge(w1, w2, w3, np.ones(len(w1), np.int32))
            part = (np.where(np.isin(w1, heavy), mix(w1 + w2 * _NEXT), w1) >> np.uint64(1)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            w1, w2, w3, n, part = w1[order], w2[order], w3[order], n[order], part[order]
            at = _changes(part)
            for a, b in zip(at, [*at[1:], len(part)], strict=True):
                first = _changes(w1[a:b])
                rows["part"].append(int(part[a]))
                rows["w1"].append(w1[a:b][first].tobytes())
                rows["runs"].append(np.diff(np.append(first, b - a)).astype(np.int32).tobytes())
                rows["w2"].append(w2[a:b].tobytes())
                rows["w3"].append(w3[a:b].tobytes())
                rows["n"].append(n[a:b].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("part", pa.int64()), *((c, pa.binary()) for c in ("w1", "runs", "w2", "w3", "n"))]))

    return run


def _nodes(leaves: tuple[np.ndarray, ...], least: int, heavy: np.ndarray) -> pa.RecordBatch:
    """The nodes of a subtree whose leaves add up to `least`, and all that other parts have a share of."""
    w1, w2, w3, n = leaves
    found = []
    for depth, columns in enumerate(((w1,), (w1, w2), (w1, w2, w3)), start=1):
        at = _changes(*columns)
        total = np.add.reduceat(n, at)
        keep = (total >= least) & (columns[-1][at] != 0)
        if depth == 1:
            keep |= np.isin(w1[at], heavy)
        at = at[keep]
        none = np.zeros(len(at), np.uint64)
        found.append([*(c[at] for c in columns), *[none] * (3 - depth), total[keep]])
    return pa.RecordBatch.from_arrays([np.concatenate(c).view(np.int64) for c in zip(*found, strict=True)], ["w1", "w2", "w3", "n"])


def _subtrees(least: int, heavy: np.ndarray, most: int):
    """A function that builds the subtree of each part, from rows that come part by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, limit = None, [], 0, most
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {c: batch[c][row] for c in batch.schema.names}
                if cells["part"].as_py() != part:
                    if held:
                        yield _nodes(_merge(*map(np.concatenate, zip(*held, strict=True))), least, heavy)
                    part, held, size, limit = cells["part"].as_py(), [], 0, most
                runs = np.frombuffer(cells["runs"].as_buffer(), np.int32)
                w1, w2, w3 = (np.frombuffer(cells[c].as_buffer(), np.uint64) for c in ("w1", "w2", "w3"))
                held.append((np.repeat(w1, runs), w2, w3, np.frombuffer(cells["n"].as_buffer(), np.int32).astype(np.int64)))
                size += len(w2)
                if size > limit:
                    held = [_merge(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0])
                    limit = max(most, 2 * size)
        if held:
            yield _nodes(_merge(*map(np.concatenate, zip(*held, strict=True))), least, heavy)

    return run


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """How often each phrase of 1 to 3 words occurs, for those with `least` occurrences or more.

    `words` has the `code` and count `n` of words by language. Returns w1, w2, w3 (codes; 0 where the
    phrase is shorter) and n. A word is heavy if it would fill a quarter of a part, so parts are of
    much the same size, and the list of heavy words that goes to every task has at most
    (4 * all words / part_suffixes) codes of 8 bytes. There are as many tasks as parts: Arrow hands
    a task most of its rows at once, so they must be few.
    """
    total = words.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    heavy = np.array([r.code for r in words.where("word IS NOT NULL").where(F.col("n") > part_suffixes // 4).select("code").collect()], dtype=np.int64).view(np.uint64)
    parts = total // part_suffixes + 1
    sent = texts.mapInArrow(_suffixes(parts, heavy), "part long, w1 binary, runs binary, w2 binary, w3 binary, n binary")
    by_part = sent.repartition(parts, "part").sortWithinPartitions("part")
    nodes = by_part.mapInArrow(_subtrees(least, heavy, part_suffixes), _NODE)
    return nodes.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact up to 10^16 occurrences."""
    whole = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", whole[0] * whole[0] * F.lit(1000000).cast("decimal(7,0)"), whole[1] * whole[2])


def collocations(documents: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000, part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """The `top` phrases of 2 or 3 words of each language, by how firmly their parts belong together.

    A-Z are folded. Texts are cut at punctuation and line ends, and phrases don't cross a cut. Of the
    ways to cut a phrase of `a` occurrences in two parts of l and r, the one with the lowest
    floor(1000000 a a / (l r)) counts, and the earliest of equals. Phrases with fewer than `least`
    occurrences are left out, as are pairs inside a triple with `covered_percent` of their occurrences.
    Equal scores go by `a`, then by the phrase in byte order.

    Null texts are empty, a null language is 'und'; a language without phrases has no rows. Repeated
    rows count each time, other columns are ignored. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(count_words, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    words = reliable_checkpoint(words.where((F.col("n") >= least) | F.col("word").isNull()))
    nodes = reliable_checkpoint(phrase_counts(texts, words, least, part_suffixes))

    def node(*names: str) -> DataFrame:
        """Counts of the phrases of as many words as there are names but the last, which names the count."""
        codes = ["w1", "w2", "w3"]
        size = len(names) - 1
        of_size = nodes.where(" AND ".join(f"{c} {'!=' if i < size else '='} 0" for i, c in enumerate(codes)))
        return of_size.select(*(F.col(c).alias(name) for c, name in zip(codes, names[:-1], strict=False)), F.col("n").alias(names[-1]))

    pairs = node("w1", "w2", "a").join(node("w1", "l"), "w1").join(node("w2", "r"), "w2")
    triples = node("w1", "w2", "w3", "a")
    inside = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    longer = triples.select(inside.alias("p"), "a").groupBy("p.w1", "p.w2").agg(F.max("a").alias("longest"))
    pairs = pairs.join(longer, ["w1", "w2"], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < covered_percent * F.col("a")))
    pairs = pairs.select("w1", "w2", F.lit(0).cast("long").alias("w3"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    triples = triples.join(node("w1", "l1"), "w1").join(node("w2", "w3", "r1"), ["w2", "w3"]).join(node("w1", "w2", "l2"), ["w1", "w2"]).join(node("w3", "r2"), "w3")
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    triples = triples.withColumn("cut", F.least(*cuts)).select("w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")

    named = pairs.unionByName(triples)
    known = words.where("word IS NOT NULL")
    named = named.join(known.select(F.col("code").alias("w1"), "lang", F.col("word").alias("word1")), "w1")
    for i in (2, 3):
        named = named.join(known.select(F.col("code").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    named = named.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    ranked = named.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where("word IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language in the documents table."""
    return collocations(table(spark, data_dir, "documents"))
