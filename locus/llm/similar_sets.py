"""Groups of near-duplicate documents by an exact, size-aware Jaccard join.

Two documents link when their sets of word shingles share at least `percent` of their
union. In an order of shingles that all sets share, linked sets have a common shingle
among the first few of each (the prefix), and two common ones if the prefixes are one
longer. Small sets therefore publish every pair of shingles from the longer prefix,
which hardly ever meet by chance. Large sets, for which pairs are too many, are found
through the inverted lists of single prefix shingles. The boundary is where pairs start
to cost more than the lists, whose length is measured first. Sets near the boundary
publish both, so small and large ones still meet.

Short lists give pairs, and a pair goes on only if the shingles it met by leave enough
room for a link. A long list isn't turned into pairs. Its first set leads it, and all
sets that a leader meets form a family. Both sets of every possible link are in one
family, where whole sets are compared as matrix products over the family's inverted
lists. A family with more than BLOCK members is compared block by block in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, table
from locus.llm.shingles import SharedOrder, ShingleSets, shingle_sets
from locus.llm.words import SPACES, mix, runs_to_positions, split_words, text_slices
from locus.operators.components import connected_components
from locus.session import reliable_checkpoint

PERCENT = 75
#: Words and shingles found this often in a batch are counted as common, and so many of each are sent to every task. This only changes the shared order.
COMMON_IN_BATCH, MOST_COMMON = 16, 100_000
#: Sets in an inverted list up to which it gives pairs.
LIST = 16
#: A prefix is longer by one shingle for this many in the set, and linked sets then share as many more. Chance meetings of long texts don't.
SPARE = 16
#: Members of a family that are compared with each other in one task, at most twice.
BLOCK = 1000
#: Text of families compared in one go.
FAMILY_BYTES = 2 << 20


def _common(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Common words and shingles of the batch, and how many places its shingles and their inverted lists have."""
    shingles, words = [], []
    for _, _, data, at in text_slices(batch.column("text")):
        shingles.append(shingle_sets(data, at).codes)
        words.append(split_words(data, at, SPACES, lower=True).codes)
    rows: list[tuple[str, int, int]] = []
    for kind, parts in (("word", words), ("shingle", shingles)):
        codes, counts = np.unique(np.concatenate(parts), return_counts=True)
        common = counts >= COMMON_IN_BATCH
        rows.extend((kind, code, n) for code, n in zip(codes[common].view(np.int64).tolist(), counts[common].tolist(), strict=True))
    rows += [("places", 0, int(counts.sum())), ("met", 0, int((counts * counts)[~common].sum()))]
    return pa.RecordBatch.from_pylist([{"kind": kind, "code": code, "n": n} for kind, code, n in rows])


def _shared_order(texts: DataFrame) -> tuple[SharedOrder, float]:
    """The shared order of shingles, and the mean length of the inverted list that a shingle is in."""
    counts = reliable_checkpoint(map_batches(texts, _common, "kind string, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n")))
    words, shingles = ({r["code"]: r["n"] for r in counts.where(F.col("kind") == kind).orderBy(F.desc("n"), "code").limit(MOST_COMMON).collect()} for kind in ("word", "shingle"))
    total = {r["kind"]: r["n"] for r in counts.where("kind IN ('places', 'met')").collect()}
    return SharedOrder(words, shingles), total.get("met", 0) / max(1, total.get("places", 0))


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first shingles must hold one that a linked set has, too."""
    return np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)


def largest_small_set(list_length: float, percent: int) -> int:
    """The boundary: the largest set whose prefix pairs cost no more than scanning its prefix's inverted lists."""
    size = 2
    while True:
        prefix = int(_prefix(np.array([size + 1]), percent)[0])
        if (prefix + 1) * prefix / 2 > prefix * list_length:
            return size
        size += 1


def _signatures(sets: ShingleSets, small: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) of prefix pairs for small sets and prefix shingles for large ones."""
    sizes = sets.sizes
    prefix = _prefix(sizes, percent)
    # a link spans sizes from `percent` to 100: small sets that a large one can link to publish shingles, too
    single = np.where(100 * sizes > percent * small, prefix + sizes // SPARE, 0)
    owners = [np.repeat(np.arange(len(sizes)), single)]
    codes = [mix(sets.codes[runs_to_positions(sets.first[:-1], single)])]
    is_small = (sizes > 2) & (sizes <= small)
    for length in np.unique(prefix[is_small]):
        own = np.flatnonzero(is_small & (prefix == length))
        a, b = np.triu_indices(int(length) + 1, 1)
        begin = sets.first[own][:, None]
        owners.append(np.repeat(own, len(a)))
        codes.append(mix(mix(sets.codes[begin + a]) * np.uint64(3) + sets.codes[begin + b]).reshape(-1))
    return np.concatenate(owners), np.concatenate(codes)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (signature, name, size) in this order, the sets that meet in each inverted list.

    A list of up to LIST sets gives its pairs. A longer one is too long for that and
    ties every set to its first one, as `family`.
    """
    kept = np.zeros((3, 0), dtype=np.int64)
    leader = None  # signature, name and size, while a long list goes on
    done = False
    while not done:
        batch = next(batches, None)
        done = batch is None
        rows = kept if done else np.concatenate([kept, np.stack([batch.column(c).to_numpy() for c in ("signature", "name", "size")])], axis=1)
        if not rows.shape[1]:
            continue
        # sets that several batches published
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        lengths = np.diff(np.append(starts, rows.shape[1]))
        first = np.repeat(starts, lengths)
        leaders = rows[:, first]
        long = np.repeat(lengths > LIST, lengths)
        if leader is not None and rows[0, 0] == leader[0]:
            leaders[:, : lengths[0]] = leader[:, None]
            long[: lengths[0]] = True
        last = slice(starts[-1], None)
        kept = rows[:, :0]
        if not done and not long[-1]:
            kept = rows[:, last]
            rows, leaders, long = rows[:, : starts[-1]], leaders[:, : starts[-1]], long[: starts[-1]]
            leader = None
        else:
            leader = leaders[:, -1]
        # how many lists each set has met others in, given as its pair with itself
        alone = np.repeat(lengths == 1, lengths)[: rows.shape[1]] & ~long
        own, at, lists = np.unique(rows[1, ~alone], return_index=True, return_counts=True)
        sizes = rows[2, ~alone][at]
        tied = long & (leaders[1] != rows[1])
        a, b, family = [leaders[1:, tied]], [rows[1:, tied]], [np.ones(int(tied.sum()), dtype=bool)]
        for gap in range(1, LIST):
            same = np.flatnonzero((rows[0, gap:] == rows[0, :-gap]) & ~long[gap:])
            a.append(rows[1:, same])
            b.append(rows[1:, same + gap])
            family.append(np.zeros(len(same), dtype=bool))
        shared = np.concatenate([lists, np.ones(sum(map(len, family)), dtype=np.int64)])
        a, b = (np.concatenate([np.stack([own, sizes]), *x], axis=1) for x in (a, b))
        family = np.concatenate([np.zeros(len(own), dtype=bool), *family])
        yield pa.record_batch({"leader": pa.array(a[0]), "name": pa.array(b[0]), "leader_size": pa.array(a[1]), "size": pa.array(b[1]), "family": pa.array(family), "lists": pa.array(shared)})


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a family, the first one of its group of linked sets."""
    sizes = np.array([len(s) for s in sets])
    codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes)
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = codes[1:] != codes[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, 2048):
        own = slice(*np.searchsorted(column, [begin, begin + 2048]))
        holds = np.zeros((len(sets), 2048), dtype=np.float32)
        holds[owner[own], column[own] - begin] = 1
        common += holds @ holds.T
    link = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(link, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(link, group[None], len(sets)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == group).all():
            return group
        group = lower


def _compare(percent: int):
    """Compare the members of each family; rows come with the members of a family together."""

    def groups(rows: pa.Table) -> pa.RecordBatch:
        family = np.stack([rows.column(c).to_numpy() for c in ("leader", "i", "j")])
        names = rows.column("name").to_numpy()
        codes: list[np.ndarray] = []
        for _, _, data, at in text_slices(rows.column("text").combine_chunks()):
            sets = shingle_sets(data, at)
            codes.extend(sets.codes[a:b] for a, b in zip(sets.first[:-1], sets.first[1:], strict=True))
        starts = np.flatnonzero(np.append(True, (family[:, 1:] != family[:, :-1]).any(axis=0)))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(starts, np.append(starts[1:], len(names)), strict=True):
            group = _linked(codes[begin:end], percent)
            tied = group != np.arange(end - begin)
            a.append(names[begin:end][tied])
            b.append(names[begin:end][group[tied]])
        return pa.record_batch({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            # cut where a family ends, once enough text has come
            family = np.stack([batch.column(c).to_numpy() for c in ("leader", "i", "j")])
            if held:
                last = np.array([held[-1].column(c)[-1].as_py() for c in ("leader", "i", "j")])
                family = np.concatenate([last[:, None], family], axis=1)
            ends = np.flatnonzero((family[:, 1:] != family[:, :-1]).any(axis=0)) + (0 if held else 1)
            lengths = np.cumsum(pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            done, before = 0, 0
            for end in ends:
                own = int(lengths[end - 1]) if end else 0
                if size + own - before >= FAMILY_BYTES:
                    yield groups(pa.Table.from_batches([*held, batch.slice(done, end - done)]))
                    held, size, done, before = [], 0, int(end), own
            held.append(batch.slice(done))
            size += int(lengths[-1]) - before
        if held:
            yield groups(pa.Table.from_batches(held))

    return run


def group_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Put every document into the group of those it is linked with, directly or through others.

    `docs` has `doc_id` (long) and `text`. A set holds the distinct sequences of five
    words, A-Z folded; a shorter text has its whole sequence as its only member. The
    result is exact: no set, list or family is cut short.

    Returns doc_id, n_shingles (long, the set's size) and component_id (the smallest
    doc_id of the group). Null and wordless texts have no shingles and stand alone. A
    null doc_id stands alone as well, with a null component_id.
    """
    texts = docs.select("doc_id", "text")
    order, list_length = _shared_order(texts.select("text"))
    small = largest_small_set(list_length, percent)
    sent = docs.sparkSession.sparkContext.broadcast(order)

    def names(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_sets(data, at) for _, _, data, at in text_slices(batch.column("text"))]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(np.concatenate([s.sizes for s in sets])), "name": pa.array(np.concatenate([s.names() for s in sets]).view(np.int64))})

    def signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, seen = [], np.zeros(0, np.uint64)
        for _, _, data, at in text_slices(batch.column("text")):
            name = shingle_sets(data, at).names()
            sets = shingle_sets(data, at, sent.value)
            owner, codes = _signatures(sets, small, percent)
            # equal sets publish once
            first = np.zeros(len(name), dtype=bool)
            first[np.unique(name, return_index=True)[1]] = True
            first &= ~np.isin(name, seen)
            seen = np.union1d(seen, name)
            owner, codes = owner[first[owner]], codes[first[owner]]
            found.append((codes, name[owner], sets.sizes[owner]))
        return pa.record_batch({"signature": pa.array(np.concatenate([x[0] for x in found]).view(np.int64)), "name": pa.array(np.concatenate([x[1] for x in found]).view(np.int64)), "size": pa.array(np.concatenate([x[2] for x in found]))})

    sets = reliable_checkpoint(map_batches(texts, names, "doc_id long, n long, name long"))
    published = map_batches(texts.select("text"), signatures, "signature long, name long, size long")
    met = published.repartition("signature").sortWithinPartitions("signature", "name").mapInArrow(_met, "leader long, name long, leader_size long, size long, family boolean, lists long")
    pairs = met.groupBy("leader", "name").agg(F.max("family").alias("family"), F.sum("lists").alias("shared"), F.max("leader_size").alias("a"), F.max("size").alias("b"))
    pairs = reliable_checkpoint(pairs)
    # What two large sets can share: all shingles that met, and what lies beyond a prefix.
    # A pair that also met in a long list is compared in that list's family.
    beyond = F.greatest(*(F.ceil(F.col(n) * percent / 100) - 1 - F.floor(F.col(n) / SPARE) for n in ("a", "b")))
    possible = (100 + percent) * (F.col("shared") + beyond) >= percent * (F.col("a") + F.col("b"))
    alike = 100 * F.least("a", "b") >= percent * F.greatest("a", "b")
    close = pairs.where((F.col("leader") != F.col("name")) & ~F.col("family") & alike & ((F.least("a", "b") <= small) | possible))
    # A family needs only sets that met often enough for a link with the smallest set they could have one with.
    # Small sets may be linked through a single pair of shingles.
    enough = (F.col("b") <= small) | (F.col("shared") > F.floor(F.col("b") * percent / 100 / SPARE))
    often = pairs.where((F.col("leader") == F.col("name")) & enough).select("name")
    families = reliable_checkpoint(close.select("leader", "name").unionByName(pairs.where("family").select("leader", "name").join(often, "name").select("leader", "name")))
    sizes = families.groupBy("leader").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("long").alias("blocks"))
    members = families.unionByName(sizes.select("leader", F.col("leader").alias("name"))).join(sizes, "leader")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    own = F.pmod(F.xxhash64("name"), "blocks")
    members = members.select("leader", "name", own.alias("own"), other).select("leader", "name", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    chosen = sets.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    compared = members.join(chosen, "name").join(texts, "doc_id").select("leader", "i", "j", "name", "text")
    links = reliable_checkpoint(compared.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j").mapInArrow(_compare(percent), "a long, b long"))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("name"), "component")
    placed = sets.where("n > 0").join(groups, "name", "left").select("doc_id", "n", F.coalesce("component", "name").alias("place"))
    lowest = placed.groupBy("place").agg(F.min("doc_id").alias("component_id"))
    linked = placed.join(lowest, "place").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    return linked.unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the size of its shingle set and the first document of its near-duplicate group."""
    return group_similar(table(spark, data_dir, "documents"))
