"""Hierarchy maintenance: extend with a batch, rebuild IDs, report and repair duplicates.

All operators take and return flat node tables (see locus.sources.area_tree).
The heavy step, finding the distinct places of a batch, is one partially
aggregated grouping of the lines; everything after it works on tables the
size of the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locus import config
from locus.functions import text
from locus.session import reliable_checkpoint

_NAMES = config.LEVELS


def ordinal(code: Column) -> Column:
    """The number that ends a hierarchical code ('D01S12' -> 12)."""
    return F.regexp_extract(code, r"(\d+)$", 1).try_cast("bigint")


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def batch_places(lines: DataFrame, order: Column, last_order: Column | None = None) -> DataFrame:
    """Distinct places named by the lines, with first appearance and spellings.

    `lines` has district, subcounty, parish and village columns, already cleaned
    (some may be absent). A line walks the levels top-down and stops at its
    first missing level. Each place is keyed by the path of node IDs leading to
    it; `first_ord` is its first line, `first_name`/`last_name` its first and
    last spelling in line order. `lines` may also be distinct place tuples
    carrying the first (`order`) and last (`last_order`) line of each tuple.
    """
    last_order = order if last_order is None else last_order
    names = [F.col(n) if n in lines.columns else F.lit(None).cast("string") for n in _NAMES]
    # Slug each level once; the node IDs below reuse them.
    lines = lines.select(
        order.alias("__ord"),
        last_order.alias("__last"),
        *[n.alias(f"__n{i}") for i, n in enumerate(names)],
        *[text.slug(n).alias(f"__s{i}") for i, n in enumerate(names)],
    )
    names = [F.col(f"__n{i}") for i in range(4)]
    slugs = [F.col(f"__s{i}") for i in range(4)]
    walk = []
    ok = None
    for n in names:
        ok = _present(n) if ok is None else (ok & _present(n))
        walk.append(ok)
    ids = [
        F.concat(F.lit(config.LEVEL_ID_PREFIX[_NAMES[i]]), F.concat_ws("-", *slugs[: i + 1])) for i in range(4)
    ]
    rows = F.array(
        *[
            F.when(
                walk[i],
                F.struct(
                    F.lit(i + 1).cast("bigint").alias("level"),
                    F.array(*ids[: i + 1]).alias("path_ids"),
                    names[i].alias("name"),
                ),
            )
            for i in range(4)
        ]
    )
    exploded = lines.select("__ord", "__last", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("__n"))
    return exploded.groupBy(F.col("__n.level").alias("level"), F.col("__n.path_ids").alias("path_ids")).agg(
        F.min("__ord").alias("first_ord"),
        F.min_by("__n.name", "__ord").alias("first_name"),
        F.max_by("__n.name", "__last").alias("last_name"),
    )


def extend_tree(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Add the batch's places to the tree without changing any stored node.

    A place is the stored node that has its ID, wherever that node stands; of
    several, the last in stored order. Such a node keeps its name and code, and
    stored nodes with other IDs never match. New children of a
    parent are numbered in order of first appearance after the parent's
    highest stored ordinal, and their code is the parent's code plus the level
    letter and an ordinal of at least two digits. A new node takes its first
    spelling; a new village its last.

    All places are matched with one equi-join on their ID; each new node's code
    and key are then its deepest stored
    ancestor's plus the suffixes of the new nodes below it. All tables here
    are the size of the hierarchy. Returns the extended node table with
    `is_new`.
    """
    places = reliable_checkpoint(places)
    stored = reliable_checkpoint(nodes.withColumn("is_new", F.lit(False)))
    root = F.array().cast("array<bigint>")
    # An ID spells its whole path, so a place is matched on its own ID alone.
    matches = stored.groupBy("level", "id").agg(F.max(F.struct("node_key", "code", "name")).alias("__m")).select(
        "level", "id", F.col("__m.node_key").alias("__skey"), F.col("__m.code").alias("__scode"), F.col("__m.name").alias("__sname")
    )
    cand = places.select(
        "level",
        "path_ids",
        F.element_at("path_ids", -1).alias("id"),
        "first_ord",
        F.when(F.col("level") == 4, F.col("last_name")).otherwise(F.col("first_name")).alias("new_name"),
    ).join(matches, ["level", "id"], "left")
    # Parent of each candidate: stored (known key) or new; stored siblings give the offsets.
    sibs = stored.groupBy(F.coalesce("parent_key", root).alias("__pk")).agg(
        F.max(ordinal(F.col("code"))).alias("__maxord"), F.count(F.lit(1)).alias("__nsib")
    )
    parents = cand.select(F.col("path_ids").alias("__ppath"), F.col("__skey").alias("__pk"))
    cand = cand.withColumn("__ppath", F.slice("path_ids", 1, F.col("level") - 1))
    cand = cand.join(parents, "__ppath", "left").withColumn(
        "__pk", F.when(F.col("level") == 1, root).otherwise(F.col("__pk"))
    )
    cand = cand.join(sibs, "__pk", "left").withColumns(
        {"__maxord": F.coalesce("__maxord", F.lit(0)), "__nsib": F.coalesce("__nsib", F.lit(0))}
    )
    fresh_rank = F.row_number().over(Window.partitionBy("__ppath").orderBy("first_ord", "id"))
    new_part = cand.filter(F.col("__skey").isNull()).withColumn("__rn", fresh_rank)
    letters = F.element_at(F.array(*[F.lit(config.LEVEL_LETTERS[n]) for n in _NAMES]), F.col("level").cast("int"))
    new_part = new_part.select(
        "path_ids",
        F.concat(letters, F.format_string("%02d", F.col("__maxord") + F.col("__rn"))).alias("__suffix"),
        (F.col("__nsib") + F.col("__rn")).cast("bigint").alias("__pos"),
    )
    info = cand.join(new_part, "path_ids", "left").select(
        "level", "path_ids", "id", "new_name", "__skey", "__scode", "__sname", "__suffix", "__pos"
    )
    info = reliable_checkpoint(info)
    # Assemble each new node from its ancestors (itself included), top-down.
    steps = info.filter(F.col("__skey").isNull()).select(
        "level", "path_ids", "id", "new_name", F.explode(F.sequence(F.lit(1), F.col("level"))).alias("__j")
    )
    anc = info.select(
        F.col("path_ids").alias("__apath"),
        F.struct(
            F.col("level").alias("j"),
            F.col("__skey").alias("skey"),
            F.col("__scode").alias("scode"),
            F.coalesce("__sname", "new_name").alias("name"),
            F.col("__suffix").alias("suffix"),
            F.col("__pos").alias("pos"),
        ).alias("__a"),
    )
    gathered = (
        steps.join(anc, F.slice("path_ids", 1, F.col("__j")) == F.col("__apath"))
        .groupBy("level", "path_ids", "id", "new_name")
        .agg(F.array_sort(F.collect_list("__a")).alias("__chain"))
    )
    chain = F.col("__chain")
    top = F.aggregate(
        chain, F.lit(0).cast("bigint"), lambda acc, a: F.when(a["skey"].isNotNull(), a["j"]).otherwise(acc)
    ).cast("int")
    base_code = F.when(top > 0, F.element_at(chain, top)["scode"]).otherwise(F.lit(""))
    base_key = F.when(top > 0, F.element_at(chain, top)["skey"]).otherwise(root)
    below = F.filter(chain, lambda a: a["j"] > top)
    code = F.concat(base_code, F.array_join(F.transform(below, lambda a: a["suffix"]), ""))
    parent_code = F.when(
        F.col("level") > 1,
        F.concat(base_code, F.array_join(F.transform(F.filter(below, lambda a: a["j"] < F.col("level")), lambda a: a["suffix"]), "")),
    )
    key = F.concat(base_key, F.transform(below, lambda a: a["pos"]))
    names = F.transform(chain, lambda a: a["name"])
    fresh = gathered.select(
        F.col("level").cast("bigint").alias("level"),
        "id",
        F.col("new_name").alias("name"),
        code.alias("code"),
        F.when(F.col("level") > 1, parent_code).alias("parent_code"),
        F.element_at(key, -1).alias("position"),
        *[F.when(F.size(names) > i, F.element_at(names, i + 1)).alias(_NAMES[i]) for i in range(4)],
        key.alias("node_key"),
        F.when(F.col("level") > 1, F.slice(key, 1, F.col("level") - 1)).alias("parent_key"),
        F.col("path_ids").alias("id_path"),
        F.lit(True).alias("is_new"),
    )
    return reliable_checkpoint(stored.unionByName(fresh.select(*stored.columns)))


def rebuild_node_ids(nodes: DataFrame) -> DataFrame:
    """Each node's ID rebuilt from its path of names, next to the stored one.

    'd-' + slug(district), 's-' + slug(district) + '-' + slug(subcounty), and so
    on down the path; same-name copies get equal IDs.
    """
    built = F.coalesce(
        *[
            F.when(F.col("level") == lv, text.node_id(_NAMES[lv - 1], [F.col(n) for n in _NAMES[:lv]]))
            for lv in (4, 3, 2, 1)
        ]
    )
    return nodes.select(
        "level", "code", F.col("id").alias("stored_id"), built.alias("id"), *[c for c in ("node_key",) if c in nodes.columns]
    ).withColumn("changed", ~F.col("stored_id").eqNullSafe(F.col("id")))


def repeated_sibling_names(nodes: DataFrame) -> DataFrame:
    """(level, parent name, name) at levels 2-4 that occur on more than one node.

    Nodes are grouped by the name of their parent, so children of same-name
    parent copies count together. Names compare exactly.
    """
    parent_name = F.coalesce(
        *[F.when(F.col("level") == lv, F.col(_NAMES[lv - 2])) for lv in (2, 3, 4)]
    )
    return (
        nodes.filter(F.col("level") >= 2)
        .groupBy("level", parent_name.alias("parent_name"), "name")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def level_counts(nodes: DataFrame) -> DataFrame:
    """Node count per level."""
    return nodes.groupBy("level").agg(F.count(F.lit(1)).alias("nodes"))


def tree_check(nodes: DataFrame) -> DataFrame:
    """One-row check report: node counts per level, repeated names and a pass flag."""
    counts = level_counts(nodes).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("level", "nodes")))).alias("nodes_per_level")
    )
    reps = repeated_sibling_names(nodes).agg(F.count(F.lit(1)).alias("repeated_names"))
    one = F.lit(1).alias("__one")
    return (
        counts.select("*", one)
        .join(reps.select("*", one), "__one")
        .drop("__one")
        .withColumn("passed", F.col("repeated_names") == 0)
    )


def sorted_level_names(nodes: DataFrame) -> DataFrame:
    """Distinct node names per level with their rank in code-point order."""
    names = nodes.select(
        F.element_at(F.array(*[F.lit(n) for n in _NAMES]), F.col("level").cast("int")).alias("level"), "name"
    ).distinct()
    w = Window.partitionBy("level").orderBy("name")
    return names.withColumn("rank", F.row_number().over(w).cast("bigint"))


def repair_tree(nodes: DataFrame) -> DataFrame:
    """Merge same-name siblings top-down and rebuild every node ID from its path.

    At levels 2-4, siblings with equal names under one (already merged) parent
    merge into one survivor: the copy with most direct children, then one whose
    stored ID lacks its level prefix, then the earliest in pooled order. The
    copies' children are pooled in that copy order, each copy's in stored
    order, and merged in turn at the next level. Districts never merge. A
    survivor keeps its name and code; siblings are positioned by the first
    appearance of their name in the pooled order.

    Returns level, id, name, code, parent_id (null for districts), position,
    the four path names and new node_key/parent_key for nesting. Each level is
    written to the checkpoint folder; the tables are the size of the tree.
    """
    kids = (
        nodes.filter(F.col("parent_key").isNotNull())
        .groupBy(F.col("parent_key").alias("node_key"))
        .agg(F.count(F.lit(1)).alias("__kids"))
    )
    base = nodes.join(kids, "node_key", "left").withColumn("__kids", F.coalesce("__kids", F.lit(0)))
    base = reliable_checkpoint(base)
    districts = base.filter(F.col("level") == 1).select(
        F.lit(1).cast("bigint").alias("level"),
        text.node_id("district", [F.col("name")]).alias("id"),
        "name",
        "code",
        F.lit(None).cast("string").alias("parent_id"),
        "position",
        F.col("name").alias("district"),
        *[F.lit(None).cast("string").alias(n) for n in _NAMES[1:]],
        F.col("node_key").alias("new_key"),
        F.lit(None).cast("array<bigint>").alias("new_parent_key"),
    )
    # orig node_key -> survivor (new key, id, path) and the copy's rank in its group
    mapping = base.filter(F.col("level") == 1).select(
        F.col("node_key").alias("__orig"),
        F.col("node_key").alias("__snew"),
        text.node_id("district", [F.col("name")]).alias("__sid"),
        F.array("name").alias("__spath"),
        F.lit(1).alias("__crank"),
    )
    out = [districts]
    for level in (2, 3, 4):
        lvname = _NAMES[level - 1]
        prefix = config.LEVEL_ID_PREFIX[lvname]
        lv = base.filter(F.col("level") == level).join(mapping, F.col("parent_key") == F.col("__orig"))
        lv = lv.withColumn("__pooled", F.struct(F.col("__crank").alias("c"), F.col("position").alias("p")))
        grp = Window.partitionBy("__snew", "name")
        pref = Window.partitionBy("__snew", "name").orderBy(
            F.col("__kids").desc(), F.col("id").startswith(prefix).asc(), F.col("__pooled").asc()
        )
        lv = lv.withColumn("__rank", F.row_number().over(pref)).withColumn("__first", F.min("__pooled").over(grp))
        lv = lv.withColumn(
            "__pos", F.dense_rank().over(Window.partitionBy("__snew").orderBy("__first", "name")).cast("bigint")
        )
        lv = reliable_checkpoint(lv)
        surv = lv.filter(F.col("__rank") == 1).select(
            "__snew", "name", "code", "__pos", "__sid", "__spath", "node_key"
        )
        path = F.concat("__spath", F.array("name"))
        new_id = F.concat(F.lit(prefix), F.array_join(F.transform(path, lambda n: text.slug(n)), "-"))
        surv = surv.select(
            "*",
            path.alias("__path"),
            new_id.alias("__newid"),
            F.concat("__snew", F.array("__pos")).alias("__newkey"),
        )
        out.append(
            surv.select(
                F.lit(level).cast("bigint").alias("level"),
                F.col("__newid").alias("id"),
                "name",
                "code",
                F.col("__sid").alias("parent_id"),
                F.col("__pos").alias("position"),
                *[F.when(F.size("__path") > i, F.element_at("__path", i + 1)).alias(_NAMES[i]) for i in range(4)],
                F.col("__newkey").alias("new_key"),
                F.col("__snew").alias("new_parent_key"),
            )
        )
        mapping = reliable_checkpoint(
            lv.join(
                surv.select("__snew", "name", F.col("__newkey").alias("__to"), F.col("__newid").alias("__toid"), F.col("__path").alias("__topath")),
                ["__snew", "name"],
            ).select(
                F.col("node_key").alias("__orig"),
                F.col("__to").alias("__snew"),
                F.col("__toid").alias("__sid"),
                F.col("__topath").alias("__spath"),
                F.col("__rank").alias("__crank"),
            )
        )
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.withColumnRenamed("new_key", "node_key").withColumnRenamed("new_parent_key", "parent_key")
