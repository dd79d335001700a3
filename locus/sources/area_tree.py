"""The stored location hierarchy: flatten the nested tree and nest a node table.

The stored tree is one row per district with nested, ordered child lists. The
operators work on a flat node table, one row per node:

    level (1 district .. 4 village), id, name, code, parent_code, position,
    district, subcounty, parish, village,
    node_key   array<bigint>  positions along the path, e.g. [3, 2, 1]
    parent_key array<bigint>  the parent's node_key (null for districts)
    id_path    array<string>  stored IDs along the path

`node_key` identifies a node even when names, IDs or codes repeat, and sorts
nodes in depth-first stored order. Path names below a node's level are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEAF = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "code")])
VILLAGE_TYPE = _LEAF
PARISH_TYPE = T.StructType(_LEAF.fields + [T.StructField("villages", T.ArrayType(VILLAGE_TYPE))])
SUBCOUNTY_TYPE = T.StructType(_LEAF.fields + [T.StructField("parishes", T.ArrayType(PARISH_TYPE))])
TREE_SCHEMA = T.StructType(_LEAF.fields + [T.StructField("subcounties", T.ArrayType(SUBCOUNTY_TYPE))])

FLAT_COLUMNS = ("level", "id", "name", "code", "parent_code", "position", "district", "subcounty", "parish", "village")
_CHILD_FIELD = {1: "subcounties", 2: "parishes", 3: "villages"}
_LEVEL_NAME = {1: "district", 2: "subcounty", 3: "parish", 4: "village"}


def flatten_tree(tree: DataFrame) -> DataFrame:
    """One row per node at every level, childless nodes and same-name copies included.

    Districts are positioned in code order (the stored table has no order of
    its own); every other node by its place in its parent's child list.
    """
    none = F.lit(None).cast("string")
    # Only IDs and codes are numbered in one task, never the districts with all they hold.
    position = F.row_number().over(Window.orderBy("code", "id")).cast("bigint")
    numbered = tree.select("code", "id").distinct().select("code", "id", position.alias("position"))
    d = tree.join(numbered, ["code", "id"]).select(
        F.lit(1).cast("bigint").alias("level"),
        "id",
        "name",
        "code",
        none.alias("parent_code"),
        "position",
        F.col("name").alias("district"),
        none.alias("subcounty"),
        none.alias("parish"),
        none.alias("village"),
        F.col("subcounties").alias("__children"),
    )
    d = (
        d.withColumn("node_key", F.array(F.col("position")))
        .withColumn("parent_key", F.lit(None).cast("array<bigint>"))
        .withColumn("id_path", F.array(F.col("id")))
    )
    levels = [d]
    parent = d
    for level in (2, 3, 4):
        exploded = parent.select(
            "code", "node_key", "id_path", "district", "subcounty", "parish", F.posexplode("__children").alias("__pos", "__c")
        )
        cols = [
            F.lit(level).cast("bigint").alias("level"),
            F.col("__c.id").alias("id"),
            F.col("__c.name").alias("name"),
            F.col("__c.code").alias("code"),
            F.col("code").alias("parent_code"),
            (F.col("__pos") + 1).cast("bigint").alias("position"),
        ]
        path = []
        for lv in (1, 2, 3, 4):
            n = _LEVEL_NAME[lv]
            if lv < level:
                path.append(F.col(n).alias(n))
            elif lv == level:
                path.append(F.col("__c.name").alias(n))
            else:
                path.append(none.alias(n))
        child = F.col(f"__c.{_CHILD_FIELD[level]}") if level < 4 else F.lit(None).cast("array<string>")
        node = exploded.select(
            *cols,
            *path,
            child.alias("__children"),
            F.concat(F.col("node_key"), F.array((F.col("__pos") + 1).cast("bigint"))).alias("node_key"),
            F.col("node_key").alias("parent_key"),
            F.concat(F.col("id_path"), F.array(F.col("__c.id"))).alias("id_path"),
        )
        levels.append(node)
        parent = node
    out = levels[0].drop("__children")
    for lv in levels[1:]:
        out = out.unionByName(lv.drop("__children"))
    return out


def nest_tree(nodes: DataFrame) -> DataFrame:
    """Nest a flat node table into the stored shape: one district per row.

    `nodes` needs level, id, name, code, position, node_key and parent_key.
    Children are ordered by position; a childless node gets an empty list.
    Each level is one grouping of the (small) node table by parent.
    """

    def children_of(level: int, child_rows: DataFrame | None) -> DataFrame:
        lv = nodes.filter(F.col("level") == level)
        if child_rows is None:
            return lv.select("parent_key", "position", F.struct("id", "name", "code").alias("__node"))
        field = _CHILD_FIELD[level]
        grouped = child_rows.groupBy(F.col("parent_key").alias("__pk")).agg(
            F.sort_array(F.collect_list(F.struct("position", "__node"))).alias("__kids")
        )
        joined = lv.join(grouped, lv["node_key"] == grouped["__pk"], "left")
        kids = F.coalesce(F.transform("__kids", lambda k: k["__node"]), F.array())
        return joined.select(
            "parent_key", "position", F.struct("id", "name", "code", kids.alias(field)).alias("__node")
        )

    villages = children_of(4, None)
    parishes = children_of(3, villages)
    subcounties = children_of(2, parishes)
    districts = children_of(1, subcounties)
    out = districts.select("__node.*")
    return out.select(
        "id", "name", "code", F.col("subcounties").cast(T.ArrayType(SUBCOUNTY_TYPE)).alias("subcounties")
    )


def write_tree_json(tree: DataFrame, path: str) -> None:
    """Write the nested tree as one JSON document: {"districts": [...]}, districts in code order.

    The tree is small (places, not rows), so one task writes the single file.
    """
    doc = tree.agg(
        F.to_json(
            F.struct(
                F.transform(
                    F.sort_array(F.collect_list(F.struct(F.col("code").alias("__k"), F.struct(*tree.columns).alias("d")))),
                    lambda x: x["d"],
                ).alias("districts")
            )
        ).alias("value")
    )
    doc.coalesce(1).write.mode("errorifexists").text(path)


def read_tree_json(spark, path: str) -> DataFrame:
    """Read a tree written by write_tree_json back into one row per district."""
    doc_schema = T.StructType([T.StructField("districts", T.ArrayType(TREE_SCHEMA))])
    return spark.read.schema(doc_schema).json(path, multiLine=True).select(F.explode("districts").alias("d")).select("d.*")
