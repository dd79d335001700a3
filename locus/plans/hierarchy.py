"""Hierarchy jobs: coding lines against the stored tree, flattening, nesting, IDs, reports and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.operators import area_tree as tree_ops
from locus.operators.location_codes import clean_and_code_places
from locus.session import reliable_checkpoint
from locus.sources import area_tree as tree_io
from locus.sources import writers
from locus.sources.tables import distinct_lines, read_table


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))


def assign_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary enrolment line with the code of its deepest stored place."""
    raw = read_table(spark, data_dir, "enrolment_primary")
    coded = clean_and_code_places(distinct_lines(raw), _nodes(spark, data_dir), ["district", "subcounty", "parish"], tuple_source=raw)
    return coded.select("source_file", "line_no", "location_code")


def assign_subcounty_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each institution count row with the code of its subcounty, else its district."""
    raw = read_table(spark, data_dir, "institution_counts")
    coded = clean_and_code_places(distinct_lines(raw), _nodes(spark, data_dir), ["district", "subcounty"], tuple_source=raw)
    return coded.select("source_file", "line_no", "location_code")


def flatten_area_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tree as one row per node with its path of names and parent code."""
    return _nodes(spark, data_dir).select(*tree_io.FLAT_COLUMNS)


def export_area_tree_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened tree nested back into the stored shape, one district per row."""
    return tree_io.nest_tree(_nodes(spark, data_dir))


def node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored node's ID rebuilt from its path, with a flag where the stored one differs."""
    return tree_ops.rebuild_node_ids(_nodes(spark, data_dir)).select("level", "code", "stored_id", "id", "changed")


def area_tree_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated sibling names per level of the stored tree; empty when the tree passes."""
    return tree_ops.repeated_sibling_names(_nodes(spark, data_dir)).select("level", "parent_name", "name", "copies")


def sorted_level_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node names per level ranked in code-point order."""
    return tree_ops.sorted_level_names(_nodes(spark, data_dir))


def repair_area_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tree with same-name siblings merged and node IDs rebuilt."""
    repaired = tree_ops.repair_tree(_nodes(spark, data_dir))
    return repaired.select("level", "id", "name", "code", F.coalesce("parent_id", F.lit("")).alias("parent_id"), "position")


def run_tree_repair(spark: SparkSession, tree: DataFrame, out_dir: str) -> dict[str, str]:
    """Repair a stored tree and write `snapshot/`, `area_tree/` (nested JSON) and `report/`.

    The snapshot of the tree as read is written first and the repair reads the
    snapshot, so the stored tree is never rewritten in place.
    """
    base = out_dir.rstrip("/")
    paths = {k: f"{base}/{k}" for k in ("snapshot", "area_tree", "report", "repeated_names")}
    writers.write_version(tree, paths["snapshot"])
    repaired = tree_ops.repair_tree(tree_io.flatten_tree(spark.read.parquet(paths["snapshot"])))
    repaired = reliable_checkpoint(repaired)
    tree_io.write_tree_json(tree_io.nest_tree(repaired), paths["area_tree"])
    writers.write_version(tree_ops.tree_check(repaired), paths["report"])
    writers.write_version(tree_ops.repeated_sibling_names(repaired), paths["repeated_names"])
    return paths
