"""Structured Streaming jobs: deliveries processed as they land.

Each job reads a landed table as a file stream, records its progress in a
checkpoint folder (so a restart neither loses nor repeats input), and writes
to a sink folder. Sinks are written so that replaying a micro-batch after a
failure changes nothing:

* catalog labels: stateful de-duplication on file_name, appended;
* enrolment facts: each micro-batch is anti-joined with the facts already
  written (the sink is the state), then appended, partitioned by source file;
* registry upserts: each micro-batch writes a complete new registry version
  named by its batch id, derived from the previous version.

The `stream_*(spark, data_dir)` functions run a stream until all available input
is processed (`availableNow`) in a fresh folder under the session's shared
checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.functions import classify, text
from locus.plans.enrolment import PRIMARY, clean_facts
from locus.sources import area_tree as tree_io
from locus.sources.tables import LINE_KEY, read_table, table_path
from locus.sources.writers import stored_lines
from locus.session import ensure_checkpoint_dir


#: Landed bytes that one micro-batch takes, about what a stop can cost in repeated work.
BATCH_BYTES = 4 << 30


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed table as a file stream.

    A micro-batch takes files up to `batch_bytes` (at least one), so a backlog of many
    small files doesn't cost one batch each. A table stored as one file is picked out
    of `data_dir` by name.
    """
    schema = read_table(spark, data_dir, table).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, table)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


# File catalog labels -------------------------------------------------------


def catalog_labels(files: DataFrame) -> DataFrame:
    """Data type and theme of each file, from that file's own catalog row."""
    fn, cols, first = F.col("file_name"), F.col("columns"), F.col("first_row")
    return files.select(
        "file_name",
        "received_at",
        classify.data_type(fn, cols, first).alias("data_type"),
        classify.theme(fn, cols)["thematic_area"].alias("thematic_area"),
    )


def start_catalog_classification(files: DataFrame, sink: str, checkpoint: str):
    """Label delivered files as they arrive; one label per file_name, late files included.

    Labels depend only on a file's own row, so arrival order does not matter.
    The de-duplication state holds one key per file ever received (files, not
    rows), with no watermark, so a file arriving months late is still labelled.
    """
    labels = catalog_labels(files).dropDuplicates(["file_name"])
    return (
        labels.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_catalog_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every delivered file, produced by the streaming classifier."""
    base = _run_folder(spark, "catalog")
    q = start_catalog_classification(_stream(spark, data_dir, "file_catalog"), f"{base}/labels", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/labels")


# Enrolment facts -----------------------------------------------------------


def append_new_facts(batch: DataFrame, nodes: DataFrame, sink: str) -> None:
    """Clean one micro-batch of landed lines and append the lines not yet in the sink.

    Only the sink's folders of files in this batch are listed and read.
    """
    facts = clean_facts(batch, nodes, PRIMARY)
    written = stored_lines(batch, sink)
    if written is not None:
        facts = facts.join(written, list(LINE_KEY), "left_anti")
    # Group rows by file and block of lines before the partitioned write, so a
    # task writes whole blocks: few files per delivery, and a large delivery
    # is still spread over many tasks.
    blocks = facts.repartition(F.col("source_file"), F.floor(F.col("line_no") / F.lit(1 << 16)))
    blocks.write.mode("append").partitionBy("source_file").parquet(sink)


def start_enrolment_facts(lines: DataFrame, nodes: DataFrame, sink: str, checkpoint: str):
    """Clean and code enrolment lines as they land, each line once, into a facts table."""
    return (
        lines.writeStream.foreachBatch(lambda df, _epoch: append_new_facts(df, nodes, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_enrolment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary enrolment facts built by the streaming ingest."""
    base = _run_folder(spark, "enrolment")
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree")).cache()
    lines = _stream(spark, data_dir, "enrolment_primary")
    q = start_enrolment_facts(lines, nodes, f"{base}/facts", f"{base}/checkpoint")
    q.awaitTermination()
    cols = ["source_file", "line_no", "district", "subcounty", "parish", "school_name", "location_code", "facility_id", "total"]
    schema = clean_facts(read_table(spark, data_dir, "enrolment_primary"), nodes, PRIMARY).schema
    return spark.read.schema(schema).parquet(f"{base}/facts").select(*cols)


# Registry upserts from survey submissions ----------------------------------

UPSERT_COLUMNS = (
    "facility_id", "district", "subcounty", "parish", "village", "school_name", "ownership", "latitude",
    "longitude", "submission_id",
)


def submission_rows(submissions: DataFrame) -> DataFrame:
    """Registry rows of survey submissions: places and names cleaned, keyed, with their time."""
    sub = text.survey_place("subcounty", F.col("sub_county"))
    name = text.school_name("name_of_the_school")
    return submissions.select(
        text.facility_id(name, sub).alias("facility_id"),
        text.survey_place("district", F.col("district_name")).alias("district"),
        sub.alias("subcounty"),
        text.survey_place("parish", F.col("parish")).alias("parish"),
        text.survey_place("village", F.col("village")).alias("village"),
        name.alias("school_name"),
        F.col("school_type").alias("ownership"),
        F.col("geo_location_latitude").alias("latitude"),
        F.col("geo_location_longitude").alias("longitude"),
        F.col("record_id").alias("submission_id"),
        F.col("submission_time"),
    )


def latest_per_facility(rows: DataFrame) -> DataFrame:
    """The latest submission of each facility_id by submission time, ties to the larger record id."""
    rank = F.struct(F.col("submission_time").alias("t"), F.col("submission_id").alias("r"))
    best = rows.groupBy("facility_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "facility_id"]), rank).alias("__b"))
    return best.select("facility_id", "__b.*")


def apply_submissions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Next registry version: submissions replace stored rows and older submissions of their facility."""
    incoming = latest_per_facility(submission_rows(batch))
    both = current.unionByName(incoming)
    submitted = both.filter(F.col("submission_id").isNotNull())
    latest = latest_per_facility(submitted)
    untouched = current.filter(F.col("submission_id").isNull()).join(latest.select("facility_id"), "facility_id", "left_anti")
    return untouched.unionByName(latest)


def start_registry_upsert(submissions: DataFrame, initial: DataFrame, versions: str, checkpoint: str):
    """Keep the registry current from a stream of submissions, one table version per micro-batch.

    Version `v<batch id>` is derived from the newest version before it (or the
    starting registry), so replaying a batch rewrites the same version.
    """
    spark = submissions.sparkSession
    store = (
        initial.select(*[F.col(c) for c in UPSERT_COLUMNS if c != "submission_id"])
        .withColumn("submission_id", F.lit(None).cast("bigint"))
        .withColumn("submission_time", F.lit(None).cast("timestamp"))
    )
    start = f"{versions}/v-start"
    store.write.mode("overwrite").parquet(start)

    def previous(epoch: int) -> str:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(versions)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        best, best_id = start, -1
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and best_id < int(name[1:]) < epoch:
                if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    best, best_id = st.getPath().toString(), int(name[1:])
        return best

    def step(batch: DataFrame, epoch: int) -> None:
        current = spark.read.parquet(previous(epoch))
        apply_submissions(current, batch).write.mode("overwrite").parquet(f"{versions}/v{epoch}")

    return submissions.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_version(spark: SparkSession, versions: str) -> DataFrame:
    """The newest complete registry version under `versions`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(versions)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    ids = [
        int(st.getPath().getName()[1:])
        for st in fs.listStatus(jvm_path)
        if st.getPath().getName()[1:].isdigit() and st.getPath().getName().startswith("v")
    ]
    return spark.read.parquet(f"{versions}/v{max(ids)}" if ids else f"{versions}/v-start")


def stream_school_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry kept current by the streaming upsert of survey submissions."""
    base = _run_folder(spark, "registry")
    q = start_registry_upsert(
        _stream(spark, data_dir, "school_survey"),
        read_table(spark, data_dir, "facility_registry"),
        f"{base}/versions",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return latest_version(spark, f"{base}/versions").select(*UPSERT_COLUMNS)
