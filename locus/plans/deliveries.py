"""All deliveries at once: route every catalog file to its job, run the jobs, report per file.

Instead of looping over files, each job runs once over all lines of its table. A job that fails
stops no other; its files are reported with the error. Registry rows are combined across files so
that, for a facility_id named by several files, the rows of the latest file (by arrival time) are
the ones upserted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.operators import registry
from locus.plans import catalog as catalog_jobs
from locus.plans import enrolment
from locus.plans.health import run_facility_cleaning
from locus.plans.institutions import clean_counts
from locus.plans.school_survey import run_school_survey
from locus.session import reliable_checkpoint
from locus.sources import area_tree as tree_io
from locus.sources import writers
from locus.sources.tables import read_table


def run_deliveries(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run every routed job over the landed tables and write its outputs under `out_dir`.

    Writes `health/` (all outputs of the facility run), `enrolment_<level>/` and `exam_results/`
    (cleaned facts, one CSV folder per delivery), `institution_counts/`, `schools/` (the stored
    registry with the schools of all deliveries upserted, a later file's rows overriding an earlier
    file's) and `school_survey/` (all outputs of the survey run, which merges into `schools/` and
    extends the facility run's tree), and last `status/`: a row per catalog file with its job, lines,
    status and, where the job failed, the first line of the error. The paths `registry` and
    `area_tree` name the final versions; outputs of failed jobs have no path.
    """
    base = out_dir.rstrip("/")
    paths: dict[str, str] = {}
    errors: dict[str, str] = {}

    def attempt(job: str, run: Callable[[], dict[str, str]]) -> None:
        try:
            paths.update(run())
        except (PySparkException, Py4JError, OSError) as error:
            errors[job] = str(error).strip().partition("\n")[0]

    cat = read_table(spark, data_dir, "file_catalog")
    types, tree, master = enrolment.file_levels(cat), read_table(spark, data_dir, "area_tree"), read_table(spark, data_dir, "master_names")
    nodes = tree_io.flatten_tree(tree)

    def health() -> dict[str, str]:
        written = run_facility_cleaning(spark, read_table(spark, data_dir, "health_survey"), tree, None, master, cat, f"{base}/health")
        return {"health": f"{base}/health", "area_tree": written["area_tree"]}

    batches: list[DataFrame] = []

    def facts(spec: enrolment.EnrolmentSpec) -> dict[str, str]:
        lines = read_table(spark, data_dir, spec.table)
        cleaned = reliable_checkpoint(enrolment.clean_facts(lines, nodes, spec))
        writers.write_csv(cleaned, f"{base}/{spec.table}/facts_csv", quote_all=False, partition_by=["source_file"])
        writers.write_version(cleaned.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")), f"{base}/{spec.table}/rows_per_file")
        # Leaving exams are sat in primary schools, whatever their files are called.
        of_file = types.withColumn("institution_type", F.lit(spec.institution_type)) if spec is enrolment.EXAM else types
        batches.append(reliable_checkpoint(enrolment.schools_by_file(lines, nodes, spec, of_file)))
        return {spec.table: f"{base}/{spec.table}"}

    def schools() -> dict[str, str]:
        stored = read_table(spark, data_dir, "facility_registry")
        if batches:
            arrivals = cat.select(F.col("file_name").alias("source_file"), "received_at")
            winners = enrolment.latest_file_rows(reduce(DataFrame.unionByName, batches), arrivals).drop("source_file")
            stored = registry.replace_upsert(stored, winners).drop("origin")
        writers.write_version(stored, f"{base}/schools")
        return {"schools": f"{base}/schools", "registry": f"{base}/schools"}

    def survey() -> dict[str, str]:
        extended = tree_io.read_tree_json(spark, paths["area_tree"]) if "area_tree" in paths else tree
        before = spark.read.parquet(paths["registry"]) if "registry" in paths else read_table(spark, data_dir, "facility_registry")
        written = run_school_survey(spark, read_table(spark, data_dir, "school_survey"), extended, before, master, f"{base}/school_survey")
        return {"registry": written["registry"], "area_tree": written["area_tree"]}

    def counts() -> dict[str, str]:
        cleaned = clean_counts(read_table(spark, data_dir, "institution_counts"), nodes, cat)
        writers.write_csv(cleaned, f"{base}/institution_counts/cleaned_csv", quote_all=True)
        return {"institution_counts": f"{base}/institution_counts"}

    attempt("health_survey", health)
    for spec in (enrolment.PRIMARY, enrolment.SECONDARY, enrolment.EXAM):
        attempt(spec.table, lambda spec=spec: facts(spec))
    attempt("schools", schools)
    attempt("school_survey", survey)
    attempt("institution_counts", counts)

    failed = spark.createDataFrame(list(errors.items()), "job string, error string")
    status = catalog_jobs.file_status(cat, {t: read_table(spark, data_dir, t) for t in catalog_jobs.LANDED_TABLES if t not in errors}).join(failed, "job", "left")
    writers.write_version(status.withColumn("status", F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("status"))), f"{base}/status")
    return paths | {"status": f"{base}/status"}
