"""Data checks over the input tables, and the load manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cabwise.operators import quality as q
from cabwise.plans import inputs
from cabwise.sources import tables
from cabwise.sources.schemas import TABLES
from cabwise.sources.sinks import output_dir, write_json_row, write_table

NULL_REPORT_TABLES = ("staff", "attendance", "roster", "trip_sheets")


def table_null_report(spark: SparkSession, root: str, names=NULL_REPORT_TABLES) -> DataFrame:
    parts = []
    for name in names:
        path = tables.table_path(root, name)
        file_cols = spark.read.parquet(path).columns  # footer metadata only
        required = [f.name for f in TABLES[name].fields]
        df = spark.read.parquet(path)
        parts.append(q.table_null_report(name, df, file_cols, required))
    return reduce(lambda a, b: a.unionByName(b), parts)


def employee_violations(spark, root, out_dir: str | None = None):
    """Split current employees into valid and quarantined rows (with violations)."""
    checked = q.employee_violations(inputs.current(spark, root))
    out = out_dir or output_dir(spark, root, "employee_violations")
    write_table(checked, f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    write_table(stored.filter("valid").drop("violations", "valid"), f"{out}/valid")
    write_table(stored.filter("NOT valid"), f"{out}/quarantine")
    return stored.select("employee_id", "violations", "valid")


def policy_checks(spark, root):
    return q.policy_checks(inputs.current(spark, root), inputs.hubs(spark, root))


def verify_employees(spark, root, bounds=None):
    file_columns = spark.read.parquet(tables.table_path(root, "staff")).columns
    return q.verify_employees(inputs.current(spark, root), file_columns, bounds)


def verify_activity(spark, root):
    return q.verify_activity(inputs.attendance(spark, root))


def verify_pricing(spark, root):
    v = inputs.vendors(spark, root) if tables.table_exists(spark, root, "vendor_contracts") else None
    return q.verify_pricing(spark, v)


def verification_report(spark, root, out_dir: str | None = None, raise_on_failure: bool = False):
    """One verdict over all checks, written as JSON; optionally raise when FAILED
    (``python -m cabwise.verify`` turns that into a failing exit status)."""
    report = q.verification_report([verify_employees(spark, root), verify_activity(spark, root), verify_pricing(spark, root), policy_checks(spark, root)])
    out = out_dir or output_dir(spark, root, "verification_report")
    write_json_row(report, out)
    stored = spark.read.schema(report.schema).json(out)
    if raise_on_failure and stored.first()["status"] == "FAILED":
        raise RuntimeError("data verification FAILED")
    return stored


def run_manifest(spark, root, out_dir: str | None = None):
    m = q.run_manifest(inputs.current(spark, root), inputs.attendance(spark, root), tables.fleet_units(spark, root), inputs.vendors(spark, root))
    out = out_dir or output_dir(spark, root, "run_manifest")
    write_json_row(m, out)
    return spark.read.schema(m.schema).json(out)
