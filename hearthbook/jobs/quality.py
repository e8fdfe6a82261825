"""Data-quality, ingest and publishing jobs of both models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.conform import conform, length_ok
from hearthbook.operators.dedupe import distinct_by_key
from hearthbook.plans import quality
from hearthbook.session import output_root
from hearthbook.sources.schemas import MODELS, SVC_MEMBER_REQUESTS, SVC_MEMBERS
from hearthbook.sources.snapshot import publish
from hearthbook.sources.tables import load_tables, read_table


def svc_row_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_row_violations(load_tables(spark, path, "svc"), "svc")


def htl_row_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_row_violations(load_tables(spark, path, "htl"), "htl")


def svc_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_duplicate_keys(load_tables(spark, path, "svc"), "svc")


def htl_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_duplicate_keys(load_tables(spark, path, "htl"), "htl")


def svc_orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_orphans(load_tables(spark, path, "svc"), "svc")


def htl_orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.all_orphans(load_tables(spark, path, "htl"), "htl")


def protected_parents(spark: SparkSession, path: str) -> DataFrame:
    """Rows of both models that must not be deleted while other rows refer to them."""
    return quality.all_protected_parents(load_tables(spark, path, "svc"), "svc").unionByName(
        quality.all_protected_parents(load_tables(spark, path, "htl"), "htl"))


def svc_ingest_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    summary, _ = quality.ingest(spark, load_tables(spark, path, "svc"), "svc", out or output_root(spark))
    return summary


def htl_ingest_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    summary, _ = quality.ingest(spark, load_tables(spark, path, "htl"), "htl", out or output_root(spark))
    return summary


def svc_conform_member_requests(spark: SparkSession, path: str) -> DataFrame:
    """Member upsert requests conformed to the member table: empty text is NULL, a
    missing status is ACTIVE, plus length and not-null verdicts."""
    requests = distinct_by_key(read_table(spark, path, "svc_member_requests"), "request_seq")
    conformed = conform(requests, SVC_MEMBER_REQUESTS, defaults={"status": "ACTIVE"})
    return conformed.select(
        "request_seq", "member_id", "email", "full_name", "phone", "status",
        length_ok(SVC_MEMBERS, ["email", "full_name", "phone"]).alias("length_ok"),
        (F.col("email").isNotNull() & F.col("full_name").isNotNull()).alias("not_null_ok"))


def id_counters(tables: dict[str, DataFrame], model: str) -> dict[str, int]:
    """The next free id of each table: one above every id in use. Hotel stays and
    payments share one counter; every other table counts on its own."""
    tops = {spec.name: int(tables[spec.name].agg(F.max(spec.key)).first()[0] or 0) + 1 for spec in MODELS[model]}
    if model == "htl":
        shared = max(tops["htl_bookings"], tops["htl_payments"])
        tops["htl_bookings"] = tops["htl_payments"] = shared
    return tops


def publish_snapshot(spark: SparkSession, path: str, model: str = "svc", out: str | None = None) -> DataFrame:
    """Write every table of ``model`` as one new snapshot with its id counter and
    return the row count of each table as read back from the snapshot."""
    tables = load_tables(spark, path, model)
    snapshot = publish(spark, tables, out or output_root(spark), model, next_id=id_counters(tables, model))
    counts = [(name, spark.read.parquet(f"{snapshot}/{name}").count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count long")
