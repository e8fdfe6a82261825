"""Data-quality checks against independent SQL, ingest invariants and snapshots."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from hearthbook.jobs import quality as jobs
from hearthbook.plans import quality_sql as q
from hearthbook.sources.schemas import MODELS
from hearthbook.sources.snapshot import latest_snapshot, manifest

CASES = [
    (jobs.svc_row_violations, q.SVC_ROW_VIOLATIONS_SQL, ["table_name", "row_id", "rule"]),
    (jobs.htl_row_violations, q.HTL_ROW_VIOLATIONS_SQL, ["table_name", "row_id", "rule"]),
    (jobs.svc_duplicate_keys, q.SVC_DUPLICATE_KEYS_SQL, ["table_name", "key_name", "key_value"]),
    (jobs.htl_duplicate_keys, q.HTL_DUPLICATE_KEYS_SQL, ["table_name", "key_name", "key_value"]),
    (jobs.svc_orphan_references, q.SVC_ORPHAN_REFERENCES_SQL, ["relation", "child_id"]),
    (jobs.htl_orphan_references, q.HTL_ORPHAN_REFERENCES_SQL, ["relation", "child_id"]),
    (jobs.svc_conform_member_requests, q.CONFORM_MEMBER_REQUESTS_SQL, ["request_seq"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, job, sql, key, folder):
    path = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, path), path, sql, key)


@pytest.mark.parametrize("model", ["svc", "htl"])
def test_ingest_accounts_for_every_row(spark, odd, model, tmp_path):
    job = jobs.svc_ingest_tables if model == "svc" else jobs.htl_ingest_tables
    summary = job(spark, odd, out=str(tmp_path)).collect()
    snap = latest_snapshot(spark, str(tmp_path), f"ingest_{model}")
    for row in summary:
        _, raw = duck_rows(odd, f"SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {row.table_name})) "
                                f"FROM {row.table_name}")
        assert row.rows_read == raw[0][0]
        assert row.rows_read - row.rows_repeated == raw[0][1]
        assert row.rows_clean + row.rows_quarantined + row.rows_repeated == row.rows_read
        clean = spark.read.parquet(f"{snap}/{row.table_name}")
        assert clean.count() == row.rows_clean
        assert clean.count() == clean.distinct().count()
    # A row that breaks a column rule never reaches the clean table.
    violations = (jobs.svc_row_violations if model == "svc" else jobs.htl_row_violations)(spark, odd)
    for table in {r.table_name for r in summary}:
        clean = spark.read.parquet(f"{snap}/{table}")
        key = clean.columns[0]
        bad = violations.filter(F.col("table_name") == table).select(F.col("row_id").alias(key))
        assert clean.join(bad, key, "left_semi").count() == 0


@pytest.mark.parametrize("model", ["svc", "htl"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_quarantines_what_the_checks_find(spark, request, folder, model, tmp_path):
    """Quarantined rows counted from the findings of independent SQL."""
    path = request.getfixturevalue(folder)
    job = jobs.svc_ingest_tables if model == "svc" else jobs.htl_ingest_tables
    got = {r.table_name: r.rows_quarantined for r in job(spark, path, out=str(tmp_path)).collect()}
    rules, keys, orphans = (duck_rows(path, getattr(q, f"{model.upper()}_{name}_SQL"))[1]
                            for name in ("ROW_VIOLATIONS", "DUPLICATE_KEYS", "ORPHAN_REFERENCES"))
    for spec in MODELS[model]:
        broken = {r[1] for r in rules if r[0] == spec.name} | {r[1] for r in orphans if r[0] in {ref[3] for ref in spec.references}}
        double = {(r[1], r[2]) for r in keys if r[0] == spec.name}
        names, rows = duck_rows(path, f"SELECT DISTINCT * FROM {spec.name}")
        bad = [r for r in rows if r[0] in broken or any((c, str(v)) in double for c, v in zip(names, r))]
        assert got[spec.name] == len(bad), spec.name
    if model == "svc":
        snap = latest_snapshot(spark, str(tmp_path), "ingest_svc")
        similar = {r.key_value for r in spark.read.parquet(f"{snap}/similar_svc_members").collect()}
        assert similar <= {value for table, name, value, *_ in keys if name == "email_normalized"} and similar


def test_publish_snapshot_round_trip_and_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = {r.table_name: r.row_count for r in jobs.publish_snapshot(spark, sf0001, "htl", out).collect()}
    snap1 = latest_snapshot(spark, out, "htl")
    second = {r.table_name: r.row_count for r in jobs.publish_snapshot(spark, sf0001, "htl", out).collect()}
    snap2 = latest_snapshot(spark, out, "htl")
    assert first == second and snap1 != snap2
    for name, count in first.items():
        src = spark.read.parquet(f"{sf0001}/{name}.parquet")
        back = spark.read.parquet(f"{snap2}/{name}")
        assert back.count() == count == src.count()
        assert back.schema == src.schema or [f.dataType for f in back.schema] == [f.dataType for f in src.schema]
        assert back.exceptAll(src).count() == 0
    counter = {r.table_name: r.next_id for r in manifest(spark, snap2).collect()}["htl_payments"]
    _, top = duck_rows(sf0001, "SELECT GREATEST((SELECT MAX(booking_id) FROM htl_bookings), "
                               "(SELECT MAX(payment_id) FROM htl_payments))")
    assert counter == top[0][0] + 1

