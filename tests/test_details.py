"""Detail tables against independent SQL, their sums, and the nested export."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from hearthbook.jobs import hotel, quality, service
from hearthbook.operators.ranking import rank_within
from hearthbook.plans import details
from hearthbook.plans import details_sql as q
from hearthbook.sources.tables import read_table

CASES = [(service.svc_member_activity_detail, q.MEMBER_ACTIVITY_DETAIL_SQL, ["member_id", "line_no"]),
         (hotel.htl_member_statement, q.MEMBER_STATEMENT_SQL, ["member_id", "line_no"]),
         (quality.protected_parents, q.PROTECTED_PARENTS_SQL, ["parent_table", "parent_id", "child_table"])]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, job, sql, key, folder):
    path = sf001 if folder == "sf0.01" else odd
    assert assert_same_rows(job(spark, path), path, sql, key) > 0


def test_statement_amounts_sum_to_the_totals(spark, odd):
    sums = hotel.htl_member_statement(spark, odd).filter("message is null").groupBy("member_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("paid"))
    totals = hotel.htl_member_statement_totals(spark, odd)
    assert totals.join(sums, "member_id", "left").filter("paid is null or paid != total_paid").count() == 0


def test_statement_of_chosen_guests(spark, odd):
    known = read_table(spark, odd, "htl_members").agg(F.min("member_id")).first()[0]
    rows = hotel.htl_member_statement(spark, odd, member_ids=[known, -5, -5]).collect()
    assert {r.member_id for r in rows} == {known, -5}
    assert [(r.line_no, r.member_name, r.message) for r in rows if r.member_id == -5] == [(1, None, "No such member: -5")]


def test_export_nests_bookings_and_lines(spark, tmp_path):
    day = dt.datetime(2025, 8, 5, 9)
    members = spark.createDataFrame([(1, "Ann \"A\" }", "a@x"), (2, "Bo", "b@x"), (3, "Cy", "c@x")], "member_id long, full_name string, email string")
    bookings = spark.createDataFrame(
        [(10, 1, day, day, "CONFIRMED"), (11, 1, day + dt.timedelta(days=1), day, None), (12, 2, day, day, "CANCELLED")],
        "booking_id long, member_id long, start_time timestamp_ntz, end_time timestamp_ntz, status string")
    items = spark.createDataFrame(
        [(5, 10, "Wash", Decimal(2), Decimal(3), Decimal(50)), (6, 10, "Cut", Decimal(1), Decimal(8), Decimal(0)), (7, 12, "Cut", Decimal(1), Decimal(8), Decimal(0))],
        "booking_item_id long, booking_id long, service_name string, quantity decimal(10,2), unit_price decimal(12,2), discount_pct decimal(5,2)")
    folder = f"{tmp_path}/export"
    details.activity_export(details.member_activity_detail(members, bookings, items)).write.text(folder)
    text = "".join(f.read_text() for f in sorted((tmp_path / "export").glob("part-*")))
    records, at, decoder = [], 0, json.JSONDecoder()
    while at < len(text.rstrip()):
        record, end = decoder.raw_decode(text, at)
        records.append(record)
        at = end + 1
    assert [(r["member_id"], r["full_name"]) for r in records] == [(1, "Ann \"A\" }"), (2, "Bo")]
    assert [[(b["booking_id"], [i["booking_item_id"] for i in b["lines"]]) for b in r["bookings"]] for r in records] == \
        [[(10, [6, 5]), (11, [])], [(12, [7])]]


def test_ranks_within_groups_over_many_partitions(spark):
    # One group holds most rows and spans partitions; NULL is a group of its own.
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 < 8, 1).when(F.col("id") % 10 == 8, F.col("id") % 7).alias("g"))
    got = {}
    for r in rank_within(rows, "g", [F.col("id").desc()], "n", "size").collect():
        got.setdefault(r.g, []).append((r.n, -r.id, r.size))
    for group in got.values():
        group.sort()
        assert [n for n, _, _ in group] == list(range(1, len(group) + 1))
        assert [i for _, i, _ in group] == sorted(i for _, i, _ in group)
        assert {s for _, _, s in group} == {len(group)}
    assert sum(map(len, got.values())) == 5000 and None in got
