"""Service-model analytics jobs over the tables stored under a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hearthbook.plans import service_analytics as sa
from hearthbook.session import output_root
from hearthbook.sources.tables import read_table


def _tables(spark: SparkSession, path: str):
    return (read_table(spark, path, "svc_members"), read_table(spark, path, "svc_bookings"),
            read_table(spark, path, "svc_booking_items"))


def svc_booking_overview(spark: SparkSession, path: str) -> DataFrame:
    return sa.booking_overview(*_tables(spark, path))


def svc_member_value(spark: SparkSession, path: str) -> DataFrame:
    return sa.member_value(*_tables(spark, path))


def svc_revenue_by_segment(spark: SparkSession, path: str, as_of: str = sa.DEFAULT_AS_OF) -> DataFrame:
    return sa.revenue_by_segment(*_tables(spark, path), as_of=as_of)


def svc_upcoming_daily(spark: SparkSession, path: str, as_of: str = sa.DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    return sa.upcoming_daily(*_tables(spark, path), as_of=as_of, days=days)


def svc_member_activity_summary(spark: SparkSession, path: str, start: str = "2025-08-02 00:00:00",
                                end: str = "2025-09-02 00:00:00") -> DataFrame:
    return sa.member_activity_summary(*_tables(spark, path), start=start, end=end)


def svc_monthly_revenue(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    return sa.monthly_revenue(*_tables(spark, path), year=year)


def svc_monthly_top_members(spark: SparkSession, path: str, year: int | None = None, k: int = 5) -> DataFrame:
    return sa.monthly_top_members(*_tables(spark, path), year=year, k=k)


def svc_service_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sa.service_revenue(*_tables(spark, path))


def svc_cancellation_rates(spark: SparkSession, path: str) -> DataFrame:
    return sa.cancellation_rates(*_tables(spark, path))


def svc_segment_transitions(spark: SparkSession, path: str, t1: str = "2025-01-01 00:00:00",
                            t2: str = sa.DEFAULT_AS_OF) -> DataFrame:
    return sa.segment_transitions(*_tables(spark, path), t1=t1, t2=t2)


def svc_booking_total_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return sa.booking_total_quantiles(*_tables(spark, path))


def svc_monthly_active_members_approx(spark: SparkSession, path: str) -> DataFrame:
    return sa.monthly_active_members_approx(*_tables(spark, path))


def svc_member_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    from hearthbook.plans.identity import identity_clusters

    return identity_clusters(read_table(spark, path, "svc_members"))


def svc_activity_report_lines(spark: SparkSession, path: str, start: str = "2025-08-02 00:00:00",
                              end: str = "2025-09-02 00:00:00") -> DataFrame:
    from hearthbook.plans.reports import activity_report_lines

    return activity_report_lines(*_tables(spark, path), start=start, end=end)


def svc_member_activity_detail(spark: SparkSession, path: str, start: str = "2025-08-02 00:00:00",
                               end: str = "2025-09-02 00:00:00", out: str | None = None) -> DataFrame:
    """The detail table; it is also exported as nested JSON text to a new folder under
    ``out`` (by default the session's output folder)."""
    from hearthbook.plans.details import ACTIVITY_COLUMNS, activity_export, member_activity_detail

    detail = member_activity_detail(*_tables(spark, path), start=start, end=end).checkpoint()
    activity_export(detail).write.text(f"{out or output_root(spark)}/svc_member_activity-{uuid.uuid4().hex}")
    return detail.select(*ACTIVITY_COLUMNS)


def svc_monthly_report_lines(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    from hearthbook.plans.reports import monthly_report_lines

    return monthly_report_lines(*_tables(spark, path), year=year)


def svc_peak_load(spark: SparkSession, path: str) -> DataFrame:
    from hearthbook.plans.planning import peak_load

    return peak_load(read_table(spark, path, "svc_bookings"))


def svc_cohort_retention(spark: SparkSession, path: str, horizon: int | None = None) -> DataFrame:
    return sa.cohort_retention(read_table(spark, path, "svc_members"), read_table(spark, path, "svc_bookings"),
                               horizon=horizon)
