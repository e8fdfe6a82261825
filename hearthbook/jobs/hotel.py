"""Hotel-model analytics jobs over the tables stored under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthbook.plans import hotel_analytics as ha
from hearthbook.sources.tables import read_table


def _t(spark: SparkSession, path: str, *names: str):
    return tuple(read_table(spark, path, f"htl_{n}") for n in names)


def htl_member_ltv(spark: SparkSession, path: str) -> DataFrame:
    return ha.member_ltv(*_t(spark, path, "members", "bookings", "payments"))


def htl_top_members(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return ha.top_members(*_t(spark, path, "members", "bookings", "payments"), k=k)


def htl_room_type_outlook(spark: SparkSession, path: str, as_of: str = ha.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return ha.room_type_outlook(*_t(spark, path, "rooms", "bookings", "payments"), as_of=as_of, days=days)


def htl_room_type_outlook_once(spark: SparkSession, path: str, as_of: str = ha.DEFAULT_AS_OF,
                               days: int = 30) -> DataFrame:
    return ha.room_type_outlook(*_t(spark, path, "rooms", "bookings", "payments"), as_of=as_of, days=days,
                                count_stays_once=True)


def htl_occupancy_outlook(spark: SparkSession, path: str, as_of: str = ha.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return ha.occupancy_outlook(*_t(spark, path, "rooms", "bookings", "payments"), as_of=as_of, days=days)


def htl_member_statement_totals(spark: SparkSession, path: str) -> DataFrame:
    return ha.member_statement_totals(*_t(spark, path, "members", "bookings", "payments"))


def htl_room_nights(spark: SparkSession, path: str, start: str = "2025-09-01 00:00:00",
                    end: str = "2025-09-30 00:00:00") -> DataFrame:
    return ha.room_nights(*_t(spark, path, "rooms", "bookings"), start=start, end=end)


def htl_type_occupancy(spark: SparkSession, path: str, start: str = "2025-09-01 00:00:00",
                       end: str = "2025-09-30 00:00:00") -> DataFrame:
    return ha.type_occupancy(*_t(spark, path, "rooms", "bookings"), start=start, end=end)


def htl_daily_occupancy(spark: SparkSession, path: str, start: str = "2025-09-01", end: str = "2025-12-01") -> DataFrame:
    return ha.daily_occupancy(*_t(spark, path, "rooms", "bookings"), start=start, end=end)


def htl_booking_paid_totals(spark: SparkSession, path: str) -> DataFrame:
    return ha.booking_paid_totals(*_t(spark, path, "bookings", "payments"))


def htl_payments_by_method_month(spark: SparkSession, path: str) -> DataFrame:
    return ha.payments_by_method_month(*_t(spark, path, "payments", "bookings"))


def htl_stay_length_histogram(spark: SparkSession, path: str) -> DataFrame:
    return ha.stay_length_histogram(*_t(spark, path, "bookings", "rooms"))


def htl_member_ltv_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return ha.member_ltv_quantiles(*_t(spark, path, "members", "bookings", "payments"))


def htl_capacity_violations(spark: SparkSession, path: str) -> DataFrame:
    return ha.capacity_violations(*_t(spark, path, "bookings", "rooms"))


def htl_room_availability(spark: SparkSession, path: str) -> DataFrame:
    return ha.room_availability(*_t(spark, path, "booking_requests", "bookings"))


def htl_room_overlap_pairs(spark: SparkSession, path: str) -> DataFrame:
    return ha.room_overlap_pairs(*_t(spark, path, "bookings"))


def htl_statement_lines(spark: SparkSession, path: str) -> DataFrame:
    from hearthbook.plans.reports import statement_lines

    return statement_lines(*_t(spark, path, "members", "bookings", "payments"))


def htl_member_statement(spark: SparkSession, path: str, member_ids: list[int] | None = None) -> DataFrame:
    from hearthbook.plans.details import member_statement

    return member_statement(*_t(spark, path, "members", "bookings", "payments"), member_ids=member_ids)


def htl_occupancy_report_lines(spark: SparkSession, path: str, start: str = "2025-09-01 00:00:00",
                               end: str = "2025-09-30 00:00:00") -> DataFrame:
    from hearthbook.plans.reports import occupancy_report_lines

    return occupancy_report_lines(*_t(spark, path, "rooms", "bookings"), start=start, end=end)


def htl_revpar_monthly(spark: SparkSession, path: str) -> DataFrame:
    from hearthbook.plans.planning import revpar_monthly

    return revpar_monthly(*_t(spark, path, "rooms", "bookings", "payments"))


def htl_arrivals_forecast(spark: SparkSession, path: str, cutoff: str = "2025-06-03 00:00:00", days: int = 90) -> DataFrame:
    from hearthbook.plans.planning import arrivals_forecast

    return arrivals_forecast(*_t(spark, path, "rooms", "bookings"), cutoff=cutoff, days=days)


def htl_cancellation_risk(spark: SparkSession, path: str, as_of: str = ha.DEFAULT_AS_OF) -> DataFrame:
    from hearthbook.plans.risk import cancellation_risk

    return cancellation_risk(*_t(spark, path, "members", "rooms", "bookings", "payments"), as_of=as_of)
