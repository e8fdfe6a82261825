"""Grouping service member records that likely belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.components import connected_components
from hearthbook.session import ensure_checkpoint_dir

MIN_PHONE_DIGITS = 7


def normalized_email(col: str = "email") -> Column:
    """Email compared trimmed of blanks and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def normalized_phone(col: str = "phone") -> Column:
    """The phone's digits only; NULL when there are fewer than seven."""
    digits = F.regexp_replace(F.col(col), "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def identity_clusters(members: DataFrame) -> DataFrame:
    """Every member with the cluster of records linked to it, transitively, by an
    equal normalized email or phone: ``member_id, cluster_id`` (smallest member id
    of the cluster) and ``cluster_size``.

    Every member is linked to the smallest member id that carries the same value, so a
    value shared by very many records is a star rather than all pairs of those records.
    """
    ensure_checkpoint_dir(members.sparkSession)
    values = (members.select("member_id", F.explode(F.array(F.concat(F.lit("e:"), normalized_email()),
                                                            F.concat(F.lit("p:"), normalized_phone()))).alias("value"))
              .filter("value is not null"))
    # Written out first: the join then shuffles both sides itself and can split a hot value.
    least = values.groupBy("value").agg(F.min("member_id").alias("b"), F.max("member_id").alias("last")).filter("b < last").checkpoint()
    links = values.join(least, "value").select(F.col("member_id").alias("a"), "b")
    found = connected_components(members.select(F.col("member_id").alias("node")), links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(sizes, "component").select(F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size")
