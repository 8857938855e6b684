"""Contacts resolved into people and companies: contacts that share an email
or a phone, directly or through others, form one group with one best record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.contacts import CONTACT_FIELDS
from leadspark.sources.sinks import stored

MIN_PHONE_DIGITS = 7


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (a, b) connects to another
    one: the smallest node it reaches over any number of links.

    Each pass hangs a node's larger neighbours, then its smaller ones, onto
    the smallest of them, until every group is a star around its root.  A pass
    is two groupings; its links are stored, so lineage stays short and neither
    the links nor a group ever sit in one task."""
    edges = stored(links.select("a", "b").where(F.col("a") != F.col("b")), "links")
    seen = None
    while True:
        reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.unionByName(reverse)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = down.where(F.col("a") != F.col("b")).distinct()
        roots = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(roots, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(roots.select("a", F.col("low").alias("b")))
        edges = stored(moved.where(F.col("a") != F.col("b")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def golden_ids(contacts: DataFrame) -> DataFrame:
    """(contact_id, golden_id) for every contact: the smallest contact_id of
    its group.

    Contacts of one workspace are linked by an equal email (trimmed, lower
    case, not empty) or an equal phone (its digits, at least seven).  Each
    shared value links its contacts to the smallest of them, so a value that
    thousands share gives thousands of links, not all pairs."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = F.array(
        F.when(F.length(email) > 0, F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), digits)),
    )
    keys = contacts.select("workspace_id", "contact_id", F.explode(F.array_compact(values)).alias("shared"))
    first = keys.groupBy("workspace_id", "shared").agg(F.min("contact_id").alias("b"), F.count(F.lit(1)).alias("n"))
    links = keys.join(first.where(F.col("n") > 1), ["workspace_id", "shared"]).select(F.col("contact_id").alias("a"), "b")
    groups = linked_groups(links.distinct())
    return contacts.select("contact_id").join(groups, F.col("contact_id") == F.col("node"), "left").select(
        "contact_id", F.coalesce("root", "contact_id").alias("golden_id")
    )


def _newest(field: str) -> Column:
    """The value of ``field`` of the member updated last (ties: smallest id) that has one."""
    ranked = F.struct((-F.unix_micros("updated_at")).alias("age"), F.col("contact_id").alias("id"), F.col(field).alias("value"))
    return F.min(F.when(F.trim(F.col(field)) != "", ranked)).getField("value").alias(field)


def golden_records(contacts: DataFrame, ids: DataFrame) -> DataFrame:
    """One record per group of ``ids`` (from :func:`golden_ids`): its number of
    members and, per field, the newest value that is neither null nor blank."""
    members = contacts.select("contact_id", "workspace_id", "updated_at", *CONTACT_FIELDS).join(ids, "contact_id")
    return members.groupBy("workspace_id", "golden_id").agg(
        F.count(F.lit(1)).alias("members"), *[_newest(f) for f in CONTACT_FIELDS]
    )
