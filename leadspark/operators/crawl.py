"""Crawl policy checks of scrape tasks: the robots file and the policy that
were in force for the task's domain when it ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.urls import URL_PARTS, normalize_url

#: Domain name of the policy for domains without one of their own.
DEFAULT_DOMAIN = "default"
SETTINGS = ("tokens_per_interval", "interval_seconds", "min_delay_ms", "max_delay_ms", "hours_start", "hours_end", "respect_robots")


def usable_policies(rules: DataFrame) -> DataFrame:
    """Policy rows with possible settings; the others never take effect."""
    hours = [F.col(c).isNull() | F.col(c).between(0, 23) for c in ("hours_start", "hours_end")]
    return rules.where((F.col("tokens_per_interval") >= 1) & (F.col("interval_seconds") >= 1) & hours[0] & hours[1])


def history(rows: DataFrame, *columns: str) -> Column:
    """The rows' columns in order of taking effect, for an aggregation."""
    return F.array_sort(F.collect_list(F.struct("valid_from", "rule_id", *columns)))


def in_force(timeline: Column, at: Column) -> Column:
    """The last entry of a timeline that took effect by ``at`` (null before the first)."""
    return F.try_element_at(F.filter(timeline, lambda r: r["valid_from"] <= at), F.lit(-1))


def in_hours(hour: Column, start: Column, end: Column) -> Column:
    """[start, end) in UTC hours, wrapping midnight; no window = always."""
    return F.when(start.isNull() | end.isNull(), F.lit(True)).when(start <= end, (hour >= start) & (hour < end)).otherwise(
        (hour >= start) | (hour < end)
    )


def robots_allow(robots: Column, path: Column) -> Column:
    """The verdict of a robots file: the longest matching path decides, and of
    equally long ones the allowing one.  An empty path matches nothing.  A
    missing file (4xx) allows all, a failing server (5xx) nothing."""
    matching = F.filter(robots["rules"], lambda r: (F.length(r["path"]) > 0) & path.startswith(r["path"]))
    best = F.array_max(F.transform(matching, lambda r: F.struct(F.length(r["path"]).alias("length"), r["allow"].alias("allow"))))
    return F.when(robots["http_status"] >= 500, F.lit(False)).otherwise(F.coalesce(best["allow"], F.lit(True)))


def crawl_policy_check(tasks: DataFrame, rules: DataFrame) -> DataFrame:
    """Per task: robots verdict, allowed-hours verdict and rate settings at the
    time it started (or was created).  Domains without a usable policy by then
    follow the default one; without that, nothing limits them but robots files.

    A domain's rules are few, so they travel as one row per domain and a task
    meets exactly one row."""
    policies = usable_policies(rules).groupBy("domain").agg(history(rules, *SETTINGS).alias("policies"))
    files = rules.where(F.col("http_status").isNotNull()).groupBy("domain").agg(history(rules, "http_status", "rules").alias("files"))
    default = policies.where(F.col("domain") == DEFAULT_DOMAIN).agg(F.first("policies").alias("defaults"))
    t = tasks.select("task_id", F.col("target_domain").alias("domain"), "target_url", F.coalesce("started_at", "created_at").alias("at"))
    path = F.regexp_extract(normalize_url(F.col("target_url")), URL_PARTS, 3)
    t = t.withColumn("path", F.when(path == "", F.lit("/")).otherwise(path))
    t = t.join(policies, "domain", "left").join(files, "domain", "left").crossJoin(default)
    policy = F.coalesce(in_force(F.col("policies"), F.col("at")), in_force(F.col("defaults"), F.col("at")))
    t = t.select("task_id", "domain", "path", "at", policy.alias("policy"), in_force(F.col("files"), F.col("at")).alias("robots"))
    ignored = F.coalesce(~F.col("policy.respect_robots"), F.lit(False))
    robots_ok = ignored | F.col("robots").isNull() | robots_allow(F.col("robots"), F.col("path"))
    hours_ok = in_hours(F.hour("at"), F.col("policy.hours_start"), F.col("policy.hours_end"))
    return t.select(
        "task_id", "domain", "path", robots_ok.alias("robots_allowed"), hours_ok.alias("within_hours"),
        "policy.tokens_per_interval", "policy.interval_seconds", "policy.min_delay_ms", "policy.max_delay_ms", (robots_ok & hours_ok).alias("allowed"),
    )
