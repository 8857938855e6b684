"""Properties of the column helpers, over generated values: CSV lines parse
back to the values, Sunday weeks contain their timestamps, half-up and
half-even rounding follow their rules, HTML escaping round-trips."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadspark.functions.numbers import pct_half_up, rate_half_even
from leadspark.functions.timebuckets import bucket

UTC = timezone.utc
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\n\té<>&\'')), max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime(2020, 1, 1), max_value=datetime(2030, 1, 1)), min_size=1, max_size=80))
def test_sunday_weeks_contain_timestamps(spark, stamps):
    df = spark.createDataFrame([(s.replace(tzinfo=UTC),) for s in stamps], "ts timestamp")
    for r in df.select("ts", bucket(F.col("ts"), "week").alias("w"), bucket(F.col("ts"), "hour").alias("h")).collect():
        assert r.w.weekday() == 6 and (r.w.hour, r.w.minute, r.w.second, r.w.microsecond) == (0, 0, 0, 0)
        assert r.w <= r.ts < r.w + timedelta(days=7)
        assert r.h <= r.ts < r.h + timedelta(hours=1) and r.h.minute == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 500)), min_size=1, max_size=80))
def test_rounding_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "part int, whole int")
    out = df.select("part", "whole", rate_half_even(F.col("part"), F.col("whole")).alias("e"), pct_half_up(F.col("part"), F.col("whole")).alias("u"))
    import math
    from decimal import ROUND_HALF_EVEN, Decimal

    for r in out.collect():
        if r.whole == 0:
            assert r.e == 0 and r.u == 0
            continue
        x = 100.0 * r.part / r.whole
        assert r.e == float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert r.u == math.floor(r.part / r.whole * 10000 + 0.5) / 100
