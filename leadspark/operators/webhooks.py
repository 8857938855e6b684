"""Webhook fan-out and delivery audit."""

from __future__ import annotations

import hashlib
import hmac
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MAX_AGE_S = 300


def webhook_fanout(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One delivery per (event, active subscription of its workspace whose
    event types include the event's type)."""
    s = subscriptions.where(F.col("is_active")).select("subscription_id", "workspace_id", "url", "event_types")
    j = events.join(s, "workspace_id", "inner").where(F.array_contains("event_types", F.col("event_type")))
    return j.select("event_id", "event_type", "workspace_id", "subscription_id", "url")


@pandas_udf(T.StringType())
def hmac_sha256_hex(key: pd.Series, message: pd.Series) -> pd.Series:
    """Hex HMAC-SHA256 of each message under its key (stdlib hmac)."""
    return pd.Series(
        [None if k is None or m is None else hmac.new(k.encode(), m.encode(), hashlib.sha256).hexdigest() for k, m in zip(key, message)]
    )


def webhook_signature_audit(log: DataFrame) -> DataFrame:
    """Check each delivered job notification: its webhook must be known, its
    time stamp a number of seconds within 300 s of its receipt, and its
    signature ``sha256=`` with the keyed hash of ``timestamp.body``."""
    stamp = F.when(F.col("sent_timestamp").rlike("^[0-9]+$"), F.col("sent_timestamp").try_cast("long"))
    apart = F.abs(F.unix_seconds("received_at") - stamp)
    expected = F.concat(F.lit("sha256="), hmac_sha256_hex(F.col("secret_key"), F.concat("sent_timestamp", F.lit("."), "body")))
    d = log.where(F.col("body").isNotNull()).select("*", apart.alias("_apart"), expected.alias("_expected"))
    reason = (
        F.when(F.col("secret_key").isNull(), F.lit("unknown webhook"))
        .when(F.col("_apart").isNull(), F.lit("invalid timestamp"))
        .when(F.col("_apart") > MAX_AGE_S, F.lit("stale timestamp"))
        .when(~F.col("signature").eqNullSafe(F.col("_expected")), F.lit("signature mismatch"))
    )
    return d.select("delivery_id", "webhook_id", "workspace_id", reason.isNull().alias("valid"), reason.alias("reason"))
