"""Request-limit and login-lockout replays as streams with per-key state.

The stream of request-log rows is grouped by address (or account) with
``applyInPandasWithState``: each micro-batch's rows of a key are sorted by
(time, id) and folded with the same fold as the batch replay, starting from
the key's stored state; the fold's state (accepted timestamps inside the
window, or recent failures and the lock time) is written back to Spark's
state store, so a restart from the checkpoint resumes with it.  Rows must
arrive in time order across micro-batches, as a request log does.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from leadspark.operators import replays as RP
from leadspark.streaming.sources import run_available, stream_table

STATE_SCHEMA = T.StructType([T.StructField("fold", T.StringType())])

KINDS = {
    "rate_limit": ("client_ip", RP.rate_limit_input, RP.RateLimitFold, RP.RATE_LIMIT_SCHEMA),
    "lockout": ("account_email", RP.lockout_input, RP.LockoutFold, RP.LOCKOUT_SCHEMA),
}


def _handler(fold_cls, schema: T.StructType, order: list[str]):
    names = schema.names

    def handle(key, batches, state):
        fold = fold_cls.load(state.get[0]) if state.exists else fold_cls()
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        out = [fold.step(row) for row in pdf.itertuples(index=False)]
        state.update((fold.dump(),))
        yield pd.DataFrame(out, columns=names)

    return handle


def start_replay_stream(spark: SparkSession, folder: str, out: str, kind: str, max_files_per_trigger: int | None = None):
    """Run a request-log replay as a stream over everything available, then stop."""
    key, prepare, fold_cls, schema = KINDS[kind]
    rows = prepare(stream_table(spark, folder, "api_requests", max_files_per_trigger))
    g = rows.groupBy(key).applyInPandasWithState(
        _handler(fold_cls, schema, ["t", "request_id"]), schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = g.writeStream.format("parquet").option("path", os.path.join(out, "data")).outputMode("append")
    return run_available(writer, os.path.join(out, "_checkpoint"))


def replay_results(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Rows emitted by a replay stream."""
    return spark.read.schema(KINDS[kind][3]).parquet(os.path.join(out, "data"))
