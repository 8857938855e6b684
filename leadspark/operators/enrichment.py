"""Enrichment settlement: provider order, input checks, estimates, the
waterfall pick, credit accounting and job roll-ups.

Attempts are data here: every (record, field, provider) attempt is a row,
evaluated in parallel rather than walked one by one.  The provider catalogue
is a fixed, small dimension (a handful of rows), which Spark broadcasts by its size; every
other join lets adaptive execution pick the strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object, json_path, string_value, value_kind
from leadspark.operators.events import first_attempts, first_per_key

WATERFALL_CONFIG = "map<string,struct<providers:array<string>>>"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
# Input rules per provider: which providers need a well-formed email, and
# which need the name-and-domain keys (in the order they are reported).
EMAIL_RULE_PROVIDERS = ("leadforge", "corpsignal", "dialbook", "oldfinder")
NAME_RULE_PROVIDERS = ("mailprobe",)
NAME_RULE_KEYS = ("domain", "first_name", "last_name")
BATCH_SIZE = 1000


def _catalogue(providers: DataFrame) -> DataFrame:
    return providers


def default_orders(providers: DataFrame) -> DataFrame:
    """(field, providers): active providers supporting the field, by registry order."""
    p = providers.where(F.col("is_active")).select(
        F.explode(F.array_distinct("supported_fields")).alias("field"), "registry_order", "provider_slug"
    )
    g = p.groupBy("field").agg(F.array_sort(F.collect_list(F.struct("registry_order", "provider_slug"))).alias("_o"))
    return g.select("field", F.transform("_o", lambda x: x["provider_slug"]).alias("default_providers"))


def job_fields(jobs: DataFrame) -> DataFrame:
    """One row per (job, distinct requested field), with the parsed config."""
    cfg = F.from_json("waterfall_config", WATERFALL_CONFIG)
    return jobs.select(
        "job_id", "workspace_id", "total_records", "status", cfg.alias("_cfg"),
        F.explode(F.array_distinct("requested_fields")).alias("field"),
    )


def field_provider_map(jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Ordered providers per (job, field): the configured list when the
    config has the field, else the default order."""
    jf = job_fields(jobs)
    d = default_orders(providers)
    j = jf.join(d, "field", "left")
    entry = F.when(F.col("_cfg").isNotNull(), F.try_element_at(F.col("_cfg"), F.col("field")))
    configured = entry.isNotNull()
    order = F.when(configured, F.coalesce(entry.getField("providers"), F.array().cast("array<string>"))).otherwise(
        F.coalesce(F.col("default_providers"), F.array().cast("array<string>"))
    )
    return j.select(
        "job_id", "workspace_id", "total_records", "status", "field",
        order.alias("providers"),
        configured.alias("configured"),
    ).select(
        "*",
        F.try_element_at("providers", F.lit(1)).alias("first_provider"),
        F.size("providers").cast("int").alias("provider_count"),
    )


def input_records(records: DataFrame) -> DataFrame:
    """(job_id, record_index, input_data) from each record's earliest attempt."""
    r = records.select("job_id", "record_index", "input_data", "created_at", "record_id")
    r = r.withColumn("_k", F.concat_ws(":", "job_id", F.col("record_index").cast("string")))
    return first_per_key(r, "_k", ["created_at", "record_id"]).drop("_k", "created_at", "record_id")


def _string_key(v: Column, key: str) -> Column:
    return F.coalesce(value_kind(v, key) == "STRING", F.lit(False))


def job_input_validation(records: DataFrame, jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Violations of the first provider's input rules, per record and field."""
    fields = field_provider_map(jobs, providers).where(
        F.col("first_provider").isin(*EMAIL_RULE_PROVIDERS, *NAME_RULE_PROVIDERS)
    ).select("job_id", "field", F.col("first_provider").alias("provider"))
    inputs = input_records(records)
    j = inputs.join(fields, "job_id", "inner")
    v = F.try_parse_json(F.col("input_data"))
    obj = is_json_object(F.col("input_data"))
    email = F.when(_string_key(v, "email"), F.try_variant_get(v, json_path("email"), "string"))
    email_ok = F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))
    missing = None
    for key in NAME_RULE_KEYS:
        cond = ~_string_key(v, key)
        missing = F.when(cond, F.lit(f"missing {key}")) if missing is None else missing.when(cond, F.lit(f"missing {key}"))
    is_email_rule = F.col("provider").isin(*EMAIL_RULE_PROVIDERS)
    reason = (
        F.when(~obj, F.lit("bad input"))
        .when(is_email_rule, F.when(~email_ok, F.lit("invalid email")))
        .otherwise(missing)
    )
    return j.select("job_id", F.col("record_index").cast("int"), "field", "provider", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def job_credit_estimate(jobs: DataFrame, providers: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Estimated credits per job and whether the workspace balance covers them."""
    jf = job_fields(jobs)
    cat = providers.select("provider_slug", "credit_cost", "is_active", "supported_fields")
    cheapest = (
        cat.where(F.col("is_active"))
        .select(F.explode(F.array_distinct("supported_fields")).alias("field"), "credit_cost")
        .groupBy("field")
        .agg(F.min("credit_cost").alias("cheapest"))
    )
    entry = F.when(F.col("_cfg").isNotNull(), F.try_element_at(F.col("_cfg"), F.col("field")))
    x = jf.select(
        "job_id", "workspace_id", "total_records", "field",
        entry.isNotNull().alias("configured"),
        F.try_element_at(entry.getField("providers"), F.lit(1)).alias("first_listed"),
    )
    costs = cat.select(F.col("provider_slug").alias("first_listed"), F.col("credit_cost").alias("listed_cost"))
    x = x.join(costs, "first_listed", "left").join(cheapest, "field", "left")
    x = x.select(
        "job_id",
        F.when(F.col("configured"), F.col("listed_cost")).otherwise(F.coalesce("cheapest", F.lit(0))).alias("cost"),
        (F.col("configured") & F.col("listed_cost").isNull()).alias("bad"),
    )
    per_job = x.groupBy("job_id").agg(F.sum("cost").cast("long").alias("field_cost"), F.bool_or("bad").alias("invalid"))
    j = jobs.select("job_id", "workspace_id", "total_records").join(per_job, "job_id", "left")
    invalid = F.coalesce(F.col("invalid"), F.lit(False))
    est = F.when(~invalid, F.col("total_records").cast("long") * F.coalesce(F.col("field_cost"), F.lit(0)))
    w = workspaces.select("workspace_id", F.col("credit_balance").alias("balance"))
    out = j.select("job_id", "workspace_id", est.alias("estimated_credits"), invalid.alias("invalid")).join(w, "workspace_id", "left")
    return out.select(
        "job_id", "workspace_id", "estimated_credits", "invalid", "balance",
        F.coalesce(F.col("balance") >= F.col("estimated_credits"), F.lit(False)).alias("affordable"),
    )


def record_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch number and offset of every processed (job, record index)."""
    r = records.select("job_id", F.col("record_index").cast("int")).distinct()
    batch = F.floor(F.col("record_index") / batch_size).cast("int")
    return r.select("job_id", "record_index", batch.alias("batch_no"), (F.col("record_index") - batch * batch_size).cast("int").alias("batch_offset"))


def attempt_field(c: Column) -> Column:
    """The field part of an idempotency key job:index:field:provider."""
    return F.try_element_at(F.split(c, ":"), F.lit(3))


def is_complete(status: Column, output: Column, field: Column) -> Column:
    """Success with an output object whose value under ``field`` is present
    and not null, '' or {}.  The key differs per row, so the object is read
    as map<string,variant> and the value's JSON type is inspected."""
    value = F.when(is_json_object(output), F.from_json(output, "map<string,variant>"))
    value = F.try_element_at(value, field)
    kind = F.schema_of_variant(value)
    empty = (kind == "VOID") | (kind == "OBJECT<>") | ((kind == "STRING") & (F.to_json(value) == '""'))
    return F.coalesce((status == "success") & kind.isNotNull() & ~empty, F.lit(False))


def idempotent_attempts(records: DataFrame) -> DataFrame:
    """Winner per idempotency key, the number of replays and completeness."""
    g = records.groupBy("idempotency_key").agg(
        F.min(F.struct("created_at", "record_id", "status", "output_data")).alias("w"),
        F.count_distinct("record_id").alias("_ids"),
    )
    return g.select(
        "idempotency_key",
        F.col("w.record_id").alias("record_id"),
        F.col("w.status").alias("status"),
        (F.col("_ids") - 1).cast("long").alias("replays"),
        ((F.col("w.status") == "success") & is_json_object(F.col("w.output_data"))).alias("complete"),
    )


def scored_attempts(records: DataFrame) -> DataFrame:
    """First attempts with their field and completeness."""
    a = first_attempts(records)
    f = attempt_field(F.col("idempotency_key"))
    return a.withColumn("field", f).withColumn("complete", is_complete(F.col("status"), F.col("output_data"), f))


def attempt_accounting(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Credits debited and refunded per attempt under the charging rules."""
    a = scored_attempts(records)
    cost_tab = _catalogue(providers.select("provider_slug", F.col("credit_cost").alias("_cost")))
    j = a.join(cost_tab, "provider_slug", "left")
    cost = F.coalesce(F.col("_cost"), F.lit(0))
    debited = F.when(F.col("status").isin("success", "failed"), cost).otherwise(F.lit(0)).cast("int")
    refunded = F.when(F.col("status") == "failed", cost).otherwise(F.lit(0)).cast("int")
    return j.select(
        "record_id", "status", "complete", debited.alias("debited"), refunded.alias("refunded"),
        (debited - refunded).cast("int").alias("net"), F.col("credits_consumed").cast("int").alias("stored"),
        ((debited - refunded) != F.col("credits_consumed")).alias("mismatch"),
    )


def waterfall_pick(records: DataFrame, jobs: DataFrame, providers: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Winner per processed record and requested field.

    After idempotency deduplication a record has at most one attempt per field
    and provider, so collecting its attempts is bounded by the catalogue.  They
    are grouped once per record, and each requested field picks its own.
    """
    a = attempts if attempts is not None else scored_attempts(records)
    processed = a.groupBy("job_id", "record_index").agg(
        F.collect_list(F.struct("field", "provider_slug", "complete", "credits_consumed")).alias("tries")
    )
    fmap = field_provider_map(jobs, providers).select("job_id", "field", "providers")
    j = processed.join(fmap, "job_id", "inner")
    tries = F.filter("tries", lambda t: (t["field"] == F.col("field")) & F.col("record_index").isNotNull())
    positioned = F.transform(
        tries,
        lambda t: F.struct(
            F.array_position(F.col("providers"), t["provider_slug"]).cast("int").alias("pos"),
            t["complete"].alias("complete"),
            t["credits_consumed"].alias("credits"),
        ),
    )
    j = j.select("job_id", "record_index", "field", "providers", positioned.alias("tries"))
    winner_pos = F.array_min(F.transform(F.filter("tries", lambda t: t["complete"] & (t["pos"] > 0)), lambda t: t["pos"]))
    j = j.withColumn("winner_pos", winner_pos)
    used = F.when(
        F.col("winner_pos").isNull(), F.size("tries")
    ).otherwise(F.size(F.filter("tries", lambda t: (t["pos"] > 0) & (t["pos"] <= F.col("winner_pos")))))
    won_credits = F.aggregate(
        F.filter("tries", lambda t: t["pos"] == F.col("winner_pos")), F.lit(0).cast("long"), lambda acc, t: acc + t["credits"]
    )
    return j.select(
        "job_id",
        F.col("record_index").cast("int"),
        "field",
        F.when(F.col("winner_pos").isNotNull(), F.element_at("providers", F.col("winner_pos"))).alias("winner"),
        F.col("winner_pos").cast("int"),
        used.cast("long").alias("attempts_used"),
        F.col("winner_pos").isNotNull().alias("enriched"),
        F.when(F.col("winner_pos").isNotNull(), won_credits).otherwise(F.lit(0).cast("long")).alias("credits_won"),
    )


LEAD_INPUTS = {"first_name": "first_name", "last_name": "last_name", "company": "company", "domain": "domain", "email": "input_email"}
LEAD_FIELDS = ("email", "phone", "company_info", "job_title", "social_profiles")


def enriched_lead_list(records: DataFrame, jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """The finished leads: one row per processed record of a known job, with
    the record's own input and, per field, the value its winner found (strings
    as they are, other values as JSON text)."""
    a = scored_attempts(records)
    picked = waterfall_pick(records, jobs, providers, attempts=a).where(F.col("enriched"))
    value = F.try_element_at(F.from_json("output_data", "map<string,variant>"), F.col("field"))
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))
    found = a.where(F.col("complete")).select("job_id", "record_index", "field", F.col("provider_slug").alias("winner"), text.alias("value"))
    won = picked.select("job_id", "record_index", "field", "winner").join(found, ["job_id", "record_index", "field", "winner"])
    wide = won.groupBy("job_id", "record_index").agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in LEAD_FIELDS])
    given = input_records(records)
    v = F.when(is_json_object(F.col("input_data")), F.try_parse_json("input_data"))
    given = given.select("job_id", "record_index", *[string_value(v, k).alias(name) for k, name in LEAD_INPUTS.items()])
    leads = given.join(jobs.select("job_id", "workspace_id"), "job_id").join(wide, ["job_id", "record_index"], "left")
    filled = sum((F.when(F.col(f).isNotNull(), 1).otherwise(0) for f in LEAD_FIELDS), F.lit(0))
    return leads.select(
        "job_id", F.col("record_index").cast("int"), "workspace_id", *LEAD_INPUTS.values(), *LEAD_FIELDS, filled.cast("int").alias("fields_found")
    )


def enrichment_job_rollup(records: DataFrame, jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Per job: completed and failed records, final status, credits of winners and of all attempts."""
    a = scored_attempts(records)
    picks = waterfall_pick(records, jobs, providers, attempts=a)
    per_record = picks.groupBy("job_id", "record_index").agg(
        F.bool_and("enriched").alias("done"), F.sum("credits_won").alias("won")
    )
    per_job = per_record.groupBy("job_id").agg(
        F.count_if(F.col("done")).cast("long").alias("completed_records"),
        F.count_if(~F.col("done")).cast("long").alias("failed_records"),
        F.sum("won").cast("long").alias("credits_won"),
    )
    charged = a.groupBy("job_id").agg(F.sum("credits_consumed").cast("long").alias("credits_charged"), F.count(F.lit(1)).alias("_n"))
    j = jobs.select("job_id", "workspace_id", "status", "total_records").join(per_job, "job_id", "left").join(charged, "job_id", "left")
    comp = F.coalesce(F.col("completed_records"), F.lit(0)).cast("long")
    fail = F.coalesce(F.col("failed_records"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("status") == "cancelled", F.lit("cancelled"))
        .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("pending"))
        .when((fail == 0) & (comp == F.col("total_records")), F.lit("completed"))
        .when(comp == 0, F.lit("failed"))
        .otherwise(F.lit("partially_completed"))
    )
    return j.select(
        "job_id", "workspace_id", comp.alias("completed_records"), fail.alias("failed_records"), status.alias("status"),
        F.coalesce(F.col("credits_won"), F.lit(0)).cast("long").alias("credits_won"),
        F.coalesce(F.col("credits_charged"), F.lit(0)).cast("long").alias("credits_charged"),
        "total_records",
    )


def enrichment_job_summary(rollup: DataFrame) -> DataFrame:
    """Per workspace: jobs, planned and enriched records, credits of finished jobs, success ratio."""
    finished = F.col("status").isin("completed", "failed", "partially_completed", "cancelled")
    g = rollup.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("total_records").cast("long").alias("total_records"),
        F.sum("completed_records").cast("long").alias("enriched_records"),
        F.coalesce(F.sum(F.when(finished, F.col("credits_won"))), F.lit(0)).cast("long").alias("credits"),
    )
    return g.select(
        "*",
        F.when(F.col("total_records") == 0, F.lit(0.0)).otherwise(F.col("enriched_records") / F.col("total_records")).alias("success_ratio"),
    )


def enrichment_job_settlement(records: DataFrame, jobs: DataFrame, providers: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per job: estimate, input violations and roll-up, computed without writing tables (see settle)."""
    est = job_credit_estimate(jobs, providers, workspaces).select("job_id", "estimated_credits")
    bad = job_input_validation(records, jobs, providers).groupBy("job_id").agg(F.count(F.lit(1)).alias("invalid_inputs"))
    roll = enrichment_job_rollup(records, jobs, providers)
    j = roll.join(est, "job_id", "left").join(bad, "job_id", "left")
    return j.select(
        "job_id", "workspace_id", "estimated_credits",
        F.coalesce(F.col("invalid_inputs"), F.lit(0)).cast("long").alias("invalid_inputs"),
        "completed_records", "failed_records", "status", "credits_won", "credits_charged",
    )


def settle(spark, records: DataFrame, jobs: DataFrame, providers: DataFrame, workspaces: DataFrame, out: str) -> DataFrame:
    """The whole settlement as a pipeline of written tables under ``out``:

    * ``validation`` - input violations per (job, record, field);
    * ``attempts``   - one attempt per idempotency key, with its field,
      completeness and accounting (debited, refunded, net);
    * ``winners``    - waterfall winner per processed record and field;
    * ``jobs``       - job status, counters, credits and estimate;
    * ``events``     - enrichment events, partitioned by month.

    The deduplicated attempts are written once and read back, which cuts
    the lineage (a lost executor re-reads the table instead of recomputing
    the deduplication) and lets the later steps share them.
    """
    from leadspark.operators.events import enrichment_events, write_event_table
    from leadspark.sources.sinks import write_table

    write_table(job_input_validation(records, jobs, providers), f"{out}/validation")
    cost = _catalogue(providers.select("provider_slug", F.col("credit_cost").alias("_cost")))
    scored = scored_attempts(records).join(cost, "provider_slug", "left")
    c = F.coalesce(F.col("_cost"), F.lit(0))
    scored = scored.withColumn("debited", F.when(F.col("status").isin("success", "failed"), c).otherwise(0)).withColumn(
        "refunded", F.when(F.col("status") == "failed", c).otherwise(0)
    ).withColumn("net", F.col("debited") - F.col("refunded")).drop("_cost")
    write_table(scored, f"{out}/attempts")
    attempts = spark.read.parquet(f"{out}/attempts")
    picks = waterfall_pick(records, jobs, providers, attempts=attempts)
    write_table(picks, f"{out}/winners")
    winners = spark.read.parquet(f"{out}/winners")
    per_record = winners.groupBy("job_id", "record_index").agg(F.bool_and("enriched").alias("done"), F.sum("credits_won").alias("won"))
    per_job = per_record.groupBy("job_id").agg(
        F.count_if(F.col("done")).cast("long").alias("completed_records"),
        F.count_if(~F.col("done")).cast("long").alias("failed_records"),
        F.sum("won").cast("long").alias("credits_won"),
    )
    charged = attempts.groupBy("job_id").agg(F.sum("credits_consumed").cast("long").alias("credits_charged"), F.count(F.lit(1)).alias("_n"))
    est = job_credit_estimate(jobs, providers, workspaces).select("job_id", "estimated_credits")
    bad = spark.read.parquet(f"{out}/validation").groupBy("job_id").agg(F.count(F.lit(1)).alias("invalid_inputs"))
    j = jobs.select("job_id", "workspace_id", "status", "total_records").join(per_job, "job_id", "left").join(charged, "job_id", "left")
    comp = F.coalesce(F.col("completed_records"), F.lit(0)).cast("long")
    fail = F.coalesce(F.col("failed_records"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("status") == "cancelled", F.lit("cancelled"))
        .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("pending"))
        .when((fail == 0) & (comp == F.col("total_records")), F.lit("completed"))
        .when(comp == 0, F.lit("failed"))
        .otherwise(F.lit("partially_completed"))
    )
    table = j.join(est, "job_id", "left").join(bad, "job_id", "left").select(
        "job_id", "workspace_id", "estimated_credits",
        F.coalesce(F.col("invalid_inputs"), F.lit(0)).cast("long").alias("invalid_inputs"),
        comp.alias("completed_records"), fail.alias("failed_records"), status.alias("status"),
        F.coalesce(F.col("credits_won"), F.lit(0)).cast("long").alias("credits_won"),
        F.coalesce(F.col("credits_charged"), F.lit(0)).cast("long").alias("credits_charged"),
    )
    write_table(table, f"{out}/jobs")
    write_event_table(enrichment_events(records, jobs, attempts=attempts), f"{out}/events", mode="overwrite")
    return spark.read.parquet(f"{out}/jobs")
