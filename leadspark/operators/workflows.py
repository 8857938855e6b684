"""Stored workflows: versions with a graph of nodes and edges each, checks of
the graphs, and a run of the latest version over its workspace's contacts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.text import ts_iso
from leadspark.operators.contacts import FILTER_FIELDS, TEXT_OPS
from leadspark.sources.sinks import stored

NODE_TYPES = ("data_source", "enrichment_step", "filter", "output")
TIME_FIELDS = ("created_at", "updated_at")
#: Parts into which the contact groups of each workspace are dealt.
SLICES = 32


def workflow_versions(documents: DataFrame) -> DataFrame:
    """One row per saved document and version number (of repeated numbers, the
    largest version_id).  Uploads are among them; they have no graph."""
    row = F.struct("version_id", "workspace_id", "restored_version", "nodes", "edges")
    w = documents.groupBy(F.col("document_id").alias("workflow_id"), "version").agg(F.max_by(row, "version_id").alias("v"))
    return w.select("workflow_id", "version", "v.workspace_id", "v.restored_version", "v.nodes", "v.edges")


def latest_graphs(versions: DataFrame) -> DataFrame:
    """The latest version of each workflow with the graph it stands for.

    A rollback brings back an earlier version, which may be a rollback too.
    Going through a workflow's version numbers once, from the latest down,
    follows the whole chain."""
    steps = F.sort_array(F.collect_list(F.struct("version", "restored_version")), asc=False)
    last = versions.groupBy("workflow_id").agg(F.max("version").alias("latest"), F.max_by("workspace_id", "version").alias("owner"), steps.alias("steps"))
    followed = F.aggregate(
        "steps", F.col("latest"), lambda at, s: F.when(s["version"] == at, F.coalesce(s["restored_version"], at)).otherwise(at)
    )
    last = last.select("workflow_id", "latest", "owner", followed.alias("version"))
    graphs = versions.where(F.col("nodes").isNotNull()).select("workflow_id", "version", "nodes", "edges")
    return last.join(graphs, ["workflow_id", "version"]).select(
        "workflow_id", F.col("latest").alias("version"), F.col("owner").alias("workspace_id"), "nodes", "edges"
    )


def first_nodes(nodes: Column) -> Column:
    """The nodes without those that repeat an earlier node's id."""
    ids = F.transform(nodes, lambda n: n["node_id"])
    return F.filter(nodes, lambda n, i: F.array_position(ids, n["node_id"]) == i + 1)


def graph_report(versions: DataFrame) -> DataFrame:
    """Per workflow version with a graph: its nodes, edges, edges that name no
    node, nodes per type, and whether it is the latest version."""
    latest = versions.groupBy("workflow_id").agg(F.max("version").alias("latest"))
    no_edges = F.array().cast(versions.schema["edges"].dataType)
    g = versions.where(F.col("nodes").isNotNull()).join(latest, "workflow_id").select(
        "workflow_id", "version", "latest", F.col("nodes").alias("n"), F.coalesce("edges", no_edges).alias("e")
    )
    ids = F.transform("n", lambda n: n["node_id"])
    loose = F.filter("e", lambda e: ~F.coalesce(F.array_contains(ids, e["source"]) & F.array_contains(ids, e["target"]), F.lit(False)))

    def of_type(kind: str) -> Column:
        return F.size(F.filter("n", lambda n: n["type"] == kind)).alias(f"{kind}_nodes")

    return g.select(
        "workflow_id", "version", F.size("n").alias("nodes"), F.size("e").alias("edges"), F.size(loose).alias("dangling"),
        *[of_type(kind) for kind in NODE_TYPES], (F.col("version") == F.col("latest")).alias("is_latest"),
    )


def passes(node: Column) -> Column:
    """Whether the contact of the row meets a filter node's field, operator
    and value: text by code point, times by time against an ISO 8601 value
    (UTC).  Null and unreadable values pass none."""
    text = F.lit(None).cast("string")
    time = F.lit(None).cast("timestamp")
    for f in FILTER_FIELDS:
        if f in TIME_FIELDS:
            time = F.when(node["field"] == f, F.col(f)).otherwise(time)
            text = F.when(node["field"] == f, ts_iso(F.col(f))).otherwise(text)
        else:
            text = F.when(node["field"] == f, F.col(f)).otherwise(text)
    value, op = node["value"], node["operator"]
    given = F.try_to_timestamp(value)

    def compared(a: Column, b: Column) -> Column:
        return F.when(op == "gt", a > b).when(op == "lt", a < b).when(op == "gte", a >= b).when(op == "lte", a <= b)

    met = (
        F.when(node["field"].isin(*TIME_FIELDS) & (op == "equals"), time == given)
        .when(op == "equals", text == value)
        .when(op == "contains", text.contains(value))
        .when(op == "starts_with", text.startswith(value))
        .when(op == "ends_with", text.endswith(value))
        .when(node["field"].isin(*TIME_FIELDS), compared(time, given))
        .otherwise(compared(text, value))
    )
    return F.coalesce(met, F.lit(False))


def rule(node: Column) -> Column:
    """What a filter node asks of a contact, whichever workflow it is in."""
    return F.struct(*[node[k].alias(k) for k in ("field", "operator", "value")])


def reached_nodes(nodes, edges, passed) -> list[str]:
    """The node ids that a contact gets through, entering at every data source
    and following the edges, when it passes the filters in ``passed``."""
    types = {n["node_id"]: n["type"] for n in nodes}
    after: dict[str, list[str]] = {}
    for e in edges if edges is not None else ():
        after.setdefault(e["source"], []).append(e["target"])
    reached, todo = set(), [i for i, kind in types.items() if kind == "data_source"]
    while todo:
        node = todo.pop()
        if node in reached or node not in types or (types[node] == "filter" and node not in passed):
            continue
        reached.add(node)
        todo.extend(after.get(node, ()))
    return sorted(reached)


def run_workflows(versions: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the latest version of every workflow over its workspace's contacts.

    Returns the report (workflow_id, version, node_id, type, status and the
    number of contacts each node passes; null where a filter names an unknown
    field or operator, which fails the workflow) and the contacts that reach
    each output node (workflow_id, node_id, contact_id).

    A contact is tested once for each different rule of its workspace's
    filters.  Contacts that meet the same rules get equally far in every
    workflow, so workflows are run for groups of them, and graphs are walked
    once for each set of passed filters; only the outputs name each contact."""
    graphs = latest_graphs(versions).withColumn("nodes", first_nodes(F.col("nodes")))
    def known(n: Column) -> Column:
        return F.coalesce(n["field"].isin(*FILTER_FIELDS) & n["operator"].isin(*TEXT_OPS), F.lit(False))

    graphs = graphs.withColumn("filters", F.filter("nodes", lambda n: n["type"] == "filter"))
    graphs = stored(graphs.withColumn("runs", F.forall("filters", known)), "workflow-graphs")
    able = graphs.where("runs")
    # Workflows without filters keep their workspace here, with a rule that none meets.
    rules = able.select("workspace_id", F.explode_outer("filters").alias("n")).groupBy("workspace_id").agg(
        F.sort_array(F.collect_set(rule(F.col("n")))).alias("rules")
    )
    met = F.filter(F.transform("rules", lambda r, i: F.when(passes(r), i)), lambda i: i.isNotNull())
    tested = contacts.select("workspace_id", "contact_id", *FILTER_FIELDS).join(rules, "workspace_id")
    tested = stored(tested.select("workspace_id", "contact_id", met.alias("met")), "workflow-contacts")
    groups = tested.groupBy("workspace_id", "met").agg(F.count(F.lit(1)).alias("n"))
    groups = stored(groups.withColumn("group_id", F.monotonically_increasing_id()), "workflow-groups")

    numbered = F.transform("filters", lambda n: F.struct(n["node_id"].alias("node_id"), (F.array_position("rules", rule(n)) - 1).cast("int").alias("rule")))
    steps = able.join(rules, "workspace_id").select("workflow_id", "workspace_id", numbered.alias("filters"))
    passed = F.transform(F.filter("filters", lambda n: F.array_contains("met", n["rule"])), lambda n: n["node_id"])
    # A large workspace's groups and workflows are few bytes but many pairs, so they meet slice by slice.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ("workspace_id", "slice")
    steps = steps.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).repartition(tasks, *place)
    sliced = groups.withColumn("slice", (F.col("group_id") % SLICES).cast("int")).repartition(tasks, *place)
    runs = stored(sliced.join(steps, [*place]).select("workflow_id", "group_id", "n", passed.alias("passed")), "workflow-runs")
    kinds = runs.groupBy("workflow_id", "passed").agg(F.sum("n").alias("n"))

    def walk(batches):
        for b in batches:
            found = [reached_nodes(n, e, set(p)) for n, e, p in zip(b["nodes"], b["edges"], b["passed"], strict=True)]
            yield pd.DataFrame({"workflow_id": b["workflow_id"], "passed": b["passed"], "n": b["n"], "reached": found})

    kinds = kinds.join(able.select("workflow_id", "nodes", "edges"), "workflow_id")
    kinds = stored(kinds.mapInPandas(walk, "workflow_id string, passed array<string>, n long, reached array<string>"), "workflow-paths")
    counts = kinds.select("workflow_id", "n", F.explode("reached").alias("node_id")).groupBy("workflow_id", "node_id").agg(F.sum("n").alias("n"))
    nodes = graphs.select("workflow_id", "version", "runs", F.inline("nodes")).select("workflow_id", "version", "runs", "node_id", "type")
    report = nodes.join(counts, ["workflow_id", "node_id"], "left").select(
        "workflow_id", F.col("version").cast("int"), "node_id", "type", F.when(F.col("runs"), "completed").otherwise("failed").alias("status"),
        F.when(F.col("runs"), F.coalesce("n", F.lit(0))).cast("long").alias("contacts"),
    )
    ends = nodes.where(F.col("type") == "output").select("workflow_id", "node_id")
    reached = kinds.select("workflow_id", "passed", F.explode("reached").alias("node_id")).join(ends, ["workflow_id", "node_id"], "left_semi")
    ended = runs.join(reached, ["workflow_id", "passed"]).select("group_id", "workflow_id", "node_id")
    members = tested.join(groups, ["workspace_id", "met"]).select("group_id", "contact_id")
    outputs = ended.join(members, "group_id").select("workflow_id", "node_id", "contact_id")
    return report, outputs
