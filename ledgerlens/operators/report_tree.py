"""Report envelopes and their account trees.

A landed report response is a JSON envelope: ``code``, ``message``, an array of
sections named after the report type, and ``page_context``. Sections and
accounts nest through ``account_transactions`` to any depth. Bodies are parsed
once into Spark's VARIANT type on the executors; the tree is flattened level by
level with ``explode`` into a node table keyed by report and pre-order line
number, without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.json_objects import variant_field, with_document

REPORT_KEY = ["org_id", "report_type", "basis", "from_date", "to_date"]
REPORT_COLUMNS = ["report_id", *REPORT_KEY]
CONTEXT_FIELDS = (
    "report_basis", "report_type", "from_date", "to_date", "applied_filter", "show_rows", "sort_column", "sort_order",
)

NODE_TYPE = (
    "struct<path:array<int>,depth:int,name:string,total_label:string,total:decimal(18,2),"
    "account_id:string,n_children:int,node:variant>"
)


def sections_of(v: Column, report_type: Column) -> Column:
    """The section array named after the report type (null when absent or not an array)."""
    return variant_field(F.try_element_at(variant_field(v, "$", "map<string,variant>"), report_type), "$", "array<variant>")


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """Parse report bodies; add parse/validation columns and a quarantine ``reason``.

    Adds ``doc`` (VARIANT, null when unparsable), ``parsed`` (a JSON object),
    ``code``, ``message``, ``sections`` and ``usable``: parsed, code 0 and a
    section array present.
    """
    out = with_document(docs, "body").withColumn("parsed", F.col("doc").isNotNull())
    out = (
        out.withColumn("code", F.when(F.col("parsed"), variant_field(F.col("doc"), "$.code", "decimal(38,10)")))
        .withColumn("message", F.when(F.col("parsed"), variant_field(F.col("doc"), "$.message", "string")))
        .withColumn("sections", F.when(F.col("parsed"), sections_of(F.col("doc"), F.col("report_type"))))
    )
    reason = (
        F.when(F.array_contains(F.array(*(F.col(c).isNull() for c in (*REPORT_COLUMNS, "fetched_time"))), True), F.lit("report key or fetch time is missing"))
        .when(~F.col("parsed"), F.lit("body is not a JSON object"))
        .when(F.col("code").isNull(), F.lit("missing response code"))
        .when(F.col("code") != 0, F.concat(F.lit("error code "), variant_field(F.col("doc"), "$.code", "string"), F.lit(": "),
                                            F.coalesce(F.col("message"), F.lit("Unknown error"))))
        .when(F.col("sections").isNull(), F.concat(F.lit("no "), F.col("report_type"), F.lit(" array")))
    )
    return out.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def parsed_once(docs: DataFrame, *more: str) -> DataFrame:
    """Parsed responses, materialized, to split into good and failed ones without parsing them again.

    Only failed ones keep their ``body``. ``more`` names further columns to keep.
    """
    env = parse_envelopes(docs)
    body = F.when(F.col("usable"), F.lit(None).cast("string")).otherwise(F.col("body"))
    return env.select(*REPORT_COLUMNS, "fetched_time", *more, body.alias("body"), "reason", "usable", "sections").checkpoint(eager=True)


def refused(parsed: DataFrame) -> DataFrame:
    """The failed responses of :func:`parsed_once` with their reason."""
    return parsed.filter(~F.col("usable")).drop("usable", "sections")


def spread_by_report(docs: DataFrame) -> DataFrame:
    """Spread landed responses evenly over the cluster before parsing.

    Keyed by ``report_id``, which is unique per response, so parsing runs in
    parallel however the files are laid out and however many times one report
    was fetched. The choice of the current fetch then shuffles by report key
    after a map-side limit of one row per key, so a much-fetched report never
    lands whole in one task. Report responses are a small table next to the
    document feeds, so this extra shuffle is cheap.
    """
    return docs.repartition("report_id")


def current_reports(envelopes: DataFrame) -> DataFrame:
    """The current fetch of every report key: its usable row with the latest fetch time.

    Ties on fetch time go to the greater report id. A ``row_number() = 1``
    window per report key: Spark keeps one row per key in each task before the
    shuffle, so each body is parsed once and repeats of a key do not pile up.
    """
    w = Window.partitionBy(*REPORT_KEY).orderBy(F.col("fetched_time").desc(), F.col("report_id").desc())
    usable = envelopes.filter(F.col("usable"))
    return usable.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def _node_struct(path: Column, depth: Column, v: Column | None) -> Column:
    """A pending node: its position and the VARIANT still to be expanded."""
    return F.struct(
        path.alias("path"),
        depth.alias("depth"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("total_label"),
        F.lit(None).cast("decimal(18,2)").alias("total"),
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("int").alias("n_children"),
        (v if v is not None else F.lit(None).cast("variant")).alias("node"),
    )


def _expand_one_level(nodes: DataFrame, keep: list[str]) -> DataFrame:
    """Resolve every pending node: read its fields and emit its children as pending nodes."""
    n = F.col("n")
    v = n["node"]
    children = F.coalesce(variant_field(v, "$.account_transactions", "array<variant>"), F.array().cast("array<variant>"))
    resolved = F.struct(
        n["path"].alias("path"),
        n["depth"].alias("depth"),
        variant_field(v, "$.name", "string").alias("name"),
        variant_field(v, "$.total_label", "string").alias("total_label"),
        variant_field(v, "$.total", "decimal(18,2)").alias("total"),
        variant_field(v, "$.account_id", "string").alias("account_id"),
        F.size(children).alias("n_children"),
        F.lit(None).cast("variant").alias("node"),
    )
    kids = F.transform(
        children, lambda c, i: _node_struct(F.concat(n["path"], F.array(i)), n["depth"] + 1, c)
    )
    step = F.when(v.isNull(), F.array(n)).otherwise(F.concat(F.array(resolved), kids))
    return nodes.select(*keep, F.explode(step).alias("n"))


def tree_levels(reports: DataFrame) -> int:
    """Number of node levels in the deepest tree of ``reports`` (at least 1).

    ``schema_of_variant`` merges the shapes of all nodes of a report, so its
    text has one ``account_transactions`` per level of nesting whatever the
    number of nodes; the maximum over reports is one small aggregation. Where some
    node has another value in place of a child list, the merged shape hides what is
    nested deeper; levels are then added until no node is left.
    """
    nesting = F.array_max(
        F.transform("sections", lambda s: F.size(F.split(F.schema_of_variant(s), "account_transactions")) - 1)
    )
    hidden = F.exists("sections", lambda s: F.schema_of_variant(s).contains("account_transactions: VARIANT"))
    deepest, mixed = reports.filter(F.size("sections") > 0).agg(F.max(nesting), F.max(hidden)).first()
    levels = 1 + int(deepest or 0)
    while mixed and not _expanded(reports, levels).filter("n.node IS NOT NULL").isEmpty():
        levels += 1
    return levels


def _expanded(reports: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first ``levels`` levels; those of the next one are pending."""
    frontier = reports.select(*REPORT_COLUMNS, F.posexplode("sections").alias("pos", "v"))
    frontier = frontier.select(*REPORT_COLUMNS, _node_struct(F.array(F.col("pos").cast("int")), F.lit(0), F.col("v")).alias("n"))
    for _ in range(levels):
        frontier = _expand_one_level(frontier, REPORT_COLUMNS)
    return frontier


def flatten_reports(reports: DataFrame, levels: int | None = None) -> DataFrame:
    """Flatten the section arrays of ``reports`` into one row per node, any depth.

    Each level is one ``explode`` in the same stage (no shuffle). The number of
    levels comes from :func:`tree_levels` unless given; ``reports`` should be
    materialized (see :func:`current_sections`) since that check reads it.
    Returns the report columns plus ``path`` (child positions from the section
    down), ``depth``, ``name``, ``total_label``, ``total``, ``account_id`` and
    ``n_children``.
    """
    keep = REPORT_COLUMNS
    levels = levels if levels is not None else tree_levels(reports)
    frontier = _expanded(reports, levels)
    # Every node is resolved after ``levels`` expansions; fail loudly rather than drop any.
    guard = F.when(F.col("n.node").isNotNull(), F.raise_error(F.lit("report tree deeper than its measured depth")))
    return frontier.select(
        *keep,
        *[F.col(f"n.{c}").alias(c) for c in ("path", "depth", "name", "total_label", "total", "account_id")],
        F.coalesce(guard.cast("int"), F.col("n.n_children")).alias("n_children"),
    )


def number_nodes(flat: DataFrame, levels: int) -> DataFrame:
    """Pre-order ``line_no`` per report, ``parent_line_no``, ``label`` and ``is_group``.

    Integer paths sort in pre-order, so ``row_number`` over the report window
    ordered by path numbers the walk. In that order a node's parent is the
    last earlier row one level up, so one running ``last`` per level in the
    same window finds it, without a join. The window is keyed by report key
    and id, so rows already partitioned by report key are not shuffled again.
    """
    w = Window.partitionBy(*REPORT_KEY, "report_id").orderBy("path")
    upto = w.rowsBetween(Window.unboundedPreceding, -1)
    levels_above = range(max(levels - 1, 1))
    numbered = flat.withColumn("line_no", F.row_number().over(w).cast("int"))
    line_at = [F.last(F.when(F.col("depth") == d, F.col("line_no")), ignorenulls=True).over(upto) for d in levels_above]
    # The parent's name rides along the same way (a struct keeps a null name distinct from "no row").
    name_at = [
        F.last(F.when(F.col("depth") == d, F.struct(F.col("name").alias("v"))), ignorenulls=True).over(upto)
        for d in levels_above
    ]
    is_child = F.col("depth") > 0
    out = numbered.withColumn(
        "parent_line_no", F.when(is_child, F.element_at(F.array(*line_at), F.col("depth"))).cast("int")
    ).withColumn("parent_name", F.when(is_child, F.element_at(F.array(*name_at), F.col("depth"))["v"]))
    label = F.coalesce(F.nullif(F.col("name"), F.lit("")), F.nullif(F.col("total_label"), F.lit("")))
    out = out.withColumn("label", label).withColumn("is_group", F.coalesce(F.col("n_children"), F.lit(0)) > 0)
    # The labels from the section down to the node itself, the latest of each level.
    down_to = w.rowsBetween(Window.unboundedPreceding, 0)
    labels = [F.last(F.when(F.col("depth") == d, F.coalesce("label", F.lit(""))), ignorenulls=True).over(down_to) for d in range(levels)]
    return out.withColumn("account_path", F.array_join(F.slice(F.array(*labels), F.lit(1), F.col("depth") + 1), " > "))


NODE_COLUMNS = [
    "report_id", "org_id", "report_type", "basis", "from_date", "to_date", "line_no", "parent_line_no", "depth",
    "name", "total_label", "label", "total", "is_group", "account_id",
]


def current_sections(envelopes: DataFrame) -> DataFrame:
    """Key columns and section arrays of the current reports, materialized once.

    Checkpointed to the shared folder so the report list and the node table
    built from it do not parse the bodies again.
    """
    return current_reports(envelopes).select(*REPORT_COLUMNS, "sections").checkpoint(eager=True)


def nodes_of_current(current: DataFrame) -> DataFrame:
    """Node table of already selected, materialized current reports.

    Adds the internal ``path`` (for ordering work), ``parent_name`` and ``account_path``, the labels from the
    section down joined by ' > ', missing ones as empty strings.
    """
    levels = tree_levels(current)
    return number_nodes(flatten_reports(current, levels), levels).select(*NODE_COLUMNS, "path", "parent_name", "account_path")


def report_nodes(envelopes: DataFrame) -> DataFrame:
    """Node table of the current reports (with ``path`` kept for ordering work)."""
    return nodes_of_current(current_sections(envelopes))


def report_status(envelopes: DataFrame) -> DataFrame:
    """Per landed response: parsed, success, message and section count."""
    success = F.col("parsed") & F.coalesce(F.col("code") == 0, F.lit(False))
    count = F.when(F.col("parsed"), F.coalesce(F.size("sections"), F.lit(0)))
    return envelopes.select(
        *REPORT_COLUMNS,
        "fetched_time",
        F.col("parsed"),
        success.alias("success"),
        F.when(F.col("parsed") & ~success, F.coalesce(F.col("message"), F.lit("Unknown error"))).alias("message"),
        count.cast("int").alias("section_count"),
        F.coalesce(count > 0, F.lit(False)).alias("has_sections"),
    )


def report_catalog(envelopes: DataFrame) -> DataFrame:
    """Current reports with the metadata of their ``page_context``, as given."""
    cur = current_reports(envelopes)
    ctx = [
        variant_field(F.col("doc"), f"$.page_context.{f}", "string").alias(
            f"ctx_{f}" if f in ("report_basis", "report_type", "from_date", "to_date") else f
        )
        for f in CONTEXT_FIELDS
    ]
    return cur.select(*REPORT_COLUMNS, "fetched_time", *ctx)


def section_rows(envelopes: DataFrame) -> DataFrame:
    """Depth-0 sections of each usable response with label, occurrence and total."""
    s = envelopes.filter(F.col("usable")).select(
        *REPORT_COLUMNS, "fetched_time", F.posexplode("sections").alias("pos", "v")
    )
    label = F.coalesce(
        F.nullif(variant_field(F.col("v"), "$.name", "string"), F.lit("")),
        F.nullif(variant_field(F.col("v"), "$.total_label", "string"), F.lit("")),
        F.lit(""),
    )
    s = s.withColumn("section", label).withColumn("total", variant_field(F.col("v"), "$.total", "decimal(18,2)"))
    w = Window.partitionBy("report_id", "section").orderBy("pos")
    return s.withColumn("occurrence", F.row_number().over(w).cast("int")).drop("v")


def report_restatements(envelopes: DataFrame) -> DataFrame:
    """Sections whose totals changed between the two latest usable fetches of a report key."""
    usable = envelopes.filter(F.col("usable")).select(*REPORT_COLUMNS, "fetched_time")
    w = Window.partitionBy(*REPORT_KEY).orderBy(F.col("fetched_time").desc(), F.col("report_id").desc())
    ranked = usable.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= 2)
    two = ranked.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 2)
    ranked = ranked.join(two.drop("n"), REPORT_KEY, "left_semi").select("report_id", "rk")
    secs = section_rows(envelopes).join(ranked, "report_id")
    cur = secs.filter(F.col("rk") == 1).select(*REPORT_KEY, "section", "occurrence", F.col("total").alias("current_total"))
    prev = secs.filter(F.col("rk") == 2).select(*REPORT_KEY, "section", "occurrence", F.col("total").alias("previous_total"))
    keys = [*REPORT_KEY, "section", "occurrence"]
    both = cur.join(prev, keys, "full_outer")
    return both.filter(~F.col("previous_total").eqNullSafe(F.col("current_total"))).select(
        *keys, "previous_total", "current_total"
    )
