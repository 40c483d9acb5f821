"""Reports on catalog changes between listing runs, between loads, and across the full history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    sort_array,
    struct,
)

from bestiary.functions.text import is_non_blank
from bestiary.operators.components import connected_components
from bestiary.operators.documents import decode_documents
from bestiary.operators.joins import lookup
from bestiary.operators.pages import entries
from bestiary.schemas import DOCUMENT_SCHEMA
from bestiary.sources.scratch import checkpoint


def diff_listing_runs(responses: DataFrame) -> DataFrame:
    """Return the URLs added, removed or renamed since the previous non-empty listing run.

    Each entry is emitted as new for its own run and as old for the next run, so one aggregation
    compares all runs. Only the list of run numbers is shared across tasks.
    """
    listed = entries(responses, "run_no").dropna(subset="url")
    snapshots = checkpoint(
        listed.groupBy("run_no", "url").agg(
            struct(F.min("name").alias("name")).alias("entry")
        )
    )
    runs = snapshots.agg(sort_array(collect_set("run_no"))).scalar()

    def get_run_at(offset: int) -> Column:
        return get(runs, (array_position(runs, col("run_no")) - 1 + offset).cast("int"))

    new_entries = snapshots.withColumnRenamed("entry", "new")
    old_entries = snapshots.withColumnRenamed("entry", "old").withColumn(
        "run_no", get_run_at(1)
    )
    combined = new_entries.unionByName(old_entries, allowMissingColumns=True).dropna(
        subset="run_no"
    )
    paired = combined.groupBy("run_no", "url").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    changed = paired.filter("old IS DISTINCT FROM new").withColumn(
        "previous_run_no", get_run_at(-1)
    )
    return changed.dropna(subset="previous_run_no").selectExpr(
        "run_no",
        "url",
        "previous_run_no",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'renamed' END AS change_kind",
        "old.name AS old_name",
        "new.name AS new_name",
    )


def find_missed_entries(responses: DataFrame) -> DataFrame:
    """Return the URLs missing from a listing run but present in both an earlier and a later run.

    These gaps are data loss, not removals. ``page_offset`` is the entry's page in the earlier run.
    The ``cause`` is page_lost if that page returned no entries in this run, otherwise skipped: the page
    was short, or the catalog shifted during pagination. Runs with no entries are excluded.
    """
    listed = checkpoint(
        entries(responses, "run_no", "page_offset")
        .dropna(subset="url")
        .drop("name", "entry_no")
    )
    runs = listed.agg(collect_set("run_no")).scalar()
    url_offsets = listed.groupBy("url", "run_no").agg(
        F.min("page_offset").alias("page_offset")
    )

    # Each URL has at most one row per run here, even if it was listed multiple times.
    next_run_no = lead("run_no").over(Window.partitionBy("url").orderBy("run_no"))
    gaps = url_offsets.withColumn("next_run_no", next_run_no).filter(
        "next_run_no - 1 > run_no"
    )
    missed_run_no = expr(
        "explode(filter(runs, run -> run > run_no AND run < next_run_no))"
    )
    missed = gaps.withColumn("runs", runs).select(
        missed_run_no.alias("run_no"), "url", "page_offset"
    )

    non_empty_pages = (
        listed.select("run_no", "page_offset")
        .distinct()
        .withColumn("cause", lit("skipped"))
    )
    with_cause = lookup(
        checkpoint(missed), non_empty_pages, ["run_no", "page_offset"], "left"
    )
    return with_cause.select("run_no", "url", "page_offset", "cause").fillna(
        {"cause": "page_lost"}
    )


def find_changed_fields(history: DataFrame) -> DataFrame:
    """Return the top-level fields that changed between each name's consecutive versions in the history table."""
    document = struct(*DOCUMENT_SCHEMA.names)
    new = history.filter("version_no > 1").select(
        "requested_name", "version_no", "valid_from", document.alias("new")
    )
    old = history.filter(isnotnull("valid_to")).select(
        "requested_name",
        (col("version_no") + 1).alias("version_no"),
        document.alias("old"),
    )
    diff_sql = ", ".join(
        f"if(old.`{name}` <=> new.`{name}`, null, '{name}')"
        for name in sorted(DOCUMENT_SCHEMA.names)
    )
    return new.join(old.hint("merge"), ["requested_name", "version_no"]).selectExpr(
        "requested_name AS name",
        "version_no",
        "valid_from AS seen_at",
        f"concat_ws(',', {diff_sql}) AS changed_fields",
    )


def preview_reload(creatures: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ids that a typed table reload would add or remove, or whose weight or moves would change."""

    def build_snapshot(df: DataFrame, alias: str) -> DataFrame:
        moves = df.dropna(subset="id").select(
            "id", "weight", explode_outer("moves.move.name").alias("move")
        )
        state = struct(
            F.max("weight").alias("weight"),
            sort_array(collect_set("move")).alias("moves"),
        )
        return moves.groupBy("id").agg(state.alias(alias))

    def build_moves_diff_sql(left: str, right: str) -> str:
        return f"concat_ws(',', array_except({left}.moves, coalesce({right}.moves, array())))"

    reloaded = decode_documents(raw, "id", "weight", "moves.move.name")
    new_snapshot = build_snapshot(
        reloaded.withColumn("id", col("id").cast("long")), "new"
    )
    joined = build_snapshot(creatures, "old").join(new_snapshot, "id", "full")
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old.weight AS old_weight",
        "new.weight AS new_weight",
        f"{build_moves_diff_sql('new', 'old')} AS moves_gained",
        f"{build_moves_diff_sql('old', 'new')} AS moves_lost",
    )


def cluster_names_by_url(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Cluster names that are connected, directly or transitively, by shared URLs.

    Each name is linked only to the minimum name for its URL (the anchor). Names that were never
    renamed add no edges, and the edge count is linear in the number of names sharing a URL.
    """
    all_entries = listing.select("name", "url").union(
        entries(responses).select("name", "url")
    )
    name_urls = checkpoint(
        all_entries.filter(is_non_blank("name") & is_non_blank("url")).distinct()
    )
    anchors = name_urls.groupBy("url").agg(F.min("name").alias("anchor"))
    edges = checkpoint(lookup(name_urls, anchors, ["url"]).select("name", "anchor"))
    components = connected_components(edges.toDF("a", "b")).toDF("name", "component")

    # Count each URL only on its anchor's row to avoid double counting.
    url_counts = edges.groupBy("name").agg(
        count_if(col("name") == col("anchor")).alias("n_urls")
    )
    labelled = url_counts.join(components, "name", "left").withColumn(
        "cluster_name", coalesce("component", "name")
    )
    members = checkpoint(labelled)
    sizes = members.groupBy("cluster_name").agg(
        count("*").alias("n_names"), F.sum("n_urls").alias("n_urls")
    )
    with_sizes = lookup(members.select("name", "cluster_name"), sizes, ["cluster_name"])
    return with_sizes.select("name", "cluster_name", "n_names", "n_urls")
