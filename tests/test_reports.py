"""Test reports against brute-force implementations and small hand-computed cases."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from unicodedata import normalize

from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, raise_error, when

from bestiary.functions.nested import leaf_fields
from bestiary.plans.queries import typed_job_quarantine
from bestiary.reports import queries
from bestiary.schemas import CREATURE_SCHEMA, STAT_NAMES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    detail_response,
    link,
    page,
    read_table_rows,
    collect_sorted_tuples,
)


def get_values_at_path(path, rows):
    values = rows
    for segment in path.split("."):
        values = [value and value[segment.removesuffix("[]")] for value in values]
        if segment.endswith("[]"):
            values = [element for array in values for element in array or []]
    return values


def test_field_completeness_counts_every_leaf_field(any_lake):
    rows = read_table_rows(any_lake.folder, "typed_creatures")
    expected = []
    for leaf in leaf_fields(CREATURE_SCHEMA):
        values = get_values_at_path(leaf.path, rows)
        expected.append(
            (
                leaf.path,
                len(values),
                len(values) - values.count(None),
                len(set(values) - {None}),
            )
        )
    assert_same_rows(
        queries.field_completeness(any_lake.spark, any_lake.folder), expected
    )


def test_coverage_estimates_are_within_five_percent(any_lake):
    names_by_day = defaultdict(set)
    for row in read_table_rows(any_lake.folder, "detail_responses"):
        if row["name"] is not None and brute_force.is_good(row):
            names_by_day[row["requested_at"].date()].add(row["name"])
    estimates = collect_sorted_tuples(
        queries.approx_crawl_coverage(any_lake.spark, any_lake.folder)
    )
    assert sorted(day for day, _, _ in estimates) == sorted(names_by_day)
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_names = set().union(
            *[names_by_day.get(day - timedelta(days_ago), ()) for days_ago in range(7)]
        )
        for estimate, exact in [
            (daily_estimate, len(names_by_day[day])),
            (weekly_estimate, len(weekly_names)),
        ]:
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_one_percent(any_lake):
    groups = defaultdict(list)
    for row in {
        row["response_id"]: row
        for row in read_table_rows(any_lake.folder, "detail_responses")
    }.values():
        body_bytes = None if row["body"] is None else len(row["body"].encode())
        for metric, value in [
            ("elapsed_ms", row["elapsed_ms"]),
            ("body_bytes", body_bytes),
        ]:
            if value is not None:
                groups[row["requested_at"].date(), metric].append(value)
    results = collect_sorted_tuples(
        queries.approx_response_quantiles(any_lake.spark, any_lake.folder)
    )
    assert sorted(row[:3] for row in results) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for day, metric, n_values, *estimates in results:
        values = groups[day, metric]
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * n_values
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * n_values
            )


def get_violated_rules(row):
    def get_non_null(path):
        return [value for value in get_values_at_path(path, [row]) if value is not None]

    stat_pairs = zip(
        get_values_at_path("stats[].stat.name", [row]),
        get_values_at_path("stats[].base_stat", [row]),
    )
    stats = get_non_null("stats[].stat.name")
    moves = get_non_null("moves[].move.name")
    slots = [get_non_null("types[].slot"), get_non_null("abilities[].slot")]
    urls = [
        url
        for leaf in leaf_fields(CREATURE_SCHEMA)
        if leaf.path.endswith(".url")
        for url in get_non_null(leaf.path)
    ]
    violations = {
        "no_id": row["id"] is None,
        "no_name": not brute_force.is_usable_name(row["name"]),
        "size_not_positive": any(
            size <= 0 for size in get_non_null("height") + get_non_null("weight")
        ),
        "stat_missing": set(STAT_NAMES)
        - {name for name, value in stat_pairs if value is not None},
        "stat_repeated": len(set(stats)) < len(stats),
        "move_repeated": len(set(moves)) < len(moves),
        "no_primary_type": 1 not in slots[0],
        "slots_out_of_order": slots != list(map(sorted, slots)),
        "odd_link_url": not all(
            re.fullmatch("/[^/]+/[0-9]{1,18}/", url) for url in urls
        ),
    }
    return [rule for rule, is_violated in violations.items() if is_violated]


def test_every_rule_violation_is_counted(any_lake):
    rows = read_table_rows(any_lake.folder, "typed_creatures")
    counts = Counter(
        (row["id"], rule) for row in rows for rule in get_violated_rules(row)
    )
    expected = [(*violation, n_rows) for violation, n_rows in counts.items()]
    assert_same_rows(
        queries.typed_rule_violations(any_lake.spark, any_lake.folder), expected
    )


def test_change_feed_lists_fields_changed_since_previous_version(any_lake):
    expected = [
        (
            name,
            version_no,
            rows[0]["requested_at"],
            ",".join(sorted(key for key in new if new[key] != old[key])),
        )
        for name, versions in brute_force.versions_by_name(
            read_table_rows(any_lake.folder, "detail_responses")
        ).items()
        for version_no, ((old, _), (new, rows)) in enumerate(
            pairwise(versions), start=2
        )
    ]
    assert_same_rows(
        queries.document_changes(any_lake.spark, any_lake.folder), expected
    )


def test_staleness_uses_per_name_change_history_and_catalog_mean(any_lake):
    responses = read_table_rows(any_lake.folder, "detail_responses")
    day = timedelta(days=1)
    versions = {
        name: history
        for name, history in brute_force.versions_by_name(responses).items()
        if history
    }
    fetch_times = {
        name: [row["requested_at"] for _, rows in history for row in rows]
        for name, history in versions.items()
    }
    observed_days = {
        name: (times[-1] - times[0]) / day for name, times in fetch_times.items()
    }
    mean_days = (sum(observed_days.values()) + 1) / (
        sum(len(history) - 1 for history in versions.values()) + 1
    )
    now = max((row["requested_at"] for row in responses), default=None)

    def build_expected_row(name):
        if name not in versions:
            return name, 0, 0, None, None, 1.0
        n_versions = len(versions[name])
        smoothed_days = observed_days[name] + mean_days
        last_fetched_at = fetch_times[name][-1]
        p_unchanged = (1 + (now - last_fetched_at) / day / smoothed_days) ** -n_versions
        return (
            name,
            len(fetch_times[name]),
            n_versions - 1,
            last_fetched_at,
            n_versions / smoothed_days,
            1 - p_unchanged,
        )

    listed_names = {
        row["name"] for row in read_table_rows(any_lake.folder, "catalog_listing")
    }
    result_df = queries.recrawl_priorities(any_lake.spark, any_lake.folder)
    assert_same_rows(
        result_df,
        [
            build_expected_row(name)
            for name in listed_names
            if brute_force.is_usable_name(name)
        ],
    )


def test_recrawl_prioritizes_frequently_changed_and_least_recently_fetched_documents(
    lake_of,
):
    weights = {
        "restless": [1, 2, 3, 4],
        "neglected": [1],
        "steady": [1, 1, 1, 1],
        "fresh": [1] * 6,
    }
    fetches = [
        (name, day, weight)
        for name, history in weights.items()
        for day, weight in enumerate(history)
    ]
    lake = lake_of(
        catalog_listing=[link(name) for name in [*weights, "unfetched"]],
        detail_responses=[
            detail_response(
                response_id, name, body={"weight": weight}, minute=day * 24 * 60
            )
            for response_id, (name, day, weight) in enumerate(fetches)
        ],
    )
    # The catalog's mean is (11 + 1) / (3 + 1) = 3 days per change, and the log ends on day 5.
    expected = {
        "unfetched": 1.0,
        "restless": 1 - (6 / 8) ** 4,
        "neglected": 5 / 8,
        "steady": 2 / 8,
        "fresh": 0.0,
    }
    result_df = queries.recrawl_priorities(lake.spark, lake.folder)
    assert_same_rows(result_df.select("name", "stale_chance"), list(expected.items()))


def test_point_lookup_falls_back_to_latest_valid_response(lake_of):
    invalid_responses = [
        detail_response(response_id, "a", body="{}") for response_id in range(3, 40)
    ]
    lake = lake_of(
        detail_responses=[
            detail_response(1, "a"),
            detail_response(2, "a"),
            *invalid_responses,
        ]
    )
    assert_same_rows(
        queries.point_lookup(lake.spark, lake.folder, name="a").select("response_id"),
        [(2,)],
    )


def test_first_page_peek_uses_latest_full_page_response(lake_of):
    results = [link("a"), None, link("a")]
    pages = [
        page(1, 0, ["old"]),
        page(2, 0, body={"results": results}),
        page(3, 0, ["x"], page_limit=1),
    ]
    lake = lake_of(page_responses=[*pages, *pages, page(4, 60, ["next"])])
    expected = [(1, "a", "/creature/a/"), (2, None, None), (3, "a", "/creature/a/")]
    assert_same_rows(queries.first_page_peek(lake.spark, lake.folder), expected)


def test_name_repairs_normalize_whitespace_case_and_unicode(lake_of):
    decomposed = normalize("NFD", "bébé")
    lake = lake_of(
        catalog_listing=[
            link(name)
            for name in [
                "bébé",
                " bébé\t",
                "BÉBÉ",
                "BÉBÉ",
                decomposed,
                "bebe",
                " ",
                None,
            ]
        ],
        detail_responses=[
            detail_response(1, "Bébé"),
            detail_response(2, "bébé"),
            detail_response(3, "BÉBÉ", 404),
            detail_response(4, ""),
        ],
    )
    expected = [(" bébé\t", 1, "bébé"), ("BÉBÉ", 2, "bébé"), (decomposed, 1, "bébé")]
    assert_same_rows(queries.name_repairs(lake.spark, lake.folder), expected)


def test_listing_gaps_exclude_removals_and_distinguish_lost_pages_from_skipped_entries(
    lake_of,
):
    runs = {
        1: [["a", "skipped", "removed"], ["lost"]],
        2: [["a"], []],
        3: [[], []],
        5: [["a", "skipped"], ["lost"]],
    }
    pages = [
        page(10 * run_no + page_no, 60 * page_no, names, run_no=run_no)
        for run_no, run_pages in runs.items()
        for page_no, names in enumerate(run_pages)
    ]
    lake = lake_of(page_responses=pages)
    expected = [
        (2, "/creature/skipped/", 0, "skipped"),
        (2, "/creature/lost/", 60, "page_lost"),
    ]
    assert_same_rows(queries.listing_gaps(lake.spark, lake.folder), expected)


def test_request_concurrency_uses_half_open_intervals(lake_of):
    # Each request's start time and duration, in minutes.
    intervals = [(0, 10), (10, 10), (55, 10), (61, 1), (61, 1), (62, 1)]
    rows = [
        detail_response(n, "a", minute=start, elapsed_ms=60_000 * duration)
        for n, (start, duration) in enumerate(intervals)
    ]
    lake = lake_of(
        detail_responses=[*rows, *rows, detail_response(9, "a", None, elapsed_ms=None)]
    )
    assert_same_rows(
        queries.request_concurrency(lake.spark, lake.folder),
        [(at(0), 4, 2), (at(60), 3, 3)],
    )


def test_schema_discovery_handles_deep_nesting_and_uses_last_duplicate_key(lake_of):
    # The edge-case and malformed documents are synthetic.
    payloads = [
        '{"a":1,"a":[null,[1.5,"x"],{"b c":true}]}',
        '{"d":' * 300 + "{}" + "}" * 300,
        '{"a":1} more',
        "{'a':1}",
    ]
    lake = lake_of(raw_details=[{"data": payload} for payload in payloads])
    shallow_fields = [
        ("a", "array"),
        ("a[].b c", "boolean"),
        ("a[][]", "number"),
        ("a[][]", "string"),
    ]
    shallow_fields += [("a[]", json_type) for json_type in ("null", "array", "object")]
    deep_fields = [(".".join("d" * depth), "object") for depth in range(1, 301)]
    result_df = queries.payload_schema_discovery(lake.spark, lake.folder)
    assert_same_rows(
        result_df, [(*field, 1, 1) for field in shallow_fields + deep_fields]
    )


def test_schema_discovery_counts_fields_at_every_depth_with_null_malformed_and_duplicate_rows(
    lake_of,
):
    # The edge-case and malformed documents are synthetic.
    depths = [1, 10, 11, 11, 110, 111]
    payloads = [
        None,
        "",
        "{}",
        "[1]",
        "null",
        '{"d":',
        *['{"d":' * depth + "{}" + "}" * depth for depth in depths],
    ]
    lake = lake_of(raw_details=[{"data": payload} for payload in payloads])
    counts_by_level = {
        level: sum(depth >= level for depth in depths) for level in range(1, 112)
    }
    expected = [
        (".".join("d" * level), "object", n, n) for level, n in counts_by_level.items()
    ]
    assert_same_rows(
        queries.payload_schema_discovery(lake.spark, lake.folder), expected
    )


def test_traversal_steps_scale_with_document_depth_not_width(lake_of, monkeypatch):
    original_aggregate = aggregate

    def aggregate_with_step_limit(steps, *args):
        return original_aggregate(
            when(F.size(steps) <= 20, steps).otherwise(raise_error("too many steps")),
            *args,
        )

    monkeypatch.setattr(F, "aggregate", aggregate_with_step_limit)
    lake = lake_of(raw_details=[{"data": '{"a":[' + ",".join(["{}"] * 500) + "]}"}])
    result_df = queries.payload_schema_discovery(lake.spark, lake.folder)
    assert_same_rows(result_df, [("a", "array", 1, 1), ("a[]", "object", 500, 1)])


def test_schema_drift_ignores_type_mismatches_and_invalid_bodies(lake_of):
    body = '{"cries":{"old":1},"cries":{"new":null},"forms":[5,"{\\"no\\":1}",{"x":{"y":1}}],"stats":{"no":1}}'
    lake = lake_of(
        detail_responses=[
            detail_response(1, "a", body=body),
            detail_response(2, "a", body='{"no":1} more'),
        ]
    )
    expected = [(path, 1, at(1), at(1)) for path in ("cries.new", "forms[].x")]
    assert_same_rows(queries.schema_drift(lake.spark, lake.folder), expected)


def test_quarantine_and_type_mismatch_report_agree_on_duplicate_keys(lake_of):
    lake = lake_of(
        raw_details=[{"data": '{"id":"x","id":2}'}, {"data": '{"id":1,"id":"x"}'}]
    )
    assert_same_rows(
        queries.decode_misfit_report(lake.spark, lake.folder), [("id", "string", 1, 1)]
    )
    quarantined_df = typed_job_quarantine(lake.spark, lake.folder)
    assert_same_rows(quarantined_df, [('{"id":1,"id":"x"}', "misfit", None, None)])
