"""Tests that compare the distributed operators with brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, groupby, pairwise

import pytest

from tallydock.operators import baskets
from tallydock.operators.accounts import find_underpriced_sales
from tallydock.operators.audits import has_nulls, is_unique
from tallydock.operators.baskets import find_frequent_pairs
from tallydock.operators.graphs import (
    find_descendants,
    find_connected_components,
    resolve_roots,
)
from tallydock.operators.ranking import build_descending_order, add_row_numbers
from tallydock.operators.skew import explode_sequence
from tallydock.queries import opportunities
from tallydock.schema import LINE_ITEMS
from tallydock.session import create_report_df
from tests.support import (
    assert_tables_equal,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def find_reachable_nodes(start, edges: list[tuple]) -> set:
    visited = {start}
    while frontier := {b for a, b in edges if a in visited} - visited:
        visited |= frontier
    return visited


@pytest.mark.parametrize(
    ("values", "nulls", "unique"),
    [
        ([1, 2, 3], False, True),
        ([1, 1, 2], False, False),
        ([1, 2, None], True, False),
        ([], False, True),
    ],
)
def test_uniqueness_check_fails_on_single_null_and_passes_on_empty_table(
    spark, values, nulls, unique
):
    df = create_report_df(spark, [[value] for value in values], "`a.b` int")
    assert (has_nulls(df, "a.b"), is_unique(df, "a.b")) == (nulls, unique)


def test_resolve_roots_handles_long_chains_cycles_and_cycle_descendants(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    parents = dict(pairwise(chain)) | {
        chain[-1]: None,
        300: 301,
        301: 300,
        302: 303,
        303: 304,
        304: 302,
        305: None,
    }
    parents |= {node: rng.randrange(290, node) for node in range(306, 400)}

    def find_root_and_depth(node: int) -> tuple:
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = resolve_roots(
        create_report_df(spark, parents.items(), "node int, parent int")
    )
    assert collect_sorted_rows(roots_df) == sort_rows(
        (node, *find_root_and_depth(node)) for node in parents
    )


def test_find_descendants_handles_deep_chains_multiple_parents_and_cycles(spark):
    edges = [
        *pairwise(range(40)),
        (0, 50),
        (0, 51),
        (50, 52),
        (51, 52),
        (60, 61),
        (61, 60),
        (61, 52),
        (70, 70),
        (0, 1),
    ]
    rows = [*edges, (None, 80), (81, None), (None, None)]
    nodes = {node for row in rows for node in row} - {None}
    result_df = find_descendants(create_report_df(spark, rows, "parent int, child int"))
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, member) for node in nodes for member in find_reachable_nodes(node, edges)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_connected_components_of_path_star_and_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *pairwise(range(100, 170)),
        *((199, n) for n in range(170, 200)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    undirected_edges = edges + [(b, a) for a, b in edges]
    component_ids = {
        node: min(find_reachable_nodes(node, undirected_edges))
        for node in {a for a, _ in undirected_edges}
    }
    components_df = find_connected_components(
        create_report_df(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("min_orders", "large_order"), [(3, 1), (3, 6), (3, 64), (1, 6), (4, 6)]
)
def test_frequent_pairs_are_exact_for_any_large_order_threshold(
    table, min_orders, large_order
):
    rng = random.Random(large_order)
    sizes = [100, 90, 70, 30, 30, 12, 12, 7, *[1, 2, 3, 5] * 20]
    orders = [sorted(rng.sample(range(100, 200), size)) for size in sizes]
    lines = [
        (None, str(product), 1, None, f"T-{n}")
        for n, order in enumerate(orders)
        for product in order
    ]
    invalid_lines = [
        (None, "100", 0, None, "T-9"),
        (None, None, 1, None, "T-999"),
        (None, "100", 1, None, None),
    ]

    item_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    assert collect_sorted_rows(
        find_frequent_pairs(
            table(LINE_ITEMS, lines + lines[:50] + invalid_lines),
            min_orders,
            large_order,
        )
    ) == [
        (
            str(a),
            str(b),
            n,
            item_counts[a],
            item_counts[b],
            pytest.approx(n * len(orders) / (item_counts[a] * item_counts[b])),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_orders
    ]


def test_cross_sell_pairs_match_sql_for_null_blank_and_duplicate_lines_without_broadcast(
    spark, spark_settings, tmp_path
):
    rng = random.Random(0)
    products = [None, "", " ", "p", "P", "p ", *["hot"] * 20, *map(str, range(150))]
    orders = [None, *["", "A", "B", "C"] * 60, *map(str, range(100))]
    lines = [
        (None, rng.choice(products), rng.choice([None, -1, *range(9)]), None, order)
        for order in orders * 4
    ]
    data_dir = write_tables(tmp_path, {LINE_ITEMS: lines + lines[::2]})
    expected = run_sql(data_dir, opportunities.CROSS_SELL_PAIRS_SQL)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_tables_equal(opportunities.cross_sell_pairs(spark, data_dir), expected)


def test_large_orders_without_frequent_pairs_yield_no_candidates(table, monkeypatch):
    lines = [
        (None, str(order_ids), 1, None, str(order))
        for order_ids in combinations(range(20), 3)
        for order in order_ids
    ]
    count_cooccurrences = baskets._count_meetings
    candidate_counts = []

    def count_cooccurrences_spy(*args):
        cooccurrences_df = count_cooccurrences(*args)
        candidate_counts.append(cooccurrences_df.count())
        return cooccurrences_df

    monkeypatch.setattr(baskets, "_count_meetings", count_cooccurrences_spy)
    assert (
        collect_sorted_rows(find_frequent_pairs(table(LINE_ITEMS, lines))),
        candidate_counts,
    ) == ([], [0, 0])


def test_large_orders_are_looked_up_only_for_pairs_that_can_reach_min_support(
    table, monkeypatch
):
    orders = ["abcx", "abyz", "ab", "ac", "ad", "bc", "bc", "bd", "bd"]
    lines = [
        (None, product, 1, None, str(n))
        for n, order in enumerate(orders)
        for product in order
    ]
    add_large_orders = baskets._add_held_orders
    candidate_pairs = []

    def add_large_orders_spy(candidates_df, *args):
        candidate_pairs.extend(
            collect_sorted_rows(candidates_df.select("product_a", "product_b"))
        )
        return add_large_orders(candidates_df, *args)

    monkeypatch.setattr(baskets, "_add_held_orders", add_large_orders_spy)
    pairs_df = find_frequent_pairs(table(LINE_ITEMS, lines), large_order=2)
    assert (
        candidate_pairs
        == collect_sorted_rows(pairs_df.select("product_a", "product_b"))
        == [("a", "b"), ("b", "c")]
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_row_numbers_and_running_sums_continue_across_range_partitions(
    spark, spark_settings, group
):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a", "a", "a", "b"]), n, rng.choice([None, -5, 0, 3, 3, 8]))
        for n in range(400)
    ]

    def get_group_key(row: tuple) -> str:
        return (row[0] or "") if group else ""

    expected = []
    for _, group_rows in groupby(
        sorted(
            rows, key=lambda r: (get_group_key(r), r[2] is None, -(r[2] or 0), r[1])
        ),
        get_group_key,
    ):
        group_rows = list(group_rows)
        running_sums = accumulate(row[2] or 0 for row in group_rows)
        expected += [
            (*row, n, total)
            for n, (row, total) in enumerate(
                zip(group_rows, running_sums, strict=True), 1
            )
        ]

    df = create_report_df(spark, rows, "team string, id int, amount int")
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(
            add_row_numbers(df, build_descending_order("amount", "id"), group, "amount")
        ) == sort_rows(expected)


def test_explode_sequence_crosses_chunk_boundaries(spark):
    limits = [1, 999, 1000, 1001, 2500]
    exploded_df = explode_sequence(
        create_report_df(spark, [[limit] for limit in limits], "top bigint"), "top", "n"
    )
    assert collect_sorted_rows(exploded_df) == [
        (limit, n) for limit in limits for n in range(1, limit + 1)
    ]


@pytest.mark.parametrize(("paid", "found"), [("0.27", []), ("0.26", [(0,)])])
def test_price_exactly_at_threshold_is_not_underpriced(table, paid, found):
    totals = [paid, "0.30", "0.30", "0.30", Decimal("0.60") - Decimal(paid)]
    lines_df = table(
        LINE_ITEMS,
        [
            (None, "P-1", 3, total, None, account)
            for account, total in enumerate(totals)
        ],
    )
    assert (
        collect_sorted_rows(find_underpriced_sales(lines_df).select("account_id"))
        == found
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_prices_match_sql_for_null_blank_and_duplicate_lines_with_hot_products(
    spark, spark_settings, tmp_path, copies
):
    rng = random.Random(0)
    products = [None, " ", "p", "P", "p ", *["", "hot"] * 200, *map(str, range(600))]
    accounts = [None, *[0] * 50, *range(-1, 400)]
    quantities = [None, -1, *range(20)]
    totals = [None, "-1.00", "0.00", *(f"{n}.37" for n in range(30))]
    lines = [
        (
            None,
            rng.choice(products),
            rng.choice(quantities),
            rng.choice(totals),
            None,
            rng.choice(accounts),
        )
        for _ in range(8000)
    ]
    data_dir = write_tables(tmp_path, {LINE_ITEMS: lines * copies})
    expected = run_sql(data_dir, opportunities.PRICE_OPPORTUNITIES_SQL)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_tables_equal(
            opportunities.price_opportunities(spark, data_dir), expected
        )


@pytest.mark.parametrize(
    "lines",
    [[], [(None, "P-1", 0, "1.00", None, 1), (None, None, 1, "1.00", None, None)]],
)
def test_empty_or_invalid_lines_yield_no_price_opportunities(
    table, spark_settings, lines
):
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(find_underpriced_sales(table(LINE_ITEMS, lines))) == []
        )
