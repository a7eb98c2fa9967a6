import random
from collections import Counter
from datetime import datetime
from itertools import pairwise, permutations, product
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from martlet.operators.lineage import impact
from martlet.operators.lineage.components import connected_components
from martlet.operators.lineage.cycles import TooManyCyclesError, simple_cycles
from martlet.operators.lineage.graph import LineageGraph, edge_writes
from martlet.operators.lineage.models import compute_build_levels
from martlet.operators.lineage.reach import (
    all_pairs_shortest_paths,
    estimate_reach,
    shortest_paths_from,
)
from martlet.operators.lineage.reach_totals import Reachability
from martlet.plans import lineage, lineage_sql
from martlet.sources.landed import source_scan
from martlet.sources.scratch import RollingCheckpoint
from martlet.sources.warehouse import Warehouse
from martlet.stores.lineage import LineageStore
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    write_source_tables,
    run_sql,
    tuples,
)


def tangle(seed):
    rng = random.Random(seed)
    return {(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(42)}


def chain(length):
    names = [f"c{i}" for i in range(length)]
    random.Random(0).shuffle(names)
    return set(pairwise(names))


def hourglass(width):
    upstream, downstream = ([f"{prefix}{i}" for i in range(width)] for prefix in "ab")
    return {
        *product(upstream, ["hub"]),
        *product(["hub"], downstream),
        *pairwise(["b0", *"cdefghij"]),
    }


GRAPHS = {"tangle": tangle(4), "chain": chain(40), "hourglass": hourglass(40)}


def links(spark, edges):
    return make_df(spark, "source string, target string", sorted(edges))


def shortest_path_lengths(edges):
    """Return ``(source, target, hops)`` for all reachable pairs, running a BFS from each node."""
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    paths = []
    for start in adjacency:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for target in adjacency.get(node, ()):
                if target not in hops:
                    hops[target] = hops[node] + 1
                    queue.append(target)
        paths += [(start, node, hops[node]) for node in queue[1:]]
    return sorted(paths)


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def test_all_pairs_shortest_paths_match_bfs(spark, edges):
    assert tuples(
        all_pairs_shortest_paths(links(spark, edges))
    ) == shortest_path_lengths(edges)


def test_shortest_paths_from_selected_roots(spark, edges):
    root_names = [source for source, _ in sorted(edges)[::5]] + ["no node"]
    roots_df = make_df(spark, "name string", [(name,) for name in root_names])
    expected = [path for path in shortest_path_lengths(edges) if path[0] in root_names]
    assert tuples(shortest_paths_from(links(spark, edges), roots_df)) == expected


@pytest.mark.parametrize(("hub_degree", "step"), [(4, 1), (4, 3), (1, 3)])
def test_reachability_totals_and_nearest_are_independent_of_hub_degree(
    spark, hub_degree, step
):
    edges = tangle(4) | tangle(5) | hourglass(9)
    weights = {
        node: 3**n for n, node in enumerate(sorted({*sum(edges, ())})[::step][-39:])
    }
    weights_df = make_df(spark, "node string, weight long", list(weights.items()))
    reachability = Reachability(
        links(spark, edges), weights_df.select("node") if step > 1 else None, hub_degree
    )

    totals, nearest = Counter(), {}
    for source, target, hops in shortest_path_lengths(edges):
        totals[source] += weights.get(target, 0)
        if step == 1 or target in weights:
            nearest[source] = min(nearest.get(source, (hops, target)), (hops, target))
    assert (
        dict(tuples(reachability.totals(weights_df).filter("weight != 0"))) == +totals
    )
    assert {row[0]: row[1:] for row in tuples(reachability.nearest())} == nearest


def test_large_hub_counts_are_exact_without_materializing_pairs(spark, monkeypatch):
    width = 20_000
    original_save = RollingCheckpoint.save
    row_counts = []

    def save_and_count(checkpoint, df):
        saved_df = original_save(checkpoint, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(RollingCheckpoint, "save", save_and_count)
    edges = [
        edge
        for n in range(width)
        for edge in pairwise([f"s{n}", f"a{n}", "hub", f"b{n}"])
    ]
    nodes_df = make_df(
        spark,
        "name string",
        [(name,) for name in {e[i] for e in edges for i in (0, 1)}],
    )
    graph = LineageGraph(
        nodes_df, links(spark, edges).toDF("source_name", "target_name"), None
    )

    lineage_counts = index_by_key(impact.count_full_lineage(graph), "node")
    assert lineage_counts["a7"][2:] == (1, 1, width + 1, width + 1, width + 3)
    assert lineage_counts["b7"][2:] == (
        2 * width + 1,
        2 * width + 1,
        0,
        0,
        2 * width + 2,
    )
    exposure = index_by_key(
        impact.compute_upstream_exposure(graph, nodes_df.filter("name LIKE 's%'")),
        "node",
    )
    assert (exposure["a7"][1:], exposure["b7"][1:]) == ((1, 1, "s7"), (width, 3, "s0"))
    assert max(row_counts) <= 3 * len(edges)


def test_connected_components_match_bfs(spark, edges):
    component_ids = {node: node for edge in edges for node in edge} | {"alone": "alone"}
    for node, other, _ in shortest_path_lengths(edges | {edge[::-1] for edge in edges}):
        component_ids[node] = min(component_ids[node], other)
    sizes = Counter(component_ids.values())
    nodes_df = make_df(spark, "node string", [(node,) for node in component_ids])
    assert tuples(connected_components(nodes_df, links(spark, edges))) == sorted(
        (node, component_id, sizes[component_id])
        for node, component_id in component_ids.items()
    )


def test_reach_estimate_is_exact_for_small_graphs(spark, edges):
    reach_counts = Counter(source for source, _, _ in shortest_path_lengths(edges))
    out_degrees = Counter(source for source, target in edges if source != target)
    expected = sorted(
        (node, out_degrees[node], reach_counts[node]) for node in reach_counts
    )
    assert tuples(estimate_reach(links(spark, edges))) == expected


def test_reach_estimate_is_within_tolerance_above_sketch_size(spark):
    leaf_edges = {(f"hub{n % 3}", f"leaf{n // 2}") for n in range(24_000)}
    hub_edges = {("hub0", "hub1"), ("hub1", "hub2"), ("hub2", "hub0"), ("top", "hub0")}
    estimates = index_by_key(
        estimate_reach(links(spark, leaf_edges | hub_edges)), "node"
    )
    assert estimates["top"].direct_targets == 1
    assert [row.estimated_reach for row in estimates.values()] == pytest.approx(
        [12_002] * 4, 0.1
    )


def test_reach_estimate_job_covers_every_node(spark, source_dir):
    expected = {
        row[0]: row[3] for row in run_sql(source_dir, lineage_sql.LINEAGE_FULL)[1]
    }
    estimates_df = lineage.lineage_reach_estimate(spark, source_dir)
    assert dict(tuples(estimates_df, "node", "estimated_reach")) == expected


def test_lists_each_cycle_of_complete_graph_once(spark):
    expected = [
        (" -> ".join(cycle), cycle[0], length)
        for length in range(1, 6)
        for cycle in permutations("abcde", length)
        if cycle[0] == min(cycle)
    ]
    assert tuples(simple_cycles(links(spark, product("abcde", repeat=2)))) == sorted(
        expected
    )


@pytest.mark.parametrize("hub", [set(), hourglass(150)], ids=["plain", "with a hub"])
def test_simple_cycles_match_dfs(spark, hub):
    edges = hub | {
        (f"{seed}{a}", f"{seed}{b}") for seed in range(12) for a, b in tangle(seed)
    }
    edges |= {(end, "hub") for start, end in hub if start == "hub"}

    def find_cycles(path):
        for target in (target for source, target in edges if source == path[-1]):
            if target == path[0]:
                yield " -> ".join(path), path[0], len(path)
            elif target > path[0] and target not in path:
                yield from find_cycles([*path, target])

    expected = [cycle for start in dict(edges) for cycle in find_cycles([start])]
    assert tuples(simple_cycles(links(spark, edges))) == sorted(expected)


def test_cycle_search_prunes_acyclic_paths_between_cycles(spark):
    layers = [["a"], *([f"m{depth}x", f"m{depth}y"] for depth in range(30)), ["y"]]
    edges = {
        edge
        for upstream, downstream in pairwise(layers)
        for edge in product(upstream, downstream)
    }
    edges |= {("a", "b"), ("b", "a"), ("y", "z"), ("z", "y")}
    cycles_df = simple_cycles(links(spark, edges), max_paths=10)
    assert tuples(cycles_df, "cycle_path") == [("a -> b",), ("y -> z",)]


def test_cycle_search_avoids_quadratic_paths_through_hub(spark):
    spokes = [f"n{i}" for i in range(20_000)]
    edges = {*product(spokes, ["z"]), *product(["z"], spokes)}
    cycles_df = simple_cycles(links(spark, edges), max_paths=len(spokes))
    assert tuples(cycles_df) == sorted((f"{spoke} -> z", spoke, 2) for spoke in spokes)


def test_cycle_search_raises_when_max_paths_is_exceeded(spark):
    with pytest.raises(TooManyCyclesError, match="max_paths"):
        simple_cycles(links(spark, permutations("abcdefghij", 2)), max_paths=500)


def test_build_levels_use_longest_path_and_flag_cycles(spark):
    dependencies = {
        f"m{n}": [f"m{n - 1}", *(["m0"] if n % 10 == 5 else [])] for n in range(150)
    }
    dependencies |= {
        "x": ["y", "m149"],
        "y": ["x"],
        "below": ["m3", "y"],
        "self": ["self"],
    }
    models_df = make_df(
        spark,
        "model_name string, dependencies array<string>",
        list(dependencies.items()),
    )
    levels = index_by_key(compute_build_levels(models_df), "model_name")
    assert [levels[f"m{n}"].build_level for n in range(150)] == list(range(150))
    assert {name for name, row in levels.items() if row.blocked} == {
        "x",
        "y",
        "below",
        "self",
    }


@pytest.fixture(scope="module")
def project(tmp_path_factory):
    """Create a models directory where two sources feed a fact via staging and intermediate models."""
    models_dir = tmp_path_factory.mktemp("project") / "my models"
    files = {
        "staging/a b+c%é/orders.sql": "{{ source('shop', 'orders') }}",
        "staging/lines.sql": '{{source("shop","lines")}}',
        "items.sql": "{{ ref('orders') }}\njoin {{ ref('lines') }}",
        "marts/sums.sql": "{{ ref('items') }}",
        "marts/fact.sql": "{{ ref('orders') }} -- {{ ref('sums') }}",
        "marts/empty.sql": "",
        "marts/notes.md": "{{ ref('ignored') }}",
    }
    for name, text in files.items():
        (models_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (models_dir / name).write_text(text)
    return str(models_dir)


def test_model_scan_exports_queryable_lineage_graph(spark, project, warehouse):
    for _ in range(2):
        models_df = lineage.lineage_model_scan(
            spark, "unused", warehouse.root, models_dir=project
        )
    assert index_by_key(models_df, "model_name")["orders"] == (
        "staging/a b+c%é/orders.sql",
        "orders",
        "staging",
        ["shop.orders"],
    )
    export_path = "exports/model_lineage_20250701_000000/json"
    table_names = ("nodes", "edges", "transformations")
    graph = LineageGraph(
        *(
            warehouse.table(f"{export_path}/{name}", "json").read()
            for name in table_names
        )
    )
    assert [df.count() for df in graph.tables().values()] == [8, 7, 6]

    roots_df = make_df(spark, "name string", [("fact",), ("shop.orders",), ("typo",)])
    assert tuples(impact.count_full_lineage(graph, roots_df)) == [
        ("fact", True, 6, 7, 0, 0, 7),
        ("shop.orders", True, 0, 0, 4, 5, 5),
        ("typo", False, 0, 0, 0, 0, 0),
    ]
    subgraphs_df = impact.extract_subgraphs(graph, roots_df)
    assert Counter(tuples(subgraphs_df, "root", "side", "kind")) == {
        ("fact", "upstream", "node"): 6,
        ("fact", "upstream", "edge"): 7,
        ("shop.orders", "downstream", "node"): 4,
        ("shop.orders", "downstream", "edge"): 5,
        ("typo", None, "not_found"): 1,
    }


def test_model_scan_includes_hidden_files_and_raises_on_missing_directory(
    spark, tmp_path
):
    file_paths = [".drafts/c.sql", "_legacy/b.sql", "a.sql", "staging/_base.sql"]
    for file_path in file_paths:
        (tmp_path / file_path).parent.mkdir(exist_ok=True)
        (tmp_path / file_path).write_text("select 1")
    models_df = lineage.lineage_model_scan(spark, "unused", models_dir=str(tmp_path))
    assert sorted(index_by_key(models_df, "file_path")) == file_paths
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        lineage.lineage_model_scan(
            spark, "unused", models_dir=str(tmp_path / "missing")
        )


def test_scanned_model_lineage_is_queryable_from_new_session(
    spark, project, warehouse, tmp_path
):
    writes = [
        {"kind": "node", "name": name, "owner": "bi"} for name in ("fact", "chart")
    ]
    writes += [
        {"kind": "edge", "source_name": s, "target_name": "chart"}
        for s in ("fact", "sums")
    ]
    source_dir = write_source_tables(
        tmp_path, lineage_writes=[write | {"seq": n} for n, write in enumerate(writes)]
    )
    tables_per_run = []
    for _ in range(2):
        lineage.scanned_model_lineage(
            spark, source_dir, warehouse.root, models_dir=project, nodes=[]
        )
        tables_per_run.append(
            list(map(tuples, LineageStore(warehouse).graph().tables().values()))
        )
    assert tables_per_run[0] == tables_per_run[1] and len(tables_per_run[0][1]) == 8

    reopened_store = LineageStore(Warehouse(spark.newSession(), warehouse.root))
    impact_by_node = index_by_key(reopened_store.impact(), "node")
    assert impact_by_node["fact"][1:] == ("both", True, 6, 1, 0, "low")
    assert impact_by_node["shop.lines"][1:] == ("scanned", False, 0, 5, 4, "medium")
    assert tuples(
        reopened_store.surroundings(["lines", "typo"]).filter(
            "hops IS NULL OR hops < 3"
        )
    ) == [
        ("lines", "affected", "items", 1),
        ("lines", "affected", "sums", 2),
        ("lines", "ancestor", "shop.lines", 1),
        ("lines", "reader", "items", None),
        ("typo", "not_found", None, None),
    ]


def test_impact_analysis_persists_affected_nodes_for_selected_roots(
    spark, awkward_dir, warehouse
):
    selected_nodes = ["n1", "n3"]
    counts_df = lineage.lineage_impact_analysis(
        spark, awkward_dir, warehouse.root, nodes=selected_nodes
    )
    expected_sql = (
        f"FROM ({lineage_sql.LINEAGE_IMPACT_ANALYSIS}) WHERE node IN ('n1', 'n3')"
    )
    assert_matches_sql(counts_df, awkward_dir, expected_sql)
    impact_nodes_df = warehouse.table("impact_nodes").read()
    assert (
        impact_nodes_df.count()
        == sum(row.affected_nodes for row in counts_df.collect())
        > 0
    )


def test_transformation_with_many_inputs_expands_to_all_edges_across_partitions(spark):
    inputs = [f"in{n}" for n in range(950)]
    outputs = ["x", "y", "z"]
    write = {
        "kind": "transformation",
        "input_tables": inputs * 2,
        "output_tables": outputs,
    }
    edges_df = edge_writes(make_df(spark, "lineage_writes", [write]))
    assert tuples(edges_df, "source_name", "target_name") == sorted(
        product(inputs, outputs)
    )
    assert edges_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_node_and_edge_upserts_are_idempotent(spark, awkward_dir, warehouse):
    rejects_per_run = []
    for _ in range(2):
        nodes_df = lineage.lineage_node_upsert(spark, awkward_dir, warehouse.root)
        edges_df = lineage.lineage_edge_upsert(spark, awkward_dir, warehouse.root)
        rejects_per_run.append(tuples(warehouse.table("lineage_edges_rejects").read()))
    assert_matches_sql(nodes_df, awkward_dir, lineage_sql.LINEAGE_NODE_UPSERT)
    assert_matches_sql(edges_df, awkward_dir, lineage_sql.LINEAGE_EDGE_UPSERT)
    assert rejects_per_run[0] == rejects_per_run[1]
    assert {row[-1] for row in rejects_per_run[0]} >= {"source", "target"}


def test_lists_subgraph_for_every_node(spark, tmp_path):
    edges = chain(13)
    writes = [
        {"kind": "node", "name": f"c{n}", "object_type": "mart"} for n in range(13)
    ]
    writes += [
        {
            "kind": "edge",
            "source_name": source,
            "target_name": target,
            "object_type": "feeds",
        }
        for source, target in edges
    ]
    rows = [
        {"seq": n, "written_at": datetime(2025, 6, 1), **row}
        for n, row in enumerate(writes)
    ]
    subgraphs_df = lineage.lineage_subgraphs(
        spark, write_source_tables(tmp_path, lineage_writes=rows)
    )
    assert Counter(tuples(subgraphs_df, "root", "kind")) == {
        (f"c{n}", kind): 12 for n in range(13) for kind in ("node", "edge")
    }


def test_report_includes_hubs_orphans_and_cycles(spark, awkward_dir, warehouse):
    lineage.lineage_report(spark, awkward_dir, warehouse.root)
    for section in ("top_connected", "orphans", "cycles"):
        section_df = warehouse.report(f"lineage/20250701_000000/{section}")
        assert_matches_sql(
            section_df, awkward_dir, getattr(lineage_sql, f"LINEAGE_{section.upper()}")
        )


def test_report_passes_max_paths_to_cycle_search(spark, empty_dir):
    with mock.patch.object(
        lineage, "simple_cycles", wraps=simple_cycles
    ) as simple_cycles_spy:
        lineage.lineage_report(spark, empty_dir, max_paths=7)
    assert simple_cycles_spy.call_args.args[1] == 7


def test_export_preserves_all_fields_and_rejects_unsupported_format(
    spark, awkward_dir, warehouse
):
    lineage.lineage_export(spark, awkward_dir, warehouse.root)
    graph = LineageGraph.from_writes(source_scan(spark, awkward_dir, "lineage_writes"))
    for name, expected_df in graph.tables().items():
        exported_df = warehouse.table(
            f"exports/lineage_20250701_000000/json/{name}", "json"
        ).read()
        assert tuples(exported_df) == tuples(expected_df)
    with pytest.raises(ValueError, match="unsupported format"):
        lineage.lineage_export(spark, awkward_dir, file_format="graphml")


def test_completed_paths_are_not_checkpointed_in_later_iterations(spark, monkeypatch):
    original_save = RollingCheckpoint.save
    row_counts = []

    def save_and_count(checkpoint, df):
        saved_df = original_save(checkpoint, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(RollingCheckpoint, "save", save_and_count)
    disjoint_edges = {(f"a{n}", f"b{n}") for n in range(5_000)}
    chain_edges = set(pairwise(f"c{n}" for n in range(20)))
    expected = [
        *shortest_path_lengths(chain_edges),
        *((*edge, 1) for edge in disjoint_edges),
    ]
    assert tuples(
        all_pairs_shortest_paths(links(spark, disjoint_edges | chain_edges))
    ) == sorted(expected)
    assert sum(count >= len(disjoint_edges) for count in row_counts) <= 2
