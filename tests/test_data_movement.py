"""Tests for how often large tables are shuffled and written. All people, records and chat messages are synthetic."""

from collections.abc import Iterator
from dataclasses import replace

import pytest

from caregraph.catalog.inventory import count_links
from caregraph.graph.model import Link, Node
from caregraph.graph.store import StoredGraph
from caregraph.loading.loader import Load
from caregraph.loading.totals import ControlTotals
from caregraph.portal.access import access_scope
from caregraph.session import changed_settings
from caregraph.sources.buckets import BUCKET_BYTES_SETTING
from caregraph.sources.export import Export
from tests.exports import create_df, write_export
from tests.helpers import to_multiset, count_shuffled_rows, shuffles_of_writes

N_PATIENTS, N_VISITS, N_BOOKINGS = 400, 800, 1_600
TABLES = [
    Link.HAD_ENCOUNTER,
    Link.HAS_CLAIM,
    Link.HAS_TRANSACTION,
    Link.WAS_PROVIDER_FOR,
]
BOOKINGS = Node.CLAIM_TRANSACTION.folder
BOOKED = Link.HAS_TRANSACTION.folder
ROLES = Link.WAS_PROVIDER_FOR.folder
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module", autouse=True)
def small_buckets(spark) -> Iterator[None]:
    with changed_settings(spark, {BUCKET_BYTES_SETTING: "16000"}):
        yield


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> Export:
    """Build an export with two encounters per patient, one claim per encounter and two transactions per claim.

    Includes one duplicate transaction and one orphan transaction whose claim does not exist.
    """
    transactions = [{"id": f"t{n}", "claimid": f"c{n // 2}"} for n in range(N_BOOKINGS)]
    claims = [
        {
            "id": f"c{n}",
            "appointmentid": f"e{n}",
            "providerid": "d0",
            "supervisingproviderid": f"d{n % 2}",
        }
        for n in range(N_VISITS)
    ]
    export_dir = write_export(
        tmp_path_factory.mktemp("export"),
        patients=[{"id": f"p{n}"} for n in range(N_PATIENTS)],
        providers=[{"id": "d0"}, {"id": "d1"}],
        encounters=[{"id": f"e{n}", "patient": f"p{n // 2}"} for n in range(N_VISITS)],
        claims=claims,
        claims_transactions=[
            *transactions,
            transactions[-1],
            {"id": "stray", "claimid": "lost"},
        ],
    )
    return Export(spark, export_dir)


@pytest.fixture(scope="module")
def loaded(
    spark, export, tmp_path_factory
) -> tuple[StoredGraph, ControlTotals, dict[str, list[int]]]:
    graph = StoredGraph(spark, str(tmp_path_factory.mktemp("graph")))
    load = Load.of_tables(export, TABLES)
    totals = ControlTotals(spark, str(tmp_path_factory.mktemp("totals")))
    with shuffles_of_writes(BOOKINGS, BOOKED, ROLES) as shuffle_counts:
        load.write_nodes(graph, totals=totals)
        load.write_links(graph, totals=totals)
    return graph, totals, shuffle_counts


@pytest.fixture(scope="module")
def graph(loaded) -> StoredGraph:
    return loaded[0]


def make_claim_transaction_pairs(start: int = 0) -> list[tuple]:
    return [(f"C{n // 2}", f"T{n}") for n in range(start, N_BOOKINGS)]


def test_initial_load_shuffles_and_writes_each_row_once(loaded):
    graph, totals, shuffle_counts = loaded
    assert shuffle_counts[BOOKINGS] == shuffle_counts[BOOKED] == [N_BOOKINGS + 2]
    assert graph.table(Link.HAS_TRANSACTION).is_bucketed() and to_multiset(
        graph.links(Link.HAS_TRANSACTION)
    ) == to_multiset(make_claim_transaction_pairs())
    assert totals["claims_transactions"] == {
        "n_loaded": N_BOOKINGS + 2,
        "n_unlinked": 1,
    }
    assert totals["patients"] == {"n_loaded": N_PATIENTS, "n_unlinked": 0}


def test_hot_key_is_deduplicated_before_shuffle(spark, export):
    ids_df = create_df(spark, "id", [(f"t{n if n % 3 else 0}",) for n in range(3_000)])
    skewed_df = ids_df.crossJoin(
        export["claims_transactions"].filter("id = 't0'").drop("id")
    )
    with shuffles_of_writes(BOOKINGS) as shuffle_counts:
        graph = Load.of_tables(
            export.replacing(claims_transactions=skewed_df), [Node.CLAIM_TRANSACTION]
        ).write()
    assert (
        max(shuffle_counts[BOOKINGS]) < 2_100
        and graph.nodes(Node.CLAIM_TRANSACTION).count() == 2_001
    )


def test_links_with_multiple_roles_are_shuffled_written_and_counted_once(loaded):
    graph, _, shuffle_counts = loaded
    assert shuffle_counts[ROLES] == [2 * N_VISITS]
    role_counts = to_multiset(graph.links(Link.WAS_PROVIDER_FOR).select("role"))
    assert role_counts == {("PRIMARY",): N_VISITS // 2, ("SUPERVISING",): N_VISITS}
    link_counts = dict(count_links(graph).select("rel_type", "n_links").collect())
    assert [link_counts[link.rel_type] for link in TABLES] == [
        N_VISITS,
        N_VISITS,
        N_BOOKINGS,
        role_counts.total(),
    ]


def test_access_scope_does_not_shuffle_already_unique_records(graph):
    scope_df = access_scope(graph)
    assert count_shuffled_rows(scope_df) < N_PATIENTS + 2 * N_VISITS + N_BOOKINGS
    expected_ids = ["P0", "E0", "E1", "C0", "C1", "T0", "T1", "T2", "T3"]
    assert to_multiset(
        scope_df.filter("patient = 'P0'").select("node_id")
    ) == to_multiset([(node_id,) for node_id in expected_ids])


def test_link_endpoint_lookup_shuffles_once_without_hot_key_skew(spark, graph):
    endpoint_ids_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        f"if(id < {N_VISITS}, 'C' || id, 'LOST') AS id"
    )
    claims_table = graph.table(Node.CLAIM)
    missing_df = claims_table.missing_keys(endpoint_ids_df)
    assert claims_table.is_bucketed() and to_multiset(missing_df) == to_multiset(
        [("LOST",)]
    )
    assert count_shuffled_rows(missing_df) == N_VISITS + 2
