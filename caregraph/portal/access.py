"""Per-patient access control for the graph.

The access scope follows fixed paths outwards from the patient. Traversal stops at providers,
organizations and payers, because they link to other patients. Only current links are followed, so a
record reassigned by a correction leaves the scope of its previous patient.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_TEXT
from caregraph.graph.model import Link, Node, Table
from caregraph.graph.store import Graph
from caregraph.graph.surroundings import Surroundings, around
from caregraph.graph.traversal import get_neighbourhood
from caregraph.loading.loader import Load
from caregraph.operators.joins import semi_join, lookup_join
from caregraph.operators.reshape import tagged_union, union_all
from caregraph.sources.export import Export
from caregraph.workspace import materialize_in_memory

_PARTY_LINKS = {
    Node.PROVIDER: Link.WAS_PROVIDER_FOR_ENCOUNTER,
    Node.ORGANIZATION: Link.WAS_ORGANIZATION_FOR_ENCOUNTER,
    Node.PAYER: Link.BILLED_TO,
}
_LINKS_TO_RECORDS_WITH_IDS = (Link.IMPLEMENTED_CAREPLAN, Link.PERFORMED_IMAGING_STUDY)
_CLINICAL_NODE_LINKS = (
    Link.PERFORMED_PROCEDURE,
    Link.USED_DEVICE,
    Link.PRESCRIBED_MEDICINE,
    Link.RECORDED_ALLERGY,
)
SCOPE_LINKS = (
    Link.HAD_ENCOUNTER,
    Link.HAS_CLAIM,
    Link.HAS_TRANSACTION,
    Link.HAS_PAYER,
    *_PARTY_LINKS.values(),
    *_LINKS_TO_RECORDS_WITH_IDS,
)
_VISIBLE_LABELS = {
    *(
        node
        for link in (*SCOPE_LINKS, *_CLINICAL_NODE_LINKS, Link.HAS_ENCOUNTER_CLASS)
        for node in link.ends.values()
    ),
    *(node for node in Node if node.table is Node.CODE),
}


def access_scope(graph: Graph, patient_id: str | None = None) -> DataFrame:
    """Return one row per patient and accessible node (``node_label``, ``node_id``), for all patients or for one.

    Care plans and imaging studies with a missing id share one placeholder node, which mixes the
    records of many patients. It is excluded from every scope.
    """

    def follow_links(source_nodes: DataFrame, links: DataFrame) -> DataFrame:
        return lookup_join(
            links, source_nodes.withColumnRenamed("node_id", "via"), "via"
        ).drop("via")

    graph = around(graph, patient_id)
    party_links = {node.label: link for node, link in _PARTY_LINKS.items()}
    encounter_parties = get_neighbourhood(
        graph, Node.ENCOUNTER, patient=Link.HAD_ENCOUNTER, **party_links
    ).drop("node")
    encounter_parties = graph.keep(
        encounter_parties.filter("patient IS NOT NULL"), "visits"
    )
    encounters = encounter_parties.selectExpr("patient", "key AS node_id")
    claims = follow_links(
        encounters, graph.current_links(Link.HAS_CLAIM, "via", "node_id")
    )
    owned_nodes = {
        Node.PATIENT.label: graph.nodes(Node.PATIENT).selectExpr(
            "id AS patient", "id AS node_id"
        ),
        Node.ENCOUNTER.label: encounters,
        Node.CLAIM.label: claims,
        Node.CLAIM_TRANSACTION.label: follow_links(
            claims, graph.current_links(Link.HAS_TRANSACTION, "via", "node_id")
        ),
    }
    payers = {
        Node.PAYER.label: graph.links(Link.HAS_PAYER, "patient", "node_id").select(
            "patient", "node_id"
        )
    }
    parties = encounter_parties.unpivot(
        "patient", list(party_links), "node_label", "node_id"
    ).dropna()
    records = {
        link.target.label: graph.links(link, "via", "node_id")
        for link in _LINKS_TO_RECORDS_WITH_IDS
    }
    records = follow_links(
        encounters,
        tagged_union(records, "node_label").filter(F.col("node_id") != MISSING_TEXT),
    )

    # An encounter, claim or transaction has one current parent, so only the other nodes need deduplicating.
    shared_nodes = union_all(
        [tagged_union(payers, "node_label"), parties, records]
    ).distinct()
    return union_all([tagged_union(owned_nodes, "node_label"), shared_nodes]).select(
        "patient", "node_label", "node_id"
    )


class PatientGraph(Graph):
    """A single patient's subgraph: the nodes in scope, their clinical and code nodes, and the links among them.

    This is a drop-in replacement for ``Graph`` that prevents access to other patients' data.
    """

    def __init__(self, graph: Graph, patient_id: str):
        self._around = Surroundings(graph, patient_id)

    def records(self, table: Table) -> DataFrame:
        df = self._around.records(table)
        nodes_by_key = (
            table.ends if isinstance(table, Link) else {table.key_from(): table}
        )
        if not all(node in _VISIBLE_LABELS for node in nodes_by_key.values()):
            return df.limit(0)
        if table is Node.CODE:
            return df.join(self._codes, list(table.key), "left_semi")

        # ``Surroundings`` also includes parties referenced only by a claim or a provider, so filter those out.
        for key, node in nodes_by_key.items():
            if node in _PARTY_LINKS:
                in_scope_ids = self._scope.filter(
                    F.col("node_label") == node.label
                ).select("node_id")
                df = semi_join(df, key, in_scope_ids).select(*df.columns)
        return df

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize_in_memory(df)

    @cached_property
    def _scope(self) -> DataFrame:
        return materialize_in_memory(access_scope(self._around))

    @cached_property
    def _codes(self) -> DataFrame:
        def get_referenced_codes(link: Link) -> DataFrame:
            code_exprs = (
                ("dst.*",)
                if link.target is Node.CODE
                else (f"'{link.target.label}' AS code_system", "dst AS code")
            )
            return self._around.links(link).selectExpr(*code_exprs)

        referenced_codes = union_all(
            get_referenced_codes(link)
            for link in Link
            if link.target.table is Node.CODE
        )
        return materialize_in_memory(referenced_codes.distinct())


def patient_access_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ``SCOPE_LINKS`` into a new graph and return every patient's access scope."""
    return access_scope(Load.of_tables(Export(spark, source_dir), SCOPE_LINKS).write())
