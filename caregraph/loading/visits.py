"""Loaders for encounters, claims and claim transactions.

Each loader takes the same source directory, file name and graph directory as :func:`load_file`, and returns
the records read back from the graph. Stale links from earlier versions of a record remain in the graph but
are excluded from the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import Link, Node
from caregraph.graph.traversal import get_neighbourhood
from caregraph.loading.loader import load_file
from caregraph.loading.records import with_list_columns

_ENCOUNTER_LINKS = {
    "encounterclass": Link.HAS_ENCOUNTER_CLASS,
    "encounter_code": Link.HAS_ENCOUNTER_CODE,
    "diagnosis_code": Link.ENCOUNTER_DIAGNOSIS,
    "patient": Link.HAD_ENCOUNTER,
    "provider": Link.WAS_PROVIDER_FOR_ENCOUNTER,
    "organization": Link.WAS_ORGANIZATION_FOR_ENCOUNTER,
    "payer": Link.BILLED_TO,
}


def load_encounters(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Encounter nodes, linked to their class, codes and any existing parties. Return one row per encounter."""
    graph, _ = load_file(spark, "encounters", source_dir, file_name, graph_dir)
    encounters_df = get_neighbourhood(graph, Node.ENCOUNTER, **_ENCOUNTER_LINKS).select(
        "node.*", *_ENCOUNTER_LINKS
    )
    return encounters_df.withColumns(
        {
            name: F.col(name).cast("bigint")
            for name in ("encounter_code", "diagnosis_code")
        }
    )


def load_claims(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Claim nodes, linked to encounter, diagnoses, and payers and providers by role. Return one row per claim."""
    graph, _ = load_file(spark, "claims", source_dir, file_name, graph_dir)

    def get_roles(link: Link) -> DataFrame:
        return graph.current_links(link).selectExpr(
            "dst AS key", "src AS place", "concat(src, ':', role) AS item"
        )

    diagnoses_df = graph.current_links(Link.CLAIM_DIAGNOSIS)
    return with_list_columns(
        get_neighbourhood(graph, Node.CLAIM, encounter=Link.HAS_CLAIM).select(
            "key", "node.*", "encounter"
        ),
        diagnosis_codes=diagnoses_df.selectExpr(
            "src AS key", "CAST(dst AS bigint) AS place", "dst AS item"
        ),
        payer_roles=get_roles(Link.IS_PAYER_FOR),
        provider_roles=get_roles(Link.WAS_PROVIDER_FOR),
    ).drop("key")


def load_claim_transactions(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load ClaimTransaction nodes, preserving nulls, and link them to their claims. Return one row per transaction."""
    graph, _ = load_file(spark, "claims_transactions", source_dir, file_name, graph_dir)
    transactions_df = get_neighbourhood(
        graph, Node.CLAIM_TRANSACTION, claim=Link.HAS_TRANSACTION
    )
    return transactions_df.selectExpr("node.*", "claim IS NOT NULL AS linked")
