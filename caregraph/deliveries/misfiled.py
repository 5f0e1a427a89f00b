"""Encounters that were assigned to the wrong patient until a delivery corrected them.

Until the correction, the portal exposed them to the wrong person, which must be reported to the privacy team.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.deliveries.graph_updates import apply_to_graph
from caregraph.deliveries.lines import ENCOUNTER_FILE
from caregraph.deliveries.link_history import PARTY_LINKS, GraphHistory, LinkHistory
from caregraph.functions.text import extract_first_match, upper_columns
from caregraph.graph.model import Link
from caregraph.graph.store import StoredGraph
from caregraph.loading.loader import Load
from caregraph.portal.chat import SUMMARY_REQUEST
from caregraph.sources.export import Export
from caregraph.workspace import new_scratch_path


def find_misfiled_periods(history: LinkHistory, chat_messages: DataFrame) -> DataFrame:
    """Return each period in which an encounter's ``former_patient`` differs from its nullable ``current_patient``.

    ``n_summary_requests`` counts the distinct messages in which the former patient requested the encounter's
    summary at any time, not just during the period.
    """
    patient_periods = history.periods.read().filter(
        F.col("rel_type") == Link.HAD_ENCOUNTER.rel_type
    )
    current_patients = patient_periods.filter("to_delivery IS NULL").selectExpr(
        "encounter", "party AS current_patient"
    )
    closed_periods = patient_periods.filter(
        "to_delivery IS NOT NULL"
    ).withColumnRenamed("party", "former_patient")
    misfiled = closed_periods.join(current_patients, "encounter", "left").filter(
        "NOT former_patient <=> current_patient"
    )

    join_keys = ["encounter", "former_patient"]
    requested_encounter = F.upper(extract_first_match("message", SUMMARY_REQUEST))
    user_messages = chat_messages.filter(F.col("sender") == "user")
    requests = user_messages.select(
        "message_id",
        requested_encounter.alias("encounter"),
        *upper_columns(former_patient="patient")
    )
    request_counts = (
        requests.dropna()
        .groupBy(*join_keys)
        .agg(F.count_distinct("message_id").alias("n_summary_requests"))
    )
    return misfiled.join(request_counts, join_keys, "left").select(
        "encounter",
        "from_delivery",
        "to_delivery",
        "former_patient",
        "current_patient",
        F.coalesce("n_summary_requests", F.lit(0)).alias("n_summary_requests"),
    )


def misfiled_encounters(
    spark: SparkSession, source_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Apply an export's corrections to a graph with history tracking, then run :func:`find_misfiled_periods`.

    If ``graph_dir`` has no history yet, the export's encounters and their parties are loaded first.
    """
    export = Export(spark, source_dir)
    graph = StoredGraph(spark, graph_dir or new_scratch_path(spark, "graph"))
    history = GraphHistory(graph)
    if not history.exists():
        Load.of_tables(export, list(PARTY_LINKS.values())).write(graph.folder)
        history.start()
    apply_to_graph(graph, export, [ENCOUNTER_FILE])
    return find_misfiled_periods(history, export["chat_messages"])
