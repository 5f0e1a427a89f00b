"""Incremental refresh of the stored patient views, with a change log for each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.deliveries.graph_updates import apply_to_graph
from caregraph.deliveries.lines import ENCOUNTER_FILE
from caregraph.deliveries.upserts import delivery_numbers
from caregraph.graph.store import StoredGraph
from caregraph.portal.charts import StoredCharts
from caregraph.portal.graph_view import (
    FLAT_COLUMNS,
    as_view,
    flatten_details,
    view_load,
)
from caregraph.sources.export import Export
from caregraph.sources.schemas import parse_schema
from caregraph.sources.tables import KeyedTable

_LOG_COLUMNS = parse_schema("delivery bigint, encounter, change_kind") | FLAT_COLUMNS


class PatientViews:
    """Materialized graph view of every patient, backed by the graph's :class:`StoredCharts`.

    ``log`` has one row per delivery and encounter whose flattened view row changed in that delivery. Its
    ``change_kind`` is ``added``, ``removed``, ``moved`` (to another patient) or otherwise ``changed``. The other
    columns hold the new values, or the old values for a removed row.
    """

    def __init__(self, graph: StoredGraph):
        self._graph = graph
        self._charts = StoredCharts(graph)
        self.log = KeyedTable(
            graph.spark,
            f"{graph.folder}/charts/changes",
            _LOG_COLUMNS,
            ["encounter", "delivery"],
        )

    def read(self) -> DataFrame:
        """Return the nested view as currently stored."""
        stored = self._charts.read()
        return as_view(stored.charts, stored.dictionaries)

    def apply(self, export: Export, delivery: int) -> None:
        """Load one delivery's encounters from the export and recompute only their view rows.

        Deliveries must be applied in order. Reapplying the latest one completes it if it was interrupted, and is
        otherwise a no-op. Earlier deliveries are skipped because they would overwrite later corrections.
        """
        if delivery < int(self.log.last_tag() or 0):
            return
        if self.log.last_tag() != str(delivery):
            # Refresh first so that changes from other loads are not attributed to this delivery.
            self._charts.refresh()
            self.log.put(self.log.read().limit(0), tag=str(delivery))
        charts_were_current = self._charts.are_current()
        lines = export["export_lines"].filter(F.col("delivery") == delivery)
        apply_to_graph(
            self._graph, export.replacing(export_lines=lines), [ENCOUNTER_FILE]
        )

        def write_change_log(old: DataFrame, new: DataFrame) -> None:
            changes = diff_views(flatten_details(old), flatten_details(new))
            self.log.put(
                changes.withColumn("delivery", F.lit(delivery).cast("bigint")),
                tag=str(delivery),
            )

        self._charts.refresh(write_change_log, after_one_load=charts_were_current)


def diff_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the encounters that differ between two flattened views, each with its ``change_kind`` and latest row."""

    def pack_row(df: DataFrame, alias: str) -> DataFrame:
        return df.select("encounter", F.struct(*df.columns).alias(alias))

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old.patient") != F.col("new.patient"), "moved")
        .otherwise("changed")
    )
    diff = (
        pack_row(before, "old")
        .join(pack_row(after, "new"), "encounter", "full")
        .filter("NOT old <=> new")
    )
    changes = diff.select(
        change_kind.alias("change_kind"), F.coalesce("new", "old").alias("row")
    )
    return changes.select("change_kind", "row.*")


def refresh_patient_views(
    spark: SparkSession, source_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Materialize the view from the export, apply each delivery's encounters in order, and return the change log.

    The initial load is skipped if the graph in ``graph_dir`` already has a view.
    """
    export = Export(spark, source_dir)
    graph = StoredGraph(spark, graph_dir) if graph_dir else None
    if graph is None or not StoredCharts(graph).exist():
        graph = view_load(export).write(graph_dir)
        StoredCharts(graph).refresh()
    views = PatientViews(graph)
    for delivery in delivery_numbers(export["export_lines"]):
        views.apply(export, delivery)
    return views.log.read()
