"""Suppression list that prevents removed patients and their records from being reloaded into a graph.

The graph stores a SHA-256 digest of each removed id rather than the id itself. Every load checks its
rows against this list, so the patients do not have to be specified again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text
from caregraph.graph.model import Node
from caregraph.graph.store import StoredGraph
from caregraph.operators.joins import semi_join, lookup_join, split_by_bloom_filter
from caregraph.operators.reshape import tagged_union
from caregraph.sources.export import Export
from caregraph.sources.records import CLINICAL_FILES
from caregraph.sources.schemas import parse_schema
from caregraph.sources.tables import ID_CODEC, KeyedTable
from caregraph.workspace import materialize, map_concurrently

# Columns to check per dataset. A row is blocked if any of them holds the id of a removed node with that label.
SUPPRESSION_COLUMNS: dict[str, dict[str, Node]] = {
    "patients": {"id": Node.PATIENT},
    "encounters": {"id": Node.ENCOUNTER, "patient": Node.PATIENT},
    "claims": {"id": Node.CLAIM, "appointmentid": Node.ENCOUNTER},
    "claims_transactions": {"id": Node.CLAIM_TRANSACTION, "claimid": Node.CLAIM},
    "payer_transitions": {"patient": Node.PATIENT},
    **{dataset: {"encounter": Node.ENCOUNTER} for dataset in CLINICAL_FILES},
    "careplans": {"id": Node.CAREPLAN, "encounter": Node.ENCOUNTER},
    "imaging_studies": {"id": Node.IMAGING_STUDY, "encounter": Node.ENCOUNTER},
}
SUPPRESSION_LABELS = {
    node for columns in SUPPRESSION_COLUMNS.values() for node in columns.values()
}

IS_BLOCKED = "_is_blocked"

# Datasets whose rows are referenced by child records.
_PARENT_DATASETS = ("encounters", "claims")
_BLOCKED_COLUMNS = parse_schema("source, dataset, n_blocked bigint")


class Suppressions:
    """The suppression list of ids removed from a graph.

    The ``blocked`` table reports ``n_blocked``, the number of rows excluded by the latest load of each
    ``dataset``, per ``source`` (export or deliveries).
    """

    def __init__(self, graph: StoredGraph):
        self._graph = graph
        folder = f"{graph.folder}/removals"
        columns = parse_schema("digest binary, node_label")
        self.digests = KeyedTable(
            graph.spark, f"{folder}/suppressed", columns, list(columns)
        )
        self.blocked = KeyedTable(
            graph.spark, f"{folder}/blocked", _BLOCKED_COLUMNS, ["source", "dataset"]
        )

    def add(
        self, keys: Mapping[Node, DataFrame], inherited: "Suppressions | None" = None
    ) -> None:
        """Suppress the ids in ``keys`` (one single-column DataFrame per label) and all entries of ``inherited``."""
        labeled_keys = tagged_union(
            {node.label: df.toDF("key") for node, df in keys.items()}, "node_label"
        )
        digests = labeled_keys.select(
            _hash_key(F.col("key")).alias("digest"), "node_label"
        )
        self.digests.put(
            (
                digests.union(inherited.digests.read()) if inherited else digests
            ).distinct()
        )

    def take_in(self, export: Export, datasets: Sequence[str]) -> dict[str, int]:
        """Count the blocked rows in ``datasets``, which must be in load order, and record the counts.

        An export may contain encounters and claims of a removed patient that were never loaded. These are
        also suppressed so that their child records are blocked. Delivery rows are checked individually and
        never extend the list.
        """
        checked_datasets = [
            dataset for dataset in datasets if dataset in SUPPRESSION_COLUMNS
        ]
        if not checked_datasets:
            return {}
        sources = {
            name: "deliveries" if "delivery" in export[name].columns else "export"
            for name in checked_datasets
        }

        def get_blocked_rows(dataset: str) -> DataFrame:
            return self._marked(export[dataset], SUPPRESSION_COLUMNS[dataset]).filter(
                IS_BLOCKED
            )

        for dataset in checked_datasets:
            if dataset in _PARENT_DATASETS and sources[dataset] == "export":
                node = SUPPRESSION_COLUMNS[dataset]["id"]
                ids = self.without_removed(
                    get_blocked_rows(dataset).select(F.upper("id").alias("id")),
                    {"id": node},
                )
                self.add({node: self._graph.table(node).missing_keys(ids)})

        blocked_df = tagged_union(
            {
                dataset: get_blocked_rows(dataset).select()
                for dataset in checked_datasets
            },
            "dataset",
        )
        counts = dict.fromkeys(checked_datasets, 0) | dict(
            blocked_df.groupBy("dataset").count().collect()
        )
        values_sql = ", ".join(
            f"('{sources[dataset]}', '{dataset}', {count}L)"
            for dataset, count in counts.items()
        )
        self.blocked.put(
            export.spark.sql(f"VALUES {values_sql}").toDF(*_BLOCKED_COLUMNS)
        )
        return counts

    def screen(self, export: Export, datasets: Sequence[str]) -> Export:
        """Return the export with blocked rows filtered out of ``datasets``.

        The filtered data is materialized in the workspace because a load reads each dataset several times per table.
        """

        def filter_dataset(name: str) -> tuple[str, DataFrame]:
            return name, materialize(
                self.without_removed(export[name], SUPPRESSION_COLUMNS[name]),
                "screened",
                ID_CODEC,
            )

        checked_datasets = [name for name in datasets if name in SUPPRESSION_COLUMNS]
        return export.replacing(
            **dict(map_concurrently(export.spark, filter_dataset, checked_datasets))
        )

    def without_removed(
        self, df: DataFrame, references: Mapping[str, Node]
    ) -> DataFrame:
        """Drop rows where any SQL expression in ``references`` yields the id of a removed node with that label."""
        return (
            self._marked(df, references).filter(f"NOT {IS_BLOCKED}").select(*df.columns)
        )

    def without_removed_lines(self, lines: DataFrame) -> DataFrame:
        """Drop raw CSV lines that contain a removed patient or encounter id anywhere, even if malformed."""
        line_key = ["file_name", "delivery", "line_no"]
        tokens = lines.select(
            *line_key,
            F.explode(F.split(F.upper("line_text"), r"[^\p{L}\p{N}_-]+")).alias("word"),
        )
        digests = tokens.select(*line_key, _hash_key(F.col("word")).alias("digest"))
        blocked_lines = semi_join(
            digests, "digest", self._digests_of(Node.PATIENT, Node.ENCOUNTER)
        )
        return lines.join(blocked_lines, line_key, "left_anti").select(*lines.columns)

    def mark_rejects(self, rejects: DataFrame) -> DataFrame:
        """Add an ``IS_BLOCKED`` flag that is true for rejects referencing a removed patient or encounter."""
        nodes = (Node.PATIENT, Node.ENCOUNTER)
        return self._marked(
            rejects,
            {
                f"get_json_object(record, '$.{node.label.lower()}')": node
                for node in nodes
            },
        )

    def _marked(self, df: DataFrame, references: Mapping[str, Node]) -> DataFrame:
        lookups = []
        for reference, node in references.items():
            # A missing id maps to the placeholder node, whereas a missing foreign key matches nothing.
            key = clean_text("id") if reference == "id" else F.upper(F.expr(reference))
            lookups.append((_hash_key(key), self._digests_of(node)))

        def flag_blocked(result_df: DataFrame) -> DataFrame:
            for digest, digests in lookups:
                digests = digests.selectExpr("digest AS _digest", "true AS _is_listed")
                result_df = lookup_join(
                    result_df.withColumn("_digest", digest), digests, "_digest", "left"
                )
                result_df = result_df.withColumn(
                    IS_BLOCKED, F.col(IS_BLOCKED) | F.col("_is_listed").isNotNull()
                )
                result_df = result_df.drop("_digest", "_is_listed")
            return result_df

        df = df.withColumn(IS_BLOCKED, F.lit(False))
        if not self.digests.is_large():
            return flag_blocked(df)
        unmatched_df, candidates_df = split_by_bloom_filter(df, lookups)
        return unmatched_df.unionByName(flag_blocked(candidates_df))

    def _digests_of(self, *nodes: Node) -> DataFrame:
        return (
            self.digests.read()
            .filter(F.col("node_label").isin([node.label for node in nodes]))
            .select("digest")
        )


def _hash_key(key: Column) -> Column:
    return F.unhex(F.sha2(key, 256))
