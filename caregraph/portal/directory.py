"""Patient login against the stored graph, reading only the index partition that contains the entered name.

The graph's patient table is keyed by id, so a lookup by name requires a full scan. The source files also require
a full scan, and they still contain patients who have closed their accounts.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.phrases import known
from caregraph.graph.model import Node
from caregraph.graph.removal import closed_accounts, remove_patients
from caregraph.graph.store import StoredGraph
from caregraph.loading.loader import Load
from caregraph.operators.joins import anti_join
from caregraph.portal.charts import MIN_BUCKETS
from caregraph.portal.login import resolve_logins
from caregraph.sources.export import Export
from caregraph.sources.schemas import parse_schema
from caregraph.sources.tables import KeyedTable
from caregraph.workspace import materialized, new_scratch_path, scratch

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["full_name", "id"]


class PatientNameIndex:
    """Index of patients by name, stored in the graph's ``directory`` folder. Supports one writer and many readers.

    Patients whose first or last name is the missing-value sentinel are excluded. Otherwise, entering the sentinel
    at login would expose their records.
    """

    def __init__(self, graph: StoredGraph):
        self._graph = graph
        self._patients = graph.table(Node.PATIENT)
        folder = f"{graph.folder}/directory"
        key_schema = parse_schema(", ".join(_KEY_COLUMNS))
        # Each write to the entries table is tagged with the patient table version it reflects.
        entry_schema = key_schema | parse_schema("first_name, last_name")
        self._entries = KeyedTable(
            graph.spark,
            f"{folder}/entries",
            entry_schema,
            _KEY_COLUMNS,
            min_buckets=MIN_BUCKETS,
        )
        # Reverse index from patient id to every name it has been indexed under, used to find stale entries.
        self._filed = KeyedTable(
            graph.spark, f"{folder}/filed", key_schema, _KEY_COLUMNS[::-1]
        )

    def exists(self) -> bool:
        """Return whether at least one refresh has completed."""
        return self._entries.exists()

    def is_current(self) -> bool:
        """Return whether the patient table is unchanged since the last refresh."""
        return self._entries.last_tag() == str(self._patients.last_version())

    def refresh(self) -> None:
        """Reindex patients written since the last refresh, or rebuild the index if the change history is unavailable.

        An interrupted refresh is completed by the next one.
        """
        version = str(self._patients.last_version())
        if self._entries.last_tag() == version:
            return
        if (changed_ids := self._changed_ids()) is None:
            all_entries = _to_index_entries(self._patients.read())
            self._filed.replace(all_entries)
            self._entries.replace(all_entries, tag=version)
            return
        with materialized(
            _to_index_entries(self._patients.read_keys(changed_ids))
        ) as new_entries:
            stale_keys = self._filed.read_keys(changed_ids).join(
                new_entries, _KEY_COLUMNS, "left_anti"
            )
            # Write the reverse index first so that a failure cannot leave an orphaned entry.
            self._filed.put(new_entries)
            self._entries.put(new_entries, remove=stale_keys, tag=version)

    def read(self) -> DataFrame:
        """Return the ``id``, ``first_name`` and ``last_name`` of all indexed patients as of the last refresh."""
        return self._entries.read().drop("full_name")

    def log_in(self, first_name: str | None, last_name: str | None) -> DataFrame:
        """Run :func:`resolve_logins` for a single attempt against the current graph, without writing anything.

        If the index is stale, patients written since the last refresh are read from the graph by id.
        """
        first, last = (F.lit(name).cast("string") for name in (first_name, last_name))
        attempt = self._graph.spark.sql("VALUES (0) AS attempt(message_id)")
        attempt = attempt.withColumns({"first_name": first, "last_name": last})
        return resolve_logins(attempt, self._bearers(_full_name(first, last))).drop(
            "message_id"
        )

    def _bearers(self, full_name: Column) -> DataFrame:
        if self.is_current():
            return self._entries.read_one(full_name)
        matches_name = F.col("full_name") == full_name
        if (changed_ids := self._changed_ids()) is None:
            log.warning(
                "the directory of %s needs a refresh; reading all patients",
                self._graph.folder,
            )
            return _to_index_entries(self._patients.read()).filter(matches_name)
        unchanged_entries = anti_join(
            self._entries.read_one(full_name), "id", changed_ids
        )
        return unchanged_entries.unionByName(
            _to_index_entries(self._patients.read_keys(changed_ids)).filter(
                matches_name
            )
        )

    def _changed_ids(self) -> DataFrame | None:
        version = self._entries.last_tag()
        return self._patients.keys_written_after(int(version)) if version else None


def _full_name(first: Column, last: Column) -> Column:
    return F.upper(F.concat(first, F.lit(" "), last))


def _to_index_entries(patients: DataFrame) -> DataFrame:
    full_name = _full_name(known("first_name"), known("last_name"))
    return patients.select(
        full_name.alias("full_name"), "id", "first_name", "last_name"
    ).dropna()


def log_in_from_graph(
    spark: SparkSession, source_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Run :func:`resolve_logins` for every login in the chat log against a graph's :class:`PatientNameIndex`.

    If ``graph_dir`` has no patient table yet, the export's patients are loaded first, excluding closed accounts.
    """
    export = Export(spark, source_dir)
    graph = StoredGraph(spark, graph_dir or new_scratch_path(spark, "graph"))
    if not graph.table(Node.PATIENT).exists():
        closed_ids = closed_accounts(export["chat_messages"])
        with scratch(spark):
            staging_graph = Load.of_tables(
                Export(spark, source_dir), [Node.PATIENT]
            ).write()
            remove_patients(spark, staging_graph.folder, closed_ids, graph.folder)
    name_index = PatientNameIndex(graph)
    name_index.refresh()
    return resolve_logins(
        export["chat_messages"].filter(F.col("sender") == "login"), name_index.read()
    )
