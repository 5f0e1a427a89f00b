"""Read access to graph nodes and links, and the Parquet-backed graph implementation."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.phrases import known
from caregraph.functions.terms import TERM_COLUMNS
from caregraph.graph.model import NODE_TABLES, Link, Node, Table, get_record_columns
from caregraph.operators.joins import semi_join, lookup_join
from caregraph.sources.schemas import parse_schema
from caregraph.sources.tables import ID_CODEC, KeyedTable, get_latest_versions
from caregraph.workspace import materialize_in_memory, materialize, map_concurrently

LOAD_TIME = "loaded_at"
_REJECT_COLUMNS = parse_schema("dataset, reason, record")


class Graph(ABC):
    """A property graph represented as one DataFrame per node label and link type."""

    @abstractmethod
    def records(self, table: Table) -> DataFrame:
        """Return a table with all the columns from :func:`get_record_columns`."""

    def records_at(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the :meth:`records` matching ``keys``: nodes by their key, links by their ``near_end``."""
        key_expr = table.near_end if isinstance(table, Link) else table.key_from()
        keyed_df = self.records(table).withColumn("_key", F.expr(key_expr))
        return semi_join(keyed_df, "_key", keys).select(*get_record_columns(table))

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize an intermediate result for reuse. Single-patient graphs do this in memory."""
        return materialize(df, purpose)

    def is_fully_linked(self, node: Node) -> bool:
        """Return whether every node with this label is known to be linked to all existing nodes it references."""
        return False

    def rows(self, table: Table) -> DataFrame:
        """Return the key and property columns of a table."""
        return self.records(table).select(*table.columns)

    def nodes(self, node: Node) -> DataFrame:
        """Return the nodes with the given label."""
        if node.is_dictionary:
            return (
                self.rows(Node.CODE)
                .filter(F.col("code_system") == node.label)
                .drop("code_system")
            )
        return self.rows(node)

    def node_keys(self, node: Node) -> DataFrame:
        """Return a ``key`` column with the label's node keys, in the format that links use."""
        return self.nodes(node).selectExpr(f"{node.key_from()} AS key")

    def match(
        self, df: DataFrame, column: str, node: Node, column_values: DataFrame
    ) -> DataFrame:
        """Add a ``has_<column>`` flag that is true where ``column`` holds the key of an existing node.

        ``column_values`` provides the column's values and is cheaper to compute than ``df``.
        """
        flag_col = f"has_{column}"
        keys = self.node_keys(node).selectExpr(
            f"key AS {column}", f"true AS {flag_col}"
        )
        return lookup_join(df, keys, column, "left").withColumn(
            flag_col, F.col(flag_col).isNotNull()
        )

    def links(self, link: Link, src: str = "src", dst: str = "dst") -> DataFrame:
        """Return the links of one type, using ``src`` and ``dst`` as the endpoint column names."""
        return self.records(link).toDF(src, dst, *link.properties)

    def current_links(
        self, link: Link, src: str = "src", dst: str = "dst"
    ) -> DataFrame:
        """Return :meth:`links`, excluding those superseded by a later version of the owning record."""
        if link.owner is None:
            return self.links(link, src, dst)
        return filter_current_links(
            self.links(link), link, self.records(link.owner)
        ).toDF(src, dst, *link.properties)


def filter_current_links(
    links_df: DataFrame, link: Link, owners_df: DataFrame
) -> DataFrame:
    """Keep only the links that the records in ``owners_df`` currently reference."""
    endpoint = F.explode(link.pointer) if link.names_several else F.col(link.pointer)
    references_df = owners_df.select(
        F.col("id").alias(link.naming_end), endpoint.alias(link.named_end)
    )
    return links_df.join(references_df, list(link.key), "left_semi")


class StoredGraph(Graph):
    """A graph stored as Parquet tables under ``folder``. Tables that have not been written yet read as empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, table: Table) -> KeyedTable:
        """Return the underlying table. Its ``loaded_at`` column records when a load last changed each row."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/{table.folder}",
            {**get_record_columns(table), LOAD_TIME: "timestamp"},
            (
                [table.near_end, table.far_end]
                if isinstance(table, Link)
                else list(table.key)
            ),
            folder_by="code_system" if table is Node.CODE else None,
            codec=ID_CODEC,
        )

    def records(self, table: Table) -> DataFrame:
        return self.table(table).read().drop(LOAD_TIME)

    def records_at(self, table: Table, keys: DataFrame) -> DataFrame:
        if isinstance(table, Link):
            lookup_keys = keys.toDF(table.near_end)
        else:
            lookup_keys = (
                keys.toDF("key").select("key.*")
                if len(table.key) > 1
                else keys.toDF(*table.key)
            )
        return self.table(table).read_keys(lookup_keys).drop(LOAD_TIME)

    def match(
        self, df: DataFrame, column: str, node: Node, column_values: DataFrame
    ) -> DataFrame:
        # Avoid shuffling a large table: probe its buckets with the distinct values and return only the missing keys.
        # Once Spark knows how few keys are missing, it broadcasts them, so the input is not shuffled either.
        node_table = self.table(node.table)
        flag_col = f"has_{column}"
        if len(node_table.keys) > 1 or not node_table.is_large():
            return super().match(df, column, node, column_values)
        missing_df = self.keep(
            node_table.missing_keys(column_values.toDF(*node_table.keys)),
            "missing-keys",
        )
        missing_df = missing_df.toDF(column).withColumn(flag_col, F.lit(False))
        return lookup_join(df, missing_df, column, "left").withColumn(
            flag_col, F.isnull(flag_col) & F.col(column).isNotNull()
        )

    def versions(self) -> dict[str, int]:
        """Return the latest version of each written table, keyed by its path relative to the graph folder."""
        latest_versions = {}
        for pattern in ("nodes/*", "links/*/*", "terms"):
            for path, version in get_latest_versions(
                self.spark, f"{self.folder}/{pattern}"
            ).items():
                latest_versions[
                    "/".join(path.split("/")[-len(pattern.split("/")) :])
                ] = version
        return latest_versions

    @property
    def terms(self) -> KeyedTable:
        """The terms of every description loaded so far. The dictionaries keep only one description per code."""
        return KeyedTable(
            self.spark, f"{self.folder}/terms", TERM_COLUMNS, list(TERM_COLUMNS)
        )

    @property
    def rejects(self) -> KeyedTable:
        """Source rows, as JSON, for which a node could not be created because its key was null."""
        return KeyedTable(
            self.spark, f"{self.folder}/rejects", _REJECT_COLUMNS, list(_REJECT_COLUMNS)
        )

    def compact(self) -> None:
        """Compact each table's updates into a single version."""
        tables = [*map(self.table, (*NODE_TABLES, *Link)), self.terms, self.rejects]
        map_concurrently(self.spark, KeyedTable.compact, tables)


class PatientLookupGraph(StoredGraph):
    """A stored graph for single-patient lookups. Intermediate results stay in memory, never in the workspace."""

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        return materialize_in_memory(df)


class PlaceholderFilteredGraph(Graph):
    """A graph view that excludes placeholder codes for missing values and the many links that point to them."""

    def __init__(self, graph: Graph):
        self._graph = graph

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        return self._graph.keep(df, purpose)

    def records(self, table: Table) -> DataFrame:
        df = self._graph.records(table)
        if table is Node.CODE:
            return df.filter(known("code").isNotNull())
        if isinstance(table, Link) and table.target.table is Node.CODE:
            return df.filter(
                known("dst" if table.target.is_dictionary else "dst.code").isNotNull()
            )
        return df
