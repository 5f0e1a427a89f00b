"""Execute load plans against the graph."""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_NUMBER
from caregraph.functions.terms import TERM_DATASETS, TERM_COLUMNS, extract_terms
from caregraph.graph.model import FIRST_DELIVERY, Link, Node, Table, get_record_columns
from caregraph.graph.store import LOAD_TIME, Graph, StoredGraph
from caregraph.graph.suppression import IS_BLOCKED, Suppressions
from caregraph.loading.totals import (
    PARENT_LINKS,
    ControlTotals,
    get_control_total_write,
)
from caregraph.operators.merge import (
    INSERT_IF_ABSENT,
    IS_CHANGE,
    Upsert,
    Placing,
    StoredRows,
    merge_and_tally,
    merge_exact_duplicates,
    merge_upserts,
    align_upsert_rows,
    identity_mapping,
)
from caregraph.operators.reshape import tagged_union, union_all, unpivot_groups
from caregraph.plans import PLANS
from caregraph.plans.writes import LAST_LINE_ORDER, LoadPlan, Write
from caregraph.sources.export import Export
from caregraph.sources.tables import KeyedTable, collect_key_group_stats
from caregraph.workspace import (
    new_scratch_path,
    run_concurrently,
    map_concurrently,
    scratch,
)

_HAS_BOTH_ENDPOINTS = "has_src AND has_dst"


def _required_node_labels(plan: LoadPlan, tables: Collection[Table]) -> set[Node]:
    """Return the node labels that the plan must read from the graph to write its links in ``tables``."""
    required_labels = set()
    for write in plan.writes:
        if isinstance(write.table, Link) and write.table in tables:
            required_labels.update(plan.foreign_ends(write.table).values())
            if write.complete:
                required_labels.add(write.table.target)
    return required_labels


class Load:
    """A selected subset of the writes for one export.

    Each table is merged and written once, regardless of how many datasets write to it. The result is the same
    as loading the datasets sequentially in load order. All nodes are written before any link. Rows for
    patients who have been removed from the graph are excluded; see :class:`Suppressions`.
    """

    def __init__(self, export: Export, write_filter: Callable[[LoadPlan, Write], bool]):
        self._export = export
        self._takes_part = write_filter
        self._started = datetime.now(UTC)
        self._writes: dict[Table, list[tuple[LoadPlan, Write]]] = defaultdict(list)
        self._cleaned: dict[str, DataFrame] = {}
        for plan in PLANS.values():
            writes = [write for write in plan.writes if write_filter(plan, write)]
            if writes:
                self._cleaned[plan.dataset] = clean_dataset(export, plan.dataset)
            for write in writes:
                self._writes[write.table].append((plan, write))

    @classmethod
    def of_datasets(cls, export: Export, datasets: Collection[str]) -> "Load":
        """Create a load of all writes from ``datasets``."""
        return cls(export, lambda plan, _: plan.dataset in datasets)

    @classmethod
    def of_tables(cls, export: Export, tables: Collection[Table]) -> "Load":
        """Create a load of all writes to ``tables``, plus the nodes required to match and read their links."""
        owners = {table.owner for table in tables if isinstance(table, Link)}
        target_tables = owners.union(
            tables, *(_required_node_labels(plan, tables) for plan in PLANS.values())
        )
        return cls(export, lambda _, write: write.table in target_tables)

    @classmethod
    def with_prerequisites(cls, export: Export, dataset: str) -> "Load":
        """Create a load of one dataset, plus the nodes from upstream datasets that it links to."""
        required_labels = _required_node_labels(PLANS[dataset], PLANS[dataset].tables)
        upstream = list(PLANS)[: list(PLANS).index(dataset)]
        return cls(
            export,
            lambda plan, write: plan.dataset == dataset
            or (plan.dataset in upstream and write.table in required_labels),
        )

    def changes(
        self,
        table: Table,
        graph: Graph,
        read_stored: StoredRows | None = None,
        partitioner: Placing | None = None,
    ) -> DataFrame:
        """Return the rows to insert or update in a table. Links require both endpoints to exist in ``graph``."""
        upserts = self._offers(table, graph)
        columns = get_record_columns(table)
        plan, _ = self._writes[table][0]
        if table is plan.main and plan.repeats_are_copies and not upserts[0].order:
            return merge_exact_duplicates(
                upserts[0], columns, list(table.key), read_stored, partitioner
            )
        if partitioner:

            def filter_and_partition(df: DataFrame) -> DataFrame:
                return partitioner(self._with_both_ends(df, table, graph, upserts))

            return merge_upserts(
                upserts,
                columns,
                list(table.key),
                read_stored,
                place=filter_and_partition,
            )
        changes_df = merge_upserts(
            upserts,
            columns,
            list(table.key),
            read_stored,
            repetitive=table is Node.CODE,
        )
        return self._with_both_ends(changes_df, table, graph, upserts)

    def unmerged(self, table: Table, graph: Graph) -> DataFrame:
        """Return every distinct incoming version of each node or link, without merging to one row per key."""
        upserts = self._offers(table, graph)
        versions_df = union_all(
            align_upsert_rows(upsert, table.columns) for upsert in upserts
        ).distinct()
        return self._with_both_ends(versions_df, table, graph, upserts)

    def write_nodes(
        self, graph: StoredGraph, tag: str = "", totals: ControlTotals | None = None
    ) -> None:
        """Upsert nodes and terms, and write rows whose key is still null to the rejects table.

        If ``tag`` is set, tables whose last write has that tag are skipped. Counts are recorded in ``totals``.
        """
        suppressions = Suppressions(graph)
        if suppressions.digests.exists():
            for dataset, n_blocked in suppressions.take_in(
                self._export, list(self._cleaned)
            ).items():
                if totals:
                    totals.record(dataset, n_blocked=n_blocked)
        with scratch(graph.spark):
            load = self._screened_for(graph)
            steps = load._steps(graph, tag, totals, Node)
            run_concurrently(
                graph.spark,
                partial(load._write_rejects, graph, totals),
                *steps,
                partial(load._write_terms, graph),
            )

    def write_links(
        self, graph: StoredGraph, tag: str = "", totals: ControlTotals | None = None
    ) -> None:
        """Upsert links whose endpoints both exist. See :meth:`write_nodes` for ``tag`` and ``totals``."""
        with scratch(graph.spark):
            run_concurrently(
                graph.spark, *self._screened_for(graph)._steps(graph, tag, totals, Link)
            )

    def write(self, graph_dir: str | None = None) -> StoredGraph:
        """Write nodes and links to the graph in ``graph_dir``, or to a new graph if it is omitted."""
        spark = self._export.spark
        graph = StoredGraph(spark, graph_dir or new_scratch_path(spark, "graph"))
        self.write_nodes(graph)
        self.write_links(graph)
        return graph

    def _screened_for(self, graph: StoredGraph) -> "Load":
        suppressions = Suppressions(graph)
        if not suppressions.digests.exists():
            return self
        return Load(
            suppressions.screen(self._export, list(self._cleaned)), self._takes_part
        )

    def _slowest_first(self, table_type: type[Node | Link]) -> list[Table]:
        tables = [table for table in self._writes if isinstance(table, table_type)]
        return sorted(
            tables,
            key=lambda table: (len(self._writes[table]), len(table.columns)),
            reverse=True,
        )

    def _offers(
        self, table: Table, graph: Graph, counted_write: Write | None = None
    ) -> list[Upsert]:
        """Build the upserts for one table of ``graph``, in load order. ``counted_write`` gets a record count column.

        Records with line numbers take precedence by line. If there is a delivery column, it is the first sort key.
        """
        upserts = []
        for plan, write in self._writes[table]:
            df = self._cleaned[plan.dataset]
            if write.reshape:
                df = write.reshape(df)
            if write.complete:
                df = write.complete(df, graph)
            order = write.order or (
                LAST_LINE_ORDER
                if table is plan.main and "line_no" in df.columns
                else ()
            )
            if "delivery" in df.columns:
                order = ("delivery", *order)
                if table is Node.ENCOUNTER:
                    upserts.append(
                        Upsert(
                            df,
                            {"id": "id", FIRST_DELIVERY: "delivery"},
                            ["-delivery"],
                            INSERT_IF_ABSENT,
                        )
                    )
            count_col = "n_records" if write is counted_write else None
            upserts.append(
                Upsert(
                    df,
                    {**write.values, **plan.pointers(table)},
                    order,
                    write.overwrites,
                    count_col,
                )
            )
        return upserts

    def _matched(
        self, links_df: DataFrame, link: Link, graph: Graph, upserts: list[Upsert]
    ) -> DataFrame:
        """Add ``has_src`` and ``has_dst`` flags indicating whether each endpoint exists."""
        for endpoint, node in link.ends.items():
            if any(
                endpoint in plan.foreign_ends(link) for plan, _ in self._writes[link]
            ):
                keys_df = union_all(
                    align_upsert_rows(upsert, {endpoint: link.key[endpoint]})
                    for upsert in upserts
                )
                links_df = graph.match(links_df, endpoint, node, keys_df)
            else:
                links_df = links_df.withColumn(f"has_{endpoint}", F.lit(True))
        return links_df

    def _with_both_ends(
        self, df: DataFrame, table: Table, graph: Graph, upserts: list[Upsert]
    ) -> DataFrame:
        if isinstance(table, Node) or not any(
            plan.foreign_ends(table) for plan, _ in self._writes[table]
        ):
            return df
        return (
            self._matched(df, table, graph, upserts)
            .filter(_HAS_BOTH_ENDPOINTS)
            .selectExpr(*df.columns)
        )

    def _steps(
        self,
        graph: StoredGraph,
        tag: str,
        totals: ControlTotals | None,
        table_type: type[Node | Link],
    ) -> list[Callable[[], None]]:
        """Return a write step for each pending table of the given type."""

        def is_done(table: Table) -> bool:
            return (
                bool(tag)
                and tag == graph.table(table).last_tag()
                and not self._must_count(table, totals)
            )

        tables = [
            table for table in self._slowest_first(table_type) if not is_done(table)
        ]
        n_buckets = self._buckets_to_merge_in(tables, graph)
        return [
            partial(self._write, graph, tag, totals, table, n_buckets[table])
            for table in tables
        ]

    def _must_count(self, table: Table, totals: ControlTotals | None) -> bool:
        plan, _ = self._writes[table][0]
        return (
            bool(totals)
            and get_control_total_write(plan).table is table
            and "n_loaded" not in totals[plan.dataset]
        )

    def _write(
        self,
        graph: StoredGraph,
        tag: str,
        totals: ControlTotals | None,
        table: Table,
        n_buckets: int,
    ) -> None:
        stored_table, (plan, _) = graph.table(table), self._writes[table][0]
        must_count = self._must_count(table, totals)
        read_stored, partitioner = _choose_merge_strategy(
            table, stored_table, n_buckets
        )
        observation = Observation()
        if must_count:
            changes_df = self._counted_changes(
                plan, graph, read_stored, partitioner, observation
            )
        else:
            changes_df = self.changes(table, graph, read_stored, partitioner)
        stored_table.put(
            changes_df.withColumn(LOAD_TIME, F.lit(self._started)),
            tag=tag,
            placed_in=n_buckets,
        )
        if must_count:
            totals.record(plan.dataset, **observation.get)

    @cached_property
    def _n_rows(self) -> Counter[str]:
        df = tagged_union(
            {dataset: self._export[dataset].select() for dataset in self._cleaned},
            "dataset",
        )
        return Counter(dict(df.groupBy("dataset").count().collect()))

    def _buckets_to_merge_in(
        self, tables: Sequence[Table], graph: StoredGraph
    ) -> dict[Table, int]:
        """Return the merge bucket count for each table; see :meth:`KeyedTable.buckets_to_merge_in`.

        Keys are not scanned if the input fits in one bucket. Each source is scanned once for all its target tables.
        """
        n_buckets = dict.fromkeys(tables, 1)
        keys_by_source = defaultdict(list)
        for table_index, table in enumerate(tables):
            stored_table = graph.table(table)
            if (
                stored_table.buckets_for(
                    sum(self._n_rows[plan.dataset] for plan, _ in self._writes[table])
                )
                > 1
            ):
                for upsert in self._offers(table, graph):
                    key_cols = (
                        F.expr(upsert.values[name]).cast(table.key[name])
                        for name in stored_table.keys
                    )
                    keys_by_source[upsert.rows].append(
                        (F.lit(table_index), F.xxhash64(*key_cols))
                    )
        if keys_by_source:
            key_hash_dfs = (
                unpivot_groups(df, [], keys, ["table", "key_hash"])
                for df, keys in keys_by_source.items()
            )
            group_stats = collect_key_group_stats(union_all(key_hash_dfs))
            for table_index, table in enumerate(tables):
                table_stats = [
                    group for group in group_stats if group.table == table_index
                ]
                n_buckets[table] = graph.table(table).buckets_to_merge_in(table_stats)
        return n_buckets

    def _counted_changes(
        self,
        plan: LoadPlan,
        graph: Graph,
        read_stored: StoredRows | None,
        partitioner: Placing | None,
        observation: Observation,
    ) -> DataFrame:
        """Return :meth:`changes` for the plan's control total write, observing counts before rows are filtered out."""
        table = get_control_total_write(plan).table
        upserts = self._offers(table, graph, get_control_total_write(plan))

        def with_endpoint_flags(df: DataFrame) -> DataFrame:
            return (
                self._matched(df, table, graph, upserts)
                if isinstance(table, Link)
                else df
            )

        # Endpoint matching may shuffle, so it must run before partitioning.
        merge = partial(
            merge_and_tally,
            upserts,
            get_record_columns(table),
            list(table.key),
            read_stored,
        )
        merged_df = (
            merge(place=lambda df: partitioner(with_endpoint_flags(df)))
            if partitioner
            else with_endpoint_flags(merge())
        )
        should_write, has_parent = IS_CHANGE, "true"
        if isinstance(table, Link):
            should_write = f"{IS_CHANGE} AND {_HAS_BOTH_ENDPOINTS}"
            has_parent = f"has_{PARENT_LINKS[plan.dataset][1]}"
        metrics = (
            _sum_or_zero(f"if({has_parent}, 0, n_records)", "n_unlinked"),
            _sum_or_zero("n_records", "n_loaded"),
        )
        return merged_df.observe(observation, *metrics).filter(should_write)

    def _write_rejects(self, graph: StoredGraph, totals: ControlTotals | None) -> None:
        plans = [PLANS[dataset] for dataset in self._cleaned]
        plans = [
            plan
            for plan in plans
            if plan.rejection and plan.rejection.node in self._writes
        ]
        if not plans:
            return
        upserts = [
            Upsert(
                plan.rejection.pick(self._export[plan.dataset]),
                {
                    "dataset": f"'{plan.dataset}'",
                    "reason": f"'{plan.rejection.reason}'",
                    "record": "to_json(struct(*), map('timeZone', 'UTC'))",
                },
                tally=plan.dataset,
            )
            for plan in plans
        ]
        rejects = graph.rejects
        suppressions = Suppressions(graph)
        observation = Observation()
        merged_df = merge_and_tally(
            upserts,
            rejects.columns,
            rejects.keys,
            rejects.read_keys if rejects.exists() else None,
        )
        merged_df = (
            suppressions.mark_rejects(merged_df)
            if suppressions.digests.exists()
            else merged_df
        )
        should_write = (
            f"{IS_CHANGE} AND NOT {IS_BLOCKED}"
            if IS_BLOCKED in merged_df.columns
            else IS_CHANGE
        )
        rejects.put(
            merged_df.observe(
                observation,
                *(_sum_or_zero(plan.dataset, plan.dataset) for plan in plans),
            ).filter(should_write)
        )
        for plan in plans:
            # A row that is only missing its state is still loaded, so it does not count as rejected.
            if totals and plan.rejection.node is plan.main:
                totals.record(plan.dataset, n_rejected=observation.get[plan.dataset])

    def _write_terms(self, graph: StoredGraph) -> None:
        term_datasets = {
            plan.dataset for plan, _ in self._writes.get(Node.CODE, ())
        }.intersection(TERM_DATASETS)
        if term_datasets:
            description_dfs = {
                dataset: self._cleaned[dataset].select("code", "description")
                for dataset in term_datasets
            }
            terms_df = extract_terms(
                tagged_union(description_dfs, "dataset").filter(
                    F.col("code") != MISSING_NUMBER
                )
            )
            graph.terms.upsert(Upsert(terms_df, identity_mapping(*TERM_COLUMNS)))


def _choose_merge_strategy(
    table: Table, stored_table: KeyedTable, n_buckets: int
) -> tuple[StoredRows | None, Placing | None]:
    """Return a reader for the stored rows and a partitioner for incoming rows that would fill ``n_buckets``."""
    if not stored_table.exists():
        return None, (
            partial(stored_table.place, n_buckets=n_buckets) if n_buckets > 1 else None
        )
    # Pruning by incoming keys is not worth the cost if they cover much of the table or the table is small.
    if n_buckets > 1 and 2 * n_buckets >= stored_table.n_buckets():
        n_partitions = max(n_buckets, stored_table.n_buckets())
        return lambda _: stored_table.read_for_join().hint(
            "merge"
        ), lambda df: df.repartition(n_partitions, *table.key)
    return (
        (lambda _: stored_table.read())
        if table is Node.CODE
        else stored_table.read_keys
    ), None


def _sum_or_zero(count_expr: str, alias: str) -> Column:
    return F.expr(f"coalesce(sum({count_expr}), 0) AS {alias}")


class DerivedGraph(Graph):
    """The graph that a full load of an export would produce, computed lazily and never persisted."""

    def __init__(self, export: Export):
        self._export = export
        self._derived: dict[Table, DataFrame] = {}

    def records(self, table: Table) -> DataFrame:
        if table not in self._derived:
            self._derived[table] = Load(
                self._export, lambda _, write: write.table is table
            ).changes(table, self)
        return self._derived[table]


def clean_dataset(export: Export, dataset: str) -> DataFrame:
    """Apply the load plan's cleaning step to a dataset."""
    return PLANS[dataset].clean(export[dataset])


def load_file(
    spark: SparkSession,
    dataset: str,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> tuple[StoredGraph, Export]:
    """Load one dataset from ``source_dir`` into the graph in ``graph_dir``.

    The load is idempotent and preserves data written by other loads. If ``graph_dir`` is omitted, a new
    graph is created and the nodes that the dataset links to are also loaded from the same directory.
    """
    export = Export(spark, source_dir, {dataset: file_name} if file_name else None)
    load = (
        Load.of_datasets(export, [dataset])
        if graph_dir
        else Load.with_prerequisites(export, dataset)
    )
    return load.write(graph_dir), export
