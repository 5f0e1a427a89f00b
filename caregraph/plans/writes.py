"""Building blocks for load plans. Expressions are SQL evaluated over a dataset's cleaned rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from caregraph.functions.cleaning import MISSING_TEXT
from caregraph.graph.model import Link, Node, Table
from caregraph.graph.store import Graph
from caregraph.operators.merge import OVERWRITE_ALWAYS, identity_mapping

NO_DESCRIPTION = f"'{MISSING_TEXT}'"

# Deduplicate rows for the same node or link by keeping the last one in the source file.
LAST_LINE_ORDER = ("line_no",)


@dataclass(frozen=True)
class Write:
    """A single write from a dataset to a table.

    ``values``, ``order`` and ``overwrites`` have the same meaning as in ``Upsert``. ``reshape`` transforms the
    cleaned rows into the rows to write, and ``complete`` enriches them with data from the graph's nodes.
    ``dictionary`` is the code system label to write codes under, unless a column supplies it.
    """

    table: Table
    values: Mapping[str, str]
    order: Sequence[str] = ()
    overwrites: str = OVERWRITE_ALWAYS
    reshape: Callable[[DataFrame], DataFrame] | None = None
    complete: Callable[[DataFrame, Graph], DataFrame] | None = None
    dictionary: Node | None = None

    def over(self, reshape: Callable[[DataFrame], DataFrame]) -> "Write":
        """Return a copy of this write that applies ``reshape`` to its input rows."""
        return replace(self, reshape=reshape)


@dataclass(frozen=True)
class RejectionRule:
    """Selects the raw rows that produce a null key for ``node``, so that they can be quarantined."""

    node: Node
    reason: str
    pick: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadPlan:
    """The cleaning step and writes for one dataset. ``main`` is the table that holds its records.

    ``repeats_are_copies`` indicates that exported rows with the same id are always exact duplicates.
    """

    dataset: str
    clean: Callable[[DataFrame], DataFrame]
    main: Table
    writes: Sequence[Write]
    rejection: RejectionRule | None = None
    repeats_are_copies: bool = False

    @property
    def tables(self) -> list[Table]:
        """The tables that the plan writes."""
        return list(dict.fromkeys(write.table for write in self.writes))

    def pointers(self, table: Table) -> dict[str, str]:
        """Return the single-valued foreign keys stored on ``table``. Array-valued ones are set by the node write."""
        link_values = {
            write.table: write.values
            for write in self.writes
            if isinstance(write.table, Link)
        }
        owned_links = (
            link
            for link in link_values
            if link.owner is table and not link.names_several
        )
        return {link.pointer: link_values[link][link.named_end] for link in owned_links}

    def foreign_ends(self, link: Link) -> dict[str, Node]:
        """Return the endpoints of ``link`` that may not exist. The others are created from the same row as the link."""
        return {
            endpoint: node
            for endpoint, node in link.ends.items()
            if node.table not in self.tables
        }


def nodes(node: Node, order: Sequence[str] = (), **column_exprs: str) -> Write:
    """Upsert nodes with all their properties. Those not in ``column_exprs`` are read from columns of the same name."""
    return Write(node, identity_mapping(*node.columns) | column_exprs, order)


def links(
    link: Link,
    src: str = "",
    dst: str = "",
    order: Sequence[str] = (),
    **properties: str,
) -> Write:
    """Upsert links, setting the given ``properties``. An omitted endpoint is read from its label's key columns."""
    return Write(
        link,
        {
            "src": src or link.source.key_from(),
            "dst": dst or link.target.key_from(),
            **properties,
        },
        order,
    )


def has_description(description: str) -> str:
    """Return a SQL predicate that checks that ``description`` is not the missing-value placeholder."""
    return f"({description} <> {NO_DESCRIPTION})"


def codes(
    code_system: Node | str, code: str, description: str, overwrites: str | None = None
) -> Write:
    """Upsert code dictionary entries. ``code_system`` is either a node label or a column that holds the label.

    The write takes the maximum non-placeholder description for each code. Unless ``overwrites`` is given,
    that value overwrites the stored description, while the placeholder never does.
    """
    dictionary = code_system if isinstance(code_system, Node) else None
    return Write(
        Node.CODE,
        {
            "code_system": f"'{dictionary.label}'" if dictionary else code_system,
            "code": code,
            "description": description,
        },
        order=(has_description(description),),
        overwrites=overwrites or has_description(description),
        dictionary=dictionary,
    )
