"""Resolve parent pointers to their root by pointer jumping."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all
from caregraph.workspace import materialize, materialized


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` ancestor of each ``node`` and its distance in ``hops``, given one ``parent`` per node.

    Both are null for a node that is in a cycle or leads into one. Each iteration advances an unresolved node
    to its ancestor's pointer, doubling the distance covered. Every unresolved acyclic chain has a node that
    resolves in the next iteration, so an iteration that resolves no nodes means only cycles remain.
    """
    non_roots = parents.selectExpr("node AS root", "false AS arrived")
    first_hop = lookup_join(
        parents.selectExpr("node", "parent AS root", "1L AS hops"),
        non_roots,
        "root",
        "left",
    )
    pointers = first_hop.fillna({"arrived": True})
    resolved = []
    with ExitStack() as stack:
        while True:
            pointers = stack.enter_context(materialized(pointers))
            resolved.append(pointers.filter("arrived"))
            unresolved = pointers.filter("NOT arrived")
            if not pointers.selectExpr(
                "bool_or(arrived) AND bool_or(NOT arrived)"
            ).first()[0]:
                roots = union_all([*resolved, unresolved.select("node")])
                return materialize(roots.select("node", "root", "hops"), "roots")
            next_hops = union_all([*resolved, unresolved]).selectExpr(
                "node AS via", "root", "hops AS further", "arrived"
            )
            advanced = lookup_join(
                unresolved.selectExpr("node", "root AS via", "hops"), next_hops, "via"
            )
            pointers = advanced.selectExpr(
                "node", "root", "hops + further AS hops", "arrived"
            )
