"""Apply a sequence of keyed upserts in a single aggregation.

Applying writes sequentially would shuffle the table once per write. Instead, every incoming row gets a
rank that encodes its precedence, and a single ``max`` per key selects the winning row. The ``max`` is
partially aggregated before the shuffle, so hot keys cost no more than others.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.reshape import union_all

OVERWRITE_ALWAYS = "true"
INSERT_IF_ABSENT = "false"
IS_CHANGE = "_is_change"

# Returns the table's stored rows for a DataFrame of keys.
type StoredRows = Callable[[DataFrame], DataFrame]
# Repartitions incoming rows to co-locate equal keys. It may drop keys and add columns derived only from the key.
type Placing = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Upsert:
    """A single write to a keyed table. All expressions are SQL over ``rows``.

    ``values`` maps the key columns and the other columns being written to their expressions; the rest are
    left unchanged. Writing a null clears the stored value. If a key has several rows, the greatest by
    ``order`` wins, with ties broken by the greatest values. A row for which ``overwrites`` is false does
    not update a stored row. For a new key, it sets the columns that no earlier upsert has set.
    ``tally`` names a counter that each row increments; see :func:`merge_and_tally`.
    """

    rows: DataFrame
    values: Mapping[str, str]
    order: Sequence[str] = ()
    overwrites: str = OVERWRITE_ALWAYS
    tally: str | None = None


def identity_mapping(*columns: str) -> dict[str, str]:
    """Build ``Upsert.values`` for columns that have the same name in the source rows and the target table."""
    return {name: name for name in columns}


def merge_upserts(
    offers: Sequence[Upsert],
    columns: Mapping[str, str],
    keys: Sequence[str],
    read_stored: StoredRows | None = None,
    newer_by: Sequence[str] = (),
    repetitive: bool = False,
    place: Placing | None = None,
) -> DataFrame:
    """Return the rows inserted or changed by applying the upserts in ``offers`` to a table, in order.

    ``columns`` maps the table's columns to their types. ``read_stored`` fetches the stored rows for the
    incoming keys; without it the table is treated as empty. Incoming rows with a null key are dropped.
    With ``newer_by``, a stored row is only replaced by one that is greater in those columns.
    Set ``repetitive`` when most incoming rows are duplicates, so it pays to deduplicate before ranking.
    If there are no hot keys, the shuffle in ``place`` can replace the merge's own shuffle.
    """
    merged = merge_and_tally(
        offers, columns, keys, read_stored, newer_by, repetitive, place
    )
    return merged.filter(IS_CHANGE).selectExpr(
        *keys, *(name for name in columns if name not in keys)
    )


def merge_and_tally(
    offers: Sequence[Upsert],
    columns: Mapping[str, str],
    keys: Sequence[str],
    read_stored: StoredRows | None = None,
    newer_by: Sequence[str] = (),
    repetitive: bool = False,
    place: Placing | None = None,
) -> DataFrame:
    """Return one row per incoming key, including null; ``IS_CHANGE`` flags those :func:`merge_upserts` returns.

    Each ``tally`` becomes an extra column that counts the key's incoming rows from the upserts that name it.
    Columns added by ``place`` are also kept.
    """
    keys = list(keys)
    properties = [name for name in columns if name not in keys]
    property_groups = _group_properties(offers, properties)
    count_cols = list(dict.fromkeys(upsert.tally for upsert in offers if upsert.tally))
    incoming = union_all(
        _rank_upsert_rows(upsert, index, columns, keys, property_groups)
        for index, upsert in enumerate(offers)
    )
    stored = read_stored(incoming.selectExpr(*keys)) if read_stored else None
    added_cols = []
    if place:
        original_cols, incoming = incoming.columns, place(incoming)
        added_cols = [name for name in incoming.columns if name not in original_cols]
    agg_exprs = [
        *(f"max({name}) AS {name}" for name in property_groups),
        *(f"count({name}) AS {name}" for name in count_cols),
    ]
    if (repetitive or not property_groups) and not count_cols:
        incoming = incoming.distinct()
    if agg_exprs:
        incoming = incoming.groupBy(*keys, *added_cols).agg(*map(F.expr, agg_exprs))

    property_to_group = {
        name: group for group, names in property_groups.items() for name in names
    }
    new_values = {
        name: (
            f"{property_to_group[name]}.{name}"
            if name in property_to_group
            else f"CAST(NULL AS {columns[name]})"
        )
        for name in properties
    }
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if stored is None:
        value_exprs = (f"{value} AS {name}" for name, value in new_values.items())
        return incoming.selectExpr(
            *keys, *value_exprs, *count_cols, *added_cols, f"{has_key} AS {IS_CHANGE}"
        )

    def build_merge_expr(name: str) -> str:
        should_overwrite = (
            f"{property_to_group[name]}._overwrites"
            if name in property_to_group
            else "false"
        )
        return f"if(_stored IS NULL OR {should_overwrite}, {new_values[name]}, _stored.{name}) AS {name}"

    existing = stored.selectExpr(
        *keys, f"struct({', '.join(properties or keys)}) AS _stored"
    )
    merged = incoming.join(existing, keys, "left").selectExpr(
        *keys, "_stored", *map(build_merge_expr, properties), *count_cols, *added_cols
    )
    is_updated = _overwrite_condition(properties, newer_by) if properties else "false"
    return merged.withColumn(
        IS_CHANGE, F.expr(f"{has_key} AND (_stored IS NULL OR {is_updated})")
    ).drop("_stored")


def merge_exact_duplicates(
    upsert: Upsert,
    columns: Mapping[str, str],
    keys: Sequence[str],
    read_stored: StoredRows | None = None,
    place: Placing | None = None,
) -> DataFrame:
    """Run :func:`merge_upserts` for a single upsert in which rows with the same key are exact duplicates.

    For an empty table this is a plain ``distinct``, which avoids sorting wide rows to rank them.
    """
    if read_stored:
        return merge_upserts([upsert], columns, keys, read_stored, place=place)
    aligned = align_upsert_rows(upsert, columns).dropna(subset=list(keys))
    return (place(aligned) if place else aligned).distinct().select(*columns)


def align_upsert_rows(upsert: Upsert, columns: Mapping[str, str]) -> DataFrame:
    """Cast the upsert's rows to the table schema in ``columns``, with null for columns it does not write."""
    cast_exprs = (
        f"CAST({upsert.values.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in columns.items()
    )
    return upsert.rows.selectExpr(*cast_exprs)


def _group_properties(
    offers: Sequence[Upsert], properties: Sequence[str]
) -> dict[str, list[str]]:
    """Group the properties written by the same set of upserts, since their values always come from the same row."""
    properties_by_upserts = defaultdict(list)
    for name in properties:
        upsert_indices = tuple(
            index for index, upsert in enumerate(offers) if name in upsert.values
        )
        if upsert_indices:
            properties_by_upserts[upsert_indices].append(name)
    return {
        f"_bundle{i}": names for i, names in enumerate(properties_by_upserts.values())
    }


def _rank_upsert_rows(
    upsert: Upsert,
    index: int,
    columns: Mapping[str, str],
    keys: Sequence[str],
    property_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Select the upsert's keys and, for each property group it writes, a struct prefixed with the row's rank.

    The last overwriting row takes precedence over all others. Among non-overwriting rows, the first one wins.
    """
    cast_exprs = {
        name: f"CAST({value} AS {columns[name]}) AS {name}"
        for name, value in upsert.values.items()
    }
    rank_exprs = [
        f"{upsert.overwrites} AS _overwrites",
        f"if({upsert.overwrites}, {index}, {-index}) AS _turn",
        *(f"{value} AS _order{i}" for i, value in enumerate(upsert.order)),
    ]
    struct_exprs = [
        f"struct({', '.join(rank_exprs + [cast_exprs[name] for name in names])}) AS {group}"
        for group, names in property_groups.items()
        if names[0] in upsert.values
    ]
    tally_exprs = [f"true AS {upsert.tally}"] if upsert.tally else []
    return upsert.rows.selectExpr(
        *(cast_exprs[key] for key in keys), *struct_exprs, *tally_exprs
    )


def _overwrite_condition(properties: Sequence[str], newer_by: Sequence[str]) -> str:
    """Build the SQL predicate that determines whether a merged row replaces the stored one."""
    if not newer_by:
        return f"NOT struct({', '.join(properties)}) <=> _stored"
    return f"struct({', '.join(newer_by)}) > struct({', '.join(f'_stored.{name}' for name in newer_by)})"
