"""Pack documents into training sequences with the minimum bin slack heuristic (Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram. The histogram has
at most ``capacity`` entries regardless of corpus size, and no space is wasted at partition boundaries. Spark
then ranks the pieces within each length and joins each rank to its slot in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.tokenizing import pack_token_ids, encode_text
from caregraph.operators.ordered import with_row_number
from caregraph.workspace import materialize

_ID_BYTES = 4
_RUN_COLUMNS = (
    "run_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``, packed as the little-endian 32-bit integers that training loaders read. A null or empty text yields
    one piece containing ``end_id``. Each row yields its own pieces, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    encoded = docs.select(
        "doc_id",
        pack_token_ids(encode_text("text", tokenizer_file, end_id)).alias("ids"),
    )
    n_tokens = F.expr(f"octet_length(ids) div {_ID_BYTES}")
    starts = F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity))
    return encoded.select(
        "*", F.posexplode_outer(starts).alias("piece", "start")
    ).select(
        "doc_id",
        "piece",
        "start",
        F.least(n_tokens - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring(
            "ids", (_ID_BYTES * F.col("start") + 1).cast("int"), _ID_BYTES * capacity
        ).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are
    assigned in order of ``doc_id`` (nulls first) and ``piece``. Duplicate rows each get their own slot, and
    empty input gives empty output.
    """
    item = F.struct(F.col("*")).alias("item")
    items = pieces.drop("sequence_id", "offset").select(
        item, F.monotonically_increasing_id().alias("row")
    )
    items = materialize(
        items.withColumn("length", F.col("item.length").cast("long")), "pieces"
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(items.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = pieces.sparkSession.createDataFrame(_plan_runs(histogram, capacity))

    rank = F.col("number") - 1
    join_condition = (
        (F.col("length") == F.col("run_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        with_row_number(
            items, ["length"], ["item.doc_id", "item.piece", "row"], "number"
        )
        .join(F.broadcast(runs), join_condition)
        .withColumn("place", rank - F.col("first_rank"))
        .selectExpr(
            "item.*",
            "first_sequence + place div per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``.

    A sequence holds at most ``capacity`` tokens, which bounds the size of every group.
    """
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids")
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(ids, sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each combination of lengths to pack into a bin, with the number of bins that use it.

    Each bin starts with the longest remaining piece, which is the hardest to place, and adds the combination
    that leaves the least slack. That combination stays optimal until one of its lengths runs out, so it is
    repeated as often as possible. The number of combinations therefore depends on ``capacity``, not on the counts.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        candidate_lengths = reversed(
            lengths[: bisect_right(lengths, capacity - longest)]
        )
        available = (
            (length, remaining[length] - (length == longest))
            for length in candidate_lengths
        )
        combination = _find_best_fit_combination(
            available, capacity - longest
        ) + Counter([longest])
        n_bins = min(
            remaining[length] // n_pieces for length, n_pieces in combination.items()
        )
        for length, n_pieces in combination.items():
            remaining[length] -= n_bins * n_pieces
            if not remaining[length]:
                lengths.remove(length)
        yield combination, n_bins


def _find_best_fit_combination(
    available: Iterator[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Solve bounded subset sum over (length, count) pairs. Bit s of ``reachable`` is set if a sum of s is achievable.

    Lengths arrive in descending order and the search stops at the first exact fit, which saves the short
    pieces for the bins that need them.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in available:
        for _ in range(min(count, capacity // length)):
            extended = (reachable | reachable << length) & capacity_mask
            if extended == reachable:
                break
            steps.append((length, reachable))
            reachable = extended
        if reachable >> capacity:
            break

    remaining_sum = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def _plan_runs(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per (combination, length), mapping a rank range of that length to sequences and offsets."""
    runs = []
    assigned_counts = Counter()
    n_sequences = 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, n_pieces in sorted(combination.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += n_bins * n_pieces
            runs.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    n_pieces,
                    n_sequences,
                    offset,
                )
            )
            offset += n_pieces * length
        n_sequences += n_bins
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
