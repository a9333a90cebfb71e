"""Pack tokenised pieces into as few training sequences as possible.

Packing is planned globally over the corpus. The plan needs only a length histogram and assigns each piece
a slot by its rank in length order, so pieces can be ranked in parallel and then joined to their slots.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
    when,
)

from hazemark.llm.packing_plan import SCHEMES, Run, PackingScheme, plan_packing
from hazemark.llm.tokens import SEQUENCE_TOKENS
from hazemark.operators.keys import add_row_numbers
from hazemark.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    schemes: Sequence[PackingScheme] = SCHEMES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and `length` columns. Existing `sequence_id` and `offset` columns
    are replaced, and all other columns are preserved.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot,
    including duplicates and rows with a null id. Pieces of equal length are assigned in id order.
    Raises ValueError if any length is not between 1 and `capacity`.
    """
    input_struct = struct(
        *[pieces[name] for name in pieces.drop("sequence_id", "offset").columns]
    )
    materialized_df = materialize(
        pieces.select(
            input_struct.alias("given"), monotonically_increasing_id().alias("row")
        ),
        "pieces",
    )
    lengths_df = materialized_df.select(
        "given.length", "given.doc_id", "given.piece", "row"
    )
    counts = dict(
        lengths_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are not 1 to {capacity} tokens long")

    slot_rows = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _generate_slots(plan_packing(counts, capacity, schemes))
    ]
    slots = pa.Table.from_pylist(
        slot_rows, pa.schema({name: pa.int64() for name in _SLOT_COLUMNS})
    )
    assignments_df = (
        add_row_numbers(lengths_df, lengths_df.columns, "rank", start=0)
        .join(broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) div copies as sequence_id",
            "first_offset + (rank - first_rank) % copies * length as offset",
        )
    )
    return materialized_df.join(assignments_df.hint("shuffle_hash"), "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`: concatenated binary `ids`, `doc_ids` and `offsets`."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def _generate_slots(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` tuple for each length in each run, giving its rank range and starting position."""
    placements, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            placements.append((length, first_sequence, offset, copies, run.sequences))
            offset += length * copies
        first_sequence += run.sequences
    rank = 0
    for length, first_sequence, offset, copies, n_sequences in sorted(placements):
        yield length, rank, rank + copies * n_sequences, first_sequence, offset, copies
        rank += copies * n_sequences
