"""Parallel Viterbi decoding over chains of chunks.

This follows Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank
Convergence" (2014). Each chunk runs a backward pass from a guessed cost vector. After a few turns,
the result is usually independent of the guess, up to a constant. Fix-up passes then rerun each
chunk from the vector its successor produced, until no vector changes by more than a constant.

Some sequences, such as a single speaker's monologue, never become independent of the guess and
would need one pass per chunk. If ``MAX_SEQUENTIAL_PASSES`` passes are not enough, the vectors for
the next pass are computed by pointer doubling, so the number of passes is logarithmic at worst.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from erstwhile.llm import turn_grammar as grammar
from erstwhile.llm.cluster import Stage

MAX_SEQUENTIAL_PASSES = 3


def make_chunk_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-wise function ``func`` as an Arrow UDF."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply_to_batch, data_type)


def stitch_chunks(chunks: DataFrame, save: Stage) -> DataFrame:
    """Add the exact ``exit_costs`` and ``entry_state`` needed to trace each chunk's best path.

    Each row has a ``chunk`` id, the ids of its ``predecessor`` and ``successor`` (null at the start
    and end of a conversation), and the ``codes`` of its turns.
    """
    chunks = _resolve_exit_costs(chunks, save)

    def compute_exit_states(
        codes: str, exit_costs: int, predecessor: int | None
    ) -> list[int]:
        entry_states = [grammar.START] if predecessor is None else grammar.STATES
        return [
            grammar.trace_best_path(codes, state, exit_costs, False)[1]
            for state in entry_states
        ]

    outcomes = make_chunk_udf(compute_exit_states, "array<int>")(
        "codes", "exit_costs", "predecessor"
    )
    exit_states = _resolved(
        chunks.where("successor IS NOT NULL"), "predecessor", outcomes, save
    )
    with_entry_state = chunks.join(
        exit_states.toDF("predecessor", "entry_state"), "predecessor", "left"
    )
    return with_entry_state.fillna(grammar.START, "entry_state")


def _resolve_exit_costs(chunks: DataFrame, save: Stage) -> DataFrame:
    """Add ``exit_costs``, starting from the guess that each chunk ends its conversation."""
    initial_pass_udf = make_chunk_udf(
        lambda codes: grammar.backward_costs(codes, grammar.TERMINAL_COST_INDEX)[0],
        "int",
    )
    initial_costs = {
        "exit_costs": F.lit(grammar.TERMINAL_COST_INDEX),
        "entry_costs": initial_pass_udf("codes"),
    }
    state = save(chunks.withColumns(initial_costs))
    for completed_passes in count():
        successor_costs = state.select("chunk", "entry_costs")
        if completed_passes == MAX_SEQUENTIAL_PASSES:
            outcomes = make_chunk_udf(_compute_entry_costs, "array<int>")(
                "codes", "successor"
            )
            successor_costs = _resolved(state, "successor", outcomes, save)
        new_exit_costs = F.coalesce("offered", "exit_costs")
        new_entry_costs = make_chunk_udf(grammar.rerun, "int")(
            "codes", new_exit_costs, "exit_costs", "entry_costs"
        )
        updates = {
            "exit_costs": new_exit_costs,
            "entry_costs": new_entry_costs,
            "former": F.col("entry_costs"),
        }
        joined = state.join(
            successor_costs.toDF("successor", "offered"), "successor", "left"
        )
        state = save(joined.withColumns(updates).drop("offered"))
        if state.where("entry_costs != former AND predecessor IS NOT NULL").isEmpty():
            return state.select(*chunks.columns, "exit_costs")


def _compute_entry_costs(codes: str, successor: int | None) -> list[int]:
    possible_exit_costs = (
        [grammar.TERMINAL_COST_INDEX]
        if successor is None
        else range(len(grammar.COST_VECTORS))
    )
    return [
        grammar.backward_costs(codes, exit_costs)[0]
        for exit_costs in possible_exit_costs
    ]


def _resolved(
    chunks: DataFrame, source_col: str, outcomes: Column, save: Stage
) -> DataFrame:
    """Resolve each chunk's output value by pointer doubling.

    A chunk outputs ``outcomes[n]`` when the chunk referenced by ``source_col`` outputs ``n``. Until
    its outcomes are all equal, they are composed with its source's, doubling the distance covered.
    """
    links = save(
        chunks.select(
            "chunk", F.col(source_col).alias("source"), outcomes.alias("outcomes")
        )
    )
    is_unresolved = F.array_min("outcomes") != F.array_max("outcomes")
    while not links.where(is_unresolved).isEmpty():
        composed = F.transform("handed", lambda value: F.col("outcomes")[value])
        extended = links.where(is_unresolved).join(
            links.toDF("source", "further", "handed"), "source"
        )
        links = save(
            links.where(~is_unresolved).union(
                extended.select("chunk", "further", composed)
            )
        )
    return links.select("chunk", F.col("outcomes")[0])
