"""General keyed fold in arrival order, with a user's initial state and step.

The step is arbitrary Python, so it runs in pandas workers. To keep a hot key
from landing in one task, each key's records are cut into blocks of its order
column (see :mod:`recordflow.operators.running`); every ``(key, block)`` run
is folded from ``zero`` in order, and the per-block states are then combined
in block order with ``combine``. This is exact when ``combine`` joins the
states of two consecutive runs of records the way folding both runs would:
true of folds made of sums, counts, maxima and last-value updates.

Both phases shuffle on their keys, sort within each partition and stream the
sorted rows through ``mapInPandas``: a partition holds many keys, each key's
rows are contiguous, and the running state is carried from Arrow batch to
Arrow batch. So no group is ever held in memory whole, and thousands of small
keys cost one Python call per batch rather than one per key.

States are JSON objects, carried between the phases as text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.running import BLOCK, block_cuts, with_block

State = dict[str, Any]


def _folded(
    batches: Iterator[pd.DataFrame],
    group: Sequence[str],
    values: Sequence[str],
    zero: State,
    step: Callable[..., State],
) -> Iterator[tuple[tuple, State]]:
    """Each run of equal ``group`` columns in sorted batches, with its records folded by
    ``step(state, *values)``. Only the state is held, also across batches."""
    current, state = None, None
    for pdf in batches:
        keys = zip(*[pdf[g].tolist() for g in group])
        for key, row in zip(keys, zip(*[pdf[v].tolist() for v in values])):
            if key != current:
                if current is not None:
                    yield current, state
                current, state = key, dict(zero)
            state = step(state, *row)
    if current is not None:
        yield current, state


def _tables(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(rows, 10_000)):
        yield pd.DataFrame(chunk, columns=columns)


def fold_by_key(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    zero: State,
    step: Callable[[State, dict[str, Any]], State],
    combine: Callable[[State, State], State],
    initial: State,
    order: str = "seq",
    out: str = "value",
    rows_per_block: int = 1 << 20,
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Fold each key's records in ``order`` and return ``key, out`` with the final
    state as JSON text: ``combine(initial, fold(zero, records))``.

    ``step(state, record)`` gets a record as a dict of ``fields`` and returns
    the next state; it must not change its arguments. Records with a null key
    belong to no key and are skipped.
    """
    fields = list(fields)
    keyed = df.filter(F.col(key).isNotNull()).select(key, order, *fields)
    cuts = block_cuts(keyed, order, rows_per_block) if cuts is None else cuts
    blocks = with_block(keyed, cuts, order)
    partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")

    def fold_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folded = _folded(batches, [key, BLOCK], fields, zero, lambda state, *row: step(state, dict(zip(fields, row))))
        yield from _tables(((k, block, json.dumps(state)) for (k, block), state in folded), [key, BLOCK, "_state"])

    partial = (
        blocks.repartition(int(partitions), key, BLOCK)
        .sortWithinPartitions(key, BLOCK, order)
        .mapInPandas(fold_blocks, f"`{key}` string, {BLOCK} bigint, _state string")
    )

    def combine_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joined = _folded(batches, [key], ["_state"], zero, lambda state, text: combine(state, json.loads(text)))
        finals = ((k, combine(dict(initial), state)) for (k,), state in joined)
        texts = ((k, json.dumps(final, separators=(",", ":"), ensure_ascii=False)) for k, final in finals)
        yield from _tables(texts, [key, out])

    return (
        partial.repartition(int(partitions), key)
        .sortWithinPartitions(key, BLOCK)
        .mapInPandas(combine_blocks, f"`{key}` string, `{out}` string")
    )


# The balance fold: start from amount 0 at the earliest time, add each
# movement's amount and take its time as sent.
BALANCE_INITIAL: State = {"amount": 0, "time": "0001-01-01T00:00:01.000"}
BALANCE_ZERO: State = {"amount": 0, "time": None}


def balance_step(state: State, movement: dict[str, Any]) -> State:
    """Add a movement to a balance: sum the amount, replace the time."""
    return {"amount": state["amount"] + int(movement["amount"]), "time": movement["time"]}


def balance_combine(earlier: State, later: State) -> State:
    """Join the balances of two consecutive runs of movements."""
    time = later["time"] if later["time"] is not None else earlier["time"]
    return {"amount": earlier["amount"] + later["amount"], "time": time}
