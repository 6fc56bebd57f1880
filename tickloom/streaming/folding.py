"""Ordered stateful processing, with a small state per key persisted between micro-batches.

Spark's stateful operators pass a key's rows unsorted, so a worker would have to buffer them all.
Instead, each micro-batch is sorted by Spark, which can spill to disk, and streamed through Python
in bounded chunks. The state table is committed last, so a batch that fails earlier is replayed
from the same state and produces the same result.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators import keyed
from tickloom.sources.store import KeyedTable
from tickloom.streaming.runner import BatchHandler, run_batches
from tickloom.workspace import checkpoint

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class Fold:
    """A stateful fold over each key's ordered rows.

    ``step`` takes an ordered chunk of one key's rows and its state (or None), and returns the
    output and the new state. Key and order columns must be non-null, and the output must include
    the keys. State is serialized as a JSON list.

    ``still_needed`` takes a batch and returns a predicate on ``state``; states that fail it are
    evicted. ``period`` partitions state that accumulates over time, as in any other table.
    """

    keys: Sequence[str]
    order: Sequence[str]
    step: Callable[[Columns, Sequence | None], tuple[Columns, Sequence]]
    output_schema: str
    still_needed: Callable[[DataFrame], Column] | None = None
    period: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        state_dir: str,
        every: timedelta | None,
    ) -> StreamingQuery:
        """Call ``handler`` with each batch's output. Batches must preserve per-key ordering."""
        state_table = self.states(stream, state_dir)

        def process_batch(df: DataFrame, label: str) -> None:
            if state_table.has(label):
                return
            full_scan = self.still_needed or not state_table.exists()
            result = checkpoint(
                self._apply(
                    df, state_table.read() if full_scan else state_table.lookup(df)
                )
            )
            output = result.where("state IS NULL")
            new_states = result.where("state IS NOT NULL")
            pre_commit_actions = [lambda: handler(output.drop("state"), label)]
            if self.still_needed:
                state_table.replace(
                    new_states.where(self.still_needed(df)), label, pre_commit_actions
                )
            else:
                state_table.upsert(new_states, label, pre_commit_actions)

        return run_batches(stream, process_batch, state_dir, every)

    def states(self, stream: DataFrame, state_dir: str) -> KeyedTable:
        """Return the table that stores each key's ``state``."""
        schema = stream.select(*self.keys).schema.toNullable().add("state", "string")
        path = f"{state_dir}/carried"
        return KeyedTable(
            stream.sparkSession, path, schema, self.keys, period=self.period
        )

    def _apply(self, df: DataFrame, states: DataFrame) -> DataFrame:
        """Return output and state rows. Each key's stored state sorts before its input rows."""
        schema = StructType.fromDDL(f"{self.output_schema}, state STRING")
        input_df = keyed.spread(
            df.unionByName(states, allowMissingColumns=True), *self.keys
        )
        fold_fn = partial(
            _fold_partition, self.keys, self.step, to_arrow_schema(schema)
        )
        return input_df.sortWithinPartitions(*self.keys, *self.order).mapInArrow(
            fold_fn, schema
        )


def _fold_partition(
    keys: Sequence[str],
    step: Callable,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    key, state = None, None
    for batch in batches:
        key_changed = [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in keys]
        group_starts = np.flatnonzero(np.append(True, np.any(key_changed, axis=0)))
        first_rows = batch.select([*keys, "state"]).take(group_starts).to_pylist()
        is_data_row = np.asarray(batch["state"].is_null())
        rows = batch.filter(is_data_row).drop_columns("state")
        columns = {
            name: rows[name].to_numpy(zero_copy_only=False)
            for name in rows.schema.names
        }
        group_bounds = np.append(0, np.cumsum(is_data_row))[
            np.append(group_starts, len(batch))
        ]

        outputs, final_states = [], []
        for first_row, (start, end) in zip(
            first_rows, pairwise(group_bounds), strict=True
        ):
            state_json = first_row.pop("state")
            if first_row != key:
                final_states += [key | {"state": json.dumps(state)}] if key else []
                key = first_row
                state = state_json and json.loads(state_json)
            if end > start:
                output, state = step(
                    {name: col[start:end] for name, col in columns.items()}, state
                )
                outputs += [output] if any(map(len, output.values())) else []
        yield pa.RecordBatch.from_pylist(final_states, layout)
        if outputs:
            yield _to_record_batch(outputs, layout)
    if key:
        yield pa.RecordBatch.from_pylist([key | {"state": json.dumps(state)}], layout)


def _to_record_batch(outputs: list[Columns], layout: pa.Schema) -> pa.RecordBatch:
    """Concatenate step outputs into a record batch with null ``state``, converting NaN to null."""
    columns = [
        pa.concat_arrays(
            [pa.array(output[name], dtype, from_pandas=True) for output in outputs]
        )
        for name, dtype in zip(layout.names[:-1], layout.types)
    ]
    return pa.record_batch(
        [*columns, pa.nulls(len(columns[0]), pa.string())], schema=layout
    )
