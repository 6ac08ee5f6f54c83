"""Per-key state machines for logic that window functions cannot express.

Such logic has no mergeable aggregate, because each row's result depends on all preceding rows.
Hot keys are still processed in parallel using speculation. All segments run concurrently from an
estimated state, and a segment is rerun if it has not yet been run from the previous segment's end
state. Once the runs form an unbroken chain from the first segment to the last, the result is
identical to a single sequential pass.

Machines that quickly become independent of their start state, as ours do, converge in the second
pass. For a machine that alternates between a few states, the number of passes is logarithmic in
the number of segments, since earlier runs can be reused. State entries that persist across many
segments need one pass per segment, unless the spec provides a `carry` function.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from cardwatch.operators.running import Merge
from cardwatch.operators.timelines import N_SEGMENTS, SEGMENT, Timelines
from cardwatch.sources.folders import checkpointed

OUTPUT = "output"
STATE = "state"
START = "start"

# A run's end row records whether it produced output, plus hashes of its start and end states.
_FIRED, _FROM, _TO = "_fired", "_from", "_to"
_PASS = "_pass"

# A run is identified by (key, segment, pass number).
_Run = tuple[int, int, int]


class StateMachine(Protocol):
    """A state machine for one key. Its state is a list of entries that must stay bounded in size.

    Rows, state entries and outputs are all tuples with the same fields.
    """

    def step(self, row: tuple) -> tuple | None:
        """Process one row and return its output, if any."""

    def state(self) -> list[tuple]:
        """Return the state entries needed to restore this machine."""


class Prefilter(Protocol):
    """A batch-level filter that skips rows that cannot produce output."""

    def run(
        self, machine: StateMachine, rows: list[tuple], start: int, stop: int
    ) -> dict[int, tuple]:
        """Process `rows[start:stop]` with `machine` and return the outputs keyed by row index."""


@dataclass(frozen=True)
class StateMachineSpec:
    """A state machine definition: `start` builds one from a state, and `fields` are its columns.

    `guess` optionally estimates the state after two consecutive row ranges from their separate
    states, given that the later range produced no output. A good estimate saves passes.

    `carry` is the alternative for states too large for `guess`. Given the `START` and final `STATE`
    of all runs so far and of each segment's best run, it estimates a start `STATE` per segment.

    `screen` optionally builds a `Prefilter`, so the machine only steps through candidate rows.
    """

    start: Callable[[list[tuple]], StateMachine]
    fields: Sequence[str]
    guess: Merge | None = None
    carry: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    screen: Callable[[pa.RecordBatch], Prefilter] | None = None


def run_state_machine(
    timelines: Timelines, spec: StateMachineSpec, memory: DataFrame | None
) -> DataFrame:
    """Run one state machine per key, resuming from the key's `STATE` in `memory` if present.

    Split the result with `get_outputs` and `get_final_states`.
    """
    entry_type = timelines.rows.select(*spec.fields).schema.toNullable()
    # Default to an empty state rather than null, which Arrow takes many times longer to write.
    rows = timelines.rows.withColumn(STATE, array().cast(ArrayType(entry_type)))
    if memory is not None:
        rows = rows.unionByName(
            timelines.at_first_segment(memory), allowMissingColumns=True
        )
    run = _run_segments if timelines.cuts is None else _run_until_converged
    return run(timelines, spec, rows)


def get_outputs(result: DataFrame) -> DataFrame:
    """Return the input rows that produced an output, with that output in `OUTPUT`."""
    return result.where(isnotnull(OUTPUT))


def get_final_states(result: DataFrame, key: str) -> DataFrame:
    """Return each key's `STATE` after its last row."""
    is_final = isnull(OUTPUT) & (col(SEGMENT) == col(N_SEGMENTS) - 1)
    return result.where(is_final).select(key, STATE)


class _SpeculativeRuns:
    """Tracks completed runs. The data collected and broadcast here is bounded by `MAX_SEGMENTS`."""

    def __init__(self, key: str):
        self._key = key
        self._passes: list[DataFrame] = []
        self._links: dict[tuple[int, int], dict[str, tuple[int, str]]] = defaultdict(
            dict
        )

    def add_pass(self, result: DataFrame) -> DataFrame:
        pass_number = len(self._passes)
        result = checkpointed(result.withColumn(_PASS, lit(pass_number)))
        end_rows = result.where(isnull(OUTPUT) & (col(N_SEGMENTS) > 1))
        for key, segment, start_hash, end_hash in end_rows.select(
            self._key, SEGMENT, _FROM, _TO
        ).collect():
            self._links[key, segment][start_hash] = pass_number, end_hash
        self._passes.append(result)
        return result

    def best_chain(self) -> tuple[list[_Run], list[_Run]]:
        """Select one run per hot-key segment.

        Return the selected runs and the subset whose end state matches no start state of the
        next segment.
        """
        chain, unmatched_runs, state_hash = [], [], None
        for (key, segment), runs in sorted(self._links.items()):
            if segment > 0 and state_hash not in runs:
                unmatched_runs.append(chain[-1])
            pass_number, state_hash = runs.get(state_hash) or max(runs.values())
            chain.append((key, segment, pass_number))
        return chain, unmatched_runs

    def ends(self) -> DataFrame:
        all_passes = reduce(DataFrame.unionByName, self._passes)
        return all_passes.where(isnull(OUTPUT) & (col(N_SEGMENTS) > 1))

    def rows_of(self, runs: list[_Run]) -> DataFrame:
        all_passes = reduce(DataFrame.unionByName, self._passes)
        join_keys = [self._key, SEGMENT, _PASS]
        selected_runs = all_passes.sparkSession.createDataFrame(
            pa.table(list(zip(*runs)), join_keys)
        )
        return all_passes.join(broadcast(selected_runs), join_keys, "semi")


def _run_until_converged(
    timelines: Timelines, spec: StateMachineSpec, rows: DataFrame
) -> DataFrame:
    segment_key = timelines.segment_key
    runs = _SpeculativeRuns(timelines.key)
    first_pass = runs.add_pass(_run_segments(timelines, spec, rows))
    start_states = _estimate_start_states(
        timelines, spec, _propagate_end_states(first_pass)
    )
    chain, unmatched_runs = runs.best_chain()
    use_carry = False
    while unmatched_runs:
        rerun_rows = rows.join(
            broadcast(start_states.select(segment_key)), segment_key, "semi"
        )
        rerun_rows = rerun_rows.unionByName(
            start_states.select(*segment_key, STATE), allowMissingColumns=True
        )
        runs.add_pass(_run_segments(timelines, spec, rerun_rows))
        chain, unmatched_runs = runs.best_chain()
        # Every other pass resumes from exact end states, so a bad estimate cannot stall progress.
        use_carry = spec.carry is not None and not use_carry
        if unmatched_runs and use_carry:
            best_end_rows = runs.rows_of(chain).where(isnull(OUTPUT))
            start_states = checkpointed(spec.carry(runs.ends(), best_end_rows))
        elif unmatched_runs:
            start_states = _propagate_end_states(runs.rows_of(unmatched_runs))
    return first_pass.where(col(N_SEGMENTS) == 1).unionByName(runs.rows_of(chain))


def _propagate_end_states(result: DataFrame) -> DataFrame:
    """Assign each run's end state to the next segment."""
    end_states = result.where(isnull(OUTPUT)).withColumn(SEGMENT, col(SEGMENT) + 1)
    return end_states.where(col(SEGMENT) < col(N_SEGMENTS))


def _estimate_start_states(
    timelines: Timelines, spec: StateMachineSpec, propagated_states: DataFrame
) -> DataFrame:
    if spec.guess is None:
        return propagated_states

    def merge(earlier: Column, later: Column) -> Column:
        estimate = earlier.withField(STATE, spec.guess(earlier[STATE], later[STATE]))
        return when(later[_FIRED], later).otherwise(estimate)

    end_states = propagated_states.withColumn("end", struct(STATE, _FIRED))
    return timelines.accumulate(end_states, {"end": merge}).withColumn(
        STATE, col("end")[STATE]
    )


def _run_segments(
    timelines: Timelines, spec: StateMachineSpec, rows: DataFrame
) -> DataFrame:
    """Run one pass over the rows. Start-state rows have a null order value, so they sort first."""
    segment_key = timelines.segment_key
    order = timelines.order
    sorted_rows = rows.repartition(*segment_key).sortWithinPartitions(
        *segment_key, order
    )
    schema = (
        StructType([*sorted_rows.schema])
        .add(OUTPUT, sorted_rows.schema[STATE].dataType.elementType)
        .add(START, sorted_rows.schema[STATE].dataType)
        .add(_FIRED, "boolean")
        .add(_FROM, "string")
        .add(_TO, "string")
        .toNullable()
    )
    executor_spec = StateMachineSpec(spec.start, spec.fields, screen=spec.screen)
    process_partition = partial(
        _run_partition, segment_key, order, executor_spec, to_arrow_schema(schema)
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def _run_partition(
    segment_key: Sequence[str],
    order: str,
    spec: StateMachineSpec,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process a sorted partition, yielding the rows with an output and one end row per segment."""
    current_segment, machine, run_info = None, None, {}

    def build_end_row() -> dict:
        return run_info | {STATE: machine.state(), _TO: _hash_state(machine.state())}

    for batch in batches:
        batch_outputs, end_rows = {}, []
        rows = list(_iter_tuples(batch, spec.fields))
        process_range = _process_rows if spec.screen is None else spec.screen(batch).run
        for segment, start, stop in _iter_key_ranges(batch, segment_key):
            if segment != current_segment:
                if machine is not None:
                    end_rows.append(build_end_row())
                start_state = [
                    tuple(entry.values()) for entry in batch[STATE][start].as_py()
                ]
                run_info = dict(zip(segment_key, segment)) | {
                    _FROM: _hash_state(start_state),
                    _FIRED: False,
                }
                run_info[START] = list(start_state) if run_info[N_SEGMENTS] > 1 else []
                current_segment, machine = segment, spec.start(start_state)
                start += not batch[order][start].is_valid
            segment_outputs = process_range(machine, rows, start, stop)
            batch_outputs |= segment_outputs
            run_info[_FIRED] |= bool(segment_outputs)
        yield _with_outputs(batch, batch_outputs, schema)
        yield pa.RecordBatch.from_pylist(end_rows, schema)
    if machine is not None:
        yield pa.RecordBatch.from_pylist([build_end_row()], schema)


def _iter_key_ranges(
    batch: pa.RecordBatch, key: Sequence[str]
) -> Iterator[tuple[list, int, int]]:
    """Yield (key values, start, stop) for each range of consecutive rows with the same key."""
    key_values = np.column_stack([batch[name].to_numpy() for name in key])
    change_indices = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    bounds = [0, *change_indices.tolist(), len(batch)] if len(batch) else []
    return (
        (key_values[start].tolist(), start, stop) for start, stop in pairwise(bounds)
    )


def _process_rows(
    machine: StateMachine, rows: list[tuple], start: int, stop: int
) -> dict[int, tuple]:
    indexed_outputs = enumerate(map(machine.step, rows[start:stop]), start)
    return {index: output for index, output in indexed_outputs if output is not None}


def _iter_tuples(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    """Iterate over rows as tuples. Nulls become zero so NumPy does not cast integers to floats."""
    columns = (
        batch[name].fill_null(pa.scalar(0).cast(batch[name].type)) for name in names
    )
    return zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in columns))


def _with_outputs(
    batch: pa.RecordBatch, found: dict, schema: pa.Schema
) -> pa.RecordBatch:
    columns = [
        *batch.take(pa.array(found.keys(), pa.int64())).columns,
        [*found.values()],
    ]
    null_columns = [
        pa.nulls(len(found), dtype) for dtype in schema.types[len(columns) :]
    ]
    return pa.record_batch(columns + null_columns, schema=schema)


def _hash_state(state: list[tuple]) -> str:
    return sha256(repr(state).encode()).hexdigest()
