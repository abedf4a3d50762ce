"""Apply user-defined Python functions per key or to an entire DataFrame.

Spark sorts the rows and streams them to the function, so a group is never collected into a single value. Null keys
form their own group.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wareloom.operators.aggregates import count_values
from wareloom.operators.bags import union_all
from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.rules import iter_arrow_rows

# Maximum number of intermediate merge tasks per key, so that no single task merges all partial states.
MERGE_TASKS = 64
_BATCH_ROWS = 4096


def combine_per_key[State](
    df: DataFrame,
    keys: ColumnNames,
    lift: Callable[..., State],
    combine: Callable[[State, State], State],
    start: State,
    schema: str,
    finish: Callable[[State], tuple] = tuple,
    count_repeats: bool = False,
) -> DataFrame:
    """Aggregate to one row per key, with the key columns followed by the ``schema`` columns.

    ``lift`` converts a row's non-key values to a state. ``combine`` merges two states without mutating them; it
    must be associative and commutative, with ``start`` as its identity. Rows are combined map-side, so only
    partial states are shuffled. ``finish`` converts a key's final state to its output row.

    Use ``count_repeats`` for low-cardinality input: Spark counts duplicates first, so a row that occurs n
    times needs only O(log n) calls to ``combine``.
    """
    keys = as_list(keys)
    value_cols = df.drop(*keys).columns

    def merge_states(state_rows: Iterator[tuple]) -> State:
        return reduce(combine, (pickle.loads(state) for (state,) in state_rows), start)

    def reduce_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        states = (
            _combine_repeated(combine, lift(*values), count) for *values, count in rows
        )
        yield (pickle.dumps(reduce(combine, states, start)),)

    counts_df = (
        count_values(df, df.columns, "_times")
        if count_repeats
        else df.withColumn("_times", F.lit(1))
    )
    states_df = _apply_per_key(
        _pack_keys(counts_df, keys, *value_cols, "_times"), reduce_rows, "state binary"
    )
    if not keys:
        # Add the initial state as an extra row so that empty input still produces a result.
        states_df = states_df.union(
            _pack_keys(
                df.sparkSession.range(1, numPartitions=1),
                keys,
                F.lit(pickle.dumps(start)),
            )
        )
    salted_df = (
        states_df.withColumn("_task", F.spark_partition_id() % MERGE_TASKS)
        .repartition("_key", "_task")
        .drop("_task")
    )
    states_df = _apply_per_key(
        salted_df,
        lambda state_rows: [(pickle.dumps(merge_states(state_rows)),)],
        "state binary",
    )
    return _unpack_keys(
        _apply_per_key(
            states_df.repartition("_key"),
            lambda state_rows: [finish(merge_states(state_rows))],
            schema,
        ),
        keys,
    )


def combine_rows[State](
    df: DataFrame,
    lift: Callable[..., State],
    combine: Callable[[State, State], State],
    start: State,
    schema: str,
    finish: Callable[[State], tuple] = tuple,
    count_repeats: bool = False,
) -> DataFrame:
    """Aggregate an entire DataFrame to one row, even if it is empty. See ``combine_per_key``."""
    return combine_per_key(df, (), lift, combine, start, schema, finish, count_repeats)


def map_groups(
    dfs: Mapping[str, DataFrame],
    keys: ColumnNames,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    order: Mapping[str, ColumnNames] | None = None,
) -> DataFrame:
    """Call ``func`` once per key found in any input, and return the keys with each ``schema`` row it yields.

    ``func`` receives one iterator per DataFrame, yielding dicts of the non-key columns. Rows are sorted ascending,
    nulls first, by that DataFrame's columns in ``order``. The iterators must be consumed in order: starting one
    discards any unread rows from the earlier ones.

    An order-dependent function cannot be parallelized, so one task streams all rows for a key. Pre-aggregate hot keys.
    """
    keys, names = as_list(keys), list(dfs)
    tagged_dfs = (
        _pack_keys(
            df,
            keys,
            F.lit(side).alias("_side"),
            F.struct(*df.drop(*keys).columns).alias(name),
        )
        for side, (name, df) in enumerate(dfs.items())
    )
    sort_cols = [
        F.col(name)[column]
        for name, columns in (order or {}).items()
        for column in as_list(columns)
    ]

    def apply_func(rows: Iterator[tuple]) -> Iterable[tuple]:
        return func(*_split_by_side(rows, names))

    return _unpack_keys(
        _apply_per_key(
            union_all(tagged_dfs, True).repartition("_key"),
            apply_func,
            schema,
            "_side",
            *sort_cols,
        ),
        keys,
    )


def _pack_keys(df: DataFrame, keys: Sequence[str], *columns: Column | str) -> DataFrame:
    return df.select(F.struct(*keys or [F.lit(0).alias("all")]).alias("_key"), *columns)


def _unpack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *(F.col("_key")[key].alias(key) for key in keys), *df.drop("_key").columns
    )


def _apply_per_key(
    keyed_df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    *order: Column | str,
) -> DataFrame:
    """Apply ``func`` to each key's rows within each partition."""
    output_schema = StructType(
        [keyed_df.schema["_key"], *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_type = to_arrow_type(output_schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(
            (row for batch in batches for row in iter_arrow_rows(batch.columns)),
            itemgetter(0),
        ):
            first_row = next(group)
            yield from (
                (first_row[1], *values)
                for values in func(row[2:] for row in chain([first_row], group))
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_results(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    # Compare keys by their JSON representation, because NaN != NaN in Python.
    sorted_df = keyed_df.sortWithinPartitions("_key", *order).select(
        F.to_json("_key"), "*"
    )
    return sorted_df.mapInArrow(process_partition, output_schema)


def _split_by_side(rows: Iterator[tuple], names: Sequence[str]) -> list[Iterator[dict]]:
    """Split rows into one lazy iterator per side. Rows must be sorted by their first field, the side index."""
    next_row, current_side = next(rows, None), 0

    def iter_side(side: int) -> Iterator[dict]:
        nonlocal next_row, current_side
        while True:
            if current_side > side:
                raise RuntimeError(
                    f"The rows of {names[side]} must be read before those of {names[current_side]}"
                )
            current_side = side
            if next_row is None or next_row[0] > side:
                return
            row, next_row = next_row, next(rows, None)
            if row[0] == side:
                yield row[1 + side]

    return [iter_side(side) for side in range(len(names))]


def _combine_repeated[State](
    combine: Callable[[State, State], State], state: State, count: int
) -> State:
    """Combine ``count`` copies of a state by repeated doubling."""
    if count == 1:
        return state
    combined = _combine_repeated(combine, combine(state, state), count // 2)
    return combine(combined, state) if count % 2 else combined
