"""Interleave sources so that every prefix of the mixture matches the target weights.

The order is a Pfair schedule (Baruah et al., "Proportionate Progress", 1996). Block ``j`` of a source with share
``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot takes the released
block with the earliest deadline, so after ``t`` slots every source is less than one block away from ``w * t``.

With rational weights the schedule is periodic. One period is precomputed, and each row's position is derived from it.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.rows import add_row_numbers, pack_rows, unpack_rows
from wareloom.sources.tables import create_literal_table

# The schedule has one row per slot and is broadcast, so the period length and the number of sources are capped.
MAX_PERIOD = 1 << 18
MAX_SOURCES = 1 << 16
_EPOCHS_AT_ONCE = 1 << 20

Weights = Mapping[str | None, float | Fraction]


class Turn(NamedTuple):
    """Schedule entry for a source's ``turn``-th block in a period: its assigned slot, release time and deadline."""

    source_no: int
    turn: int
    slot: int
    release: int
    deadline: int


def schedule_pfair_period(quotas: Sequence[int]) -> Iterator[Turn]:
    """Schedule one period, earliest deadline first. Source ``i`` gets ``quotas[i]`` slots; lowest index wins ties."""
    period = sum(quotas)
    pending = [(0, source, 0) for source in range(len(quotas))]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, source, block_idx = heappop(pending)
            heappush(
                ready,
                (
                    -(-(block_idx + 1) * period // quotas[source]),
                    source,
                    block_idx,
                    release,
                ),
            )
        deadline, source, block_idx, release = heappop(ready)
        yield Turn(source, block_idx, slot, release, deadline)
        heappush(
            pending, ((block_idx + 1) * period // quotas[source], source, block_idx + 1)
        )


def compute_temperature_weights(
    df: DataFrame, exponent: float = 0.5, source: str = "source", parts: int = 10_000
) -> dict[str | None, int]:
    """Weight each source by its row count raised to ``exponent``, as an integer share of ``parts`` (at least 1).

    An exponent of 1 keeps the original proportions and 0 gives uniform weights. Null is treated as its own source.
    """
    row_counts = df.groupBy(F.col(source).cast("string")).count().take(MAX_SOURCES + 1)
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    total = sum(count**exponent for _, count in row_counts)
    return {
        name: max(1, round(parts * count**exponent / total))
        for name, count in row_counts
    }


def mix_sources(
    df: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_rows: int = 1,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``length`` rows, defaulting to the total row count of the weighted sources.

    Each source is shuffled by a hash of ``key`` and emitted in blocks of ``block_rows`` rows. A source with more
    rows than its share is downsampled, and one with fewer is repeated, incrementing ``epoch`` on each pass. The
    output also includes each row's contiguous 0-based ``position``, its block's ``slot``, ``release`` and
    ``deadline``, and its source's ``target_share``.

    Weights are relative, and the ``None`` key refers to the null source. Sources without a positive weight are
    excluded, and weights for empty sources are ignored. Rows with duplicate or null keys are ordered by a content
    hash, and rows are not deduplicated. An empty input produces an empty result.
    """
    if (
        block_rows < 1
        or any(weight < 0 for weight in weights.values())
        or (length or 0) < 0
    ):
        raise ValueError(
            "Blocks need at least one row, and neither weights nor the length may be negative"
        )
    spark = df.sparkSession
    source_names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is not None, name),
    )
    source_lookup_df = create_literal_table(
        spark, enumerate(source_names), "source_no int, name string"
    )
    packed_df = pack_rows(
        df, source=F.col(source).cast("string"), lot=F.xxhash64(F.lit(seed), key)
    )
    weighted_df = packed_df.join(
        F.broadcast(source_lookup_df), F.col("source").eqNullSafe(F.col("name"))
    )
    numbered_df = add_row_numbers(weighted_df, ["lot"], within=["source_no"])

    sizes = dict(sorted(numbered_df.groupBy("source_no").count().collect()))
    nonempty_sources = list(sizes)
    quotas = _to_integer_quotas(
        [weights[source_names[source_no]] for source_no in nonempty_sources]
    )
    schedule = [
        entry._replace(source_no=nonempty_sources[entry.source_no])
        for entry in schedule_pfair_period(quotas)
    ]
    draw_counts = _count_draws_per_source(
        schedule, sum(sizes.values()) if length is None else length, block_rows
    )
    # Split heavily oversampled sources into several draw ranges to bound the size of the array exploded per row.
    draw_ranges = [
        (
            source_no,
            sizes[source_no],
            quota,
            start,
            min(start + sizes[source_no] * _EPOCHS_AT_ONCE, draw_counts[source_no]) - 1,
        )
        for source_no, quota in zip(nonempty_sources, quotas, strict=True)
        for start in range(
            0, draw_counts[source_no], sizes[source_no] * _EPOCHS_AT_ONCE
        )
    ]
    ranges_df = create_literal_table(
        spark,
        draw_ranges,
        "source_no int, size bigint, quota bigint, first bigint, last bigint",
    )
    schedule_df = create_literal_table(
        spark,
        schedule,
        "source_no int, turn bigint, slot bigint, release bigint, deadline bigint",
    )

    first_draw = F.col("first") + F.col("row_no")
    block_idx = _integer_divide(F.col("draw"), F.lit(block_rows))
    mixture_df = (
        numbered_df.join(F.broadcast(ranges_df), "source_no")
        .withColumn(
            "draw",
            F.explode(
                F.when(
                    first_draw <= F.col("last"), F.sequence(first_draw, "last", "size")
                )
            ),
        )
        .withColumn("turn", block_idx % F.col("quota"))
        .join(F.broadcast(schedule_df), ["source_no", "turn"])
    )
    period_start = _integer_divide(block_idx, F.col("quota")) * len(schedule)
    return unpack_rows(
        mixture_df,
        position=(period_start + F.col("slot")) * block_rows
        + F.col("draw") % block_rows,
        epoch=_integer_divide(F.col("draw"), F.col("size")),
        **{
            name: period_start + F.col(name) for name in ("slot", "release", "deadline")
        },
        target_share=F.try_divide("quota", F.lit(len(schedule))),
    )


def _to_integer_quotas(weights: Sequence[float | Fraction]) -> list[int]:
    """Return the smallest integers proportional to the weights, parsing floats from their decimal representation."""
    fractions = [Fraction(str(weight)) for weight in weights]
    unit = Fraction(
        gcd(*(frac.numerator for frac in fractions)),
        lcm(*(frac.denominator for frac in fractions)),
    )
    quotas = [int(frac / unit) for frac in fractions]
    if sum(quotas) > MAX_PERIOD:
        raise ValueError(
            f"The weights repeat only after {sum(quotas)} blocks; give them with fewer digits"
        )
    return quotas


def _count_draws_per_source(
    schedule: Sequence[Turn], length: int, block_rows: int
) -> Counter[int]:
    """Count how many of the first ``length`` positions belong to each source."""
    counts = Counter()
    for entry in schedule:
        full_periods, remainder = divmod(length, len(schedule) * block_rows)
        counts[entry.source_no] += full_periods * block_rows + min(
            block_rows, max(0, remainder - entry.slot * block_rows)
        )
    return counts


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
