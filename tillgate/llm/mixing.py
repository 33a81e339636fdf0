"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

The mix is a sequence of *slots*, each holding one block of documents from one source. Block j
(zero-based) of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. Every block
then meets its deadline, so each source always deviates from its share by less than one block.

Most weights give a schedule that never repeats within the mix, so every slot is scheduled
explicitly. Slot ranges are scheduled in parallel, since the initial state of a range depends only
on the slots since the pending blocks were released. A document's block is determined by its rank
within its source. The implementation uses only built-in DataFrame functions.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    call_function,
    col,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tillgate.operators.keys import repeat_rows

Weights = Mapping[str | None, float]

# These bound the size of a scheduler row: one pending block per source and the slots of one chunk.
MAX_SOURCES = 2_000
_SCHEDULE_CHUNK_SIZE = 256

# Weights such as 1 / 7 are treated as exact fractions, up to this denominator.
_SIMPLE_PERIOD = 10**6
# Other weights are quantised with this denominator, which is roughly the range of ``position``.
_FINE_PERIOD = 1 << 62

_BLOCK_ARRAY_TYPE = (
    "array<struct<deadline: long, number: int, block: long, release: long>>"
)
_ADDED_COLUMNS = (
    "position",
    "slot",
    "release",
    "deadline",
    "source_block",
    "epoch",
    "weight",
)


def tempered_weights(
    documents: DataFrame, temperature: float = 2.0
) -> dict[str | None, float]:
    """Weight each source by its document count raised to the power of 1 / ``temperature``.

    A temperature of 1 preserves the source proportions; higher values upsample small sources.
    """
    return {
        source: size ** (1 / temperature)
        for source, size in _count_by_source(documents).items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_documents: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return a mix of ``length`` rows in which each ``source`` appears at its target weight.

    Each source is read in a pseudorandom order determined by ``doc_id`` and ``seed``. An exhausted
    source restarts, and ``epoch`` counts these passes from 0. By default the mix is long enough to
    include every document; a shorter mix truncates the large sources.
    ``position`` is the zero-based row index; the result is not sorted.
    ``slot``, ``release``, ``deadline`` and ``source_block`` describe the row's block.

    ``weight`` is the source's share. Weights are normalised to sum to 1 over the non-empty sources
    and hold at any mix length, so a tiny weight makes the default mix very long. A null source is
    treated as a regular source with the key ``None``.
    Sources without a positive weight are excluded. Rows are not deduplicated; rows with the same
    id, or with null ids, get consecutive ranks in nondeterministic order. At most ``MAX_SOURCES``
    sources can be mixed.
    """
    if block_documents < 1 or any(
        not 0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Blocks need a document, and weights must be finite and not negative"
        )
    sizes = _count_by_source(documents)
    shares = _to_integer_shares(
        {name: weights[name] for name in sizes if weights.get(name, 0) > 0}
    )
    period = max(sum(shares.values()), 1)
    if length is None:
        block_counts = {name: -(-sizes[name] // block_documents) for name in shares}
        last_deadlines = (
            -(-block_counts[name] * period // shares[name]) for name in shares
        )
        length = max(last_deadlines, default=0) * block_documents
    num_slots = -(-length // block_documents) if shares else 0
    schedule = _build_schedule(documents.sparkSession, list(shares.values()), num_slots)

    hashed_df = documents.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("document"),
        col("source").cast("string").alias("source"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    source_names = posexplode(lit(list(shares)).cast("array<string>")).alias(
        "number", "name"
    )
    source_ids = broadcast(_single_row_df(documents.sparkSession).select(source_names))
    ranked_df = _with_source_rank(
        hashed_df.join(source_ids, col("source").eqNullSafe(col("name")))
    )

    offset = col("copy_no")
    position = col("slot") * block_documents + offset
    index = col("block") * block_documents + offset
    source_size = _lookup_by_source([sizes[name] for name in shares])
    expanded_df = repeat_rows(
        schedule.withColumn("places", lit(block_documents)), "places"
    )
    positions_df = expanded_df.filter(position < length).withColumn(
        "rank", index % source_size
    )
    # Force a sort-merge join: Spark underestimates the generated rows and would broadcast them.
    # Documents are replicated only by the join, so their copies are never shuffled.
    return ranked_df.join(positions_df.hint("merge"), ["number", "rank"]).select(
        "document.*",
        position.alias("position"),
        "slot",
        "release",
        "deadline",
        col("block").alias("source_block"),
        _div(index, source_size).alias("epoch"),
        _lookup_by_source(
            [share / period for share in shares.values()], "double"
        ).alias("weight"),
    )


def _count_by_source(documents: DataFrame) -> dict[str | None, int]:
    counts_df = documents.groupBy(col("source").cast("string").alias("source")).count()
    sizes = counts_df.orderBy("source").take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group the small ones first")
    return dict(sizes)


def _to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert weights to slot counts per period, accurate to floating-point precision."""
    total = sum(Fraction(float(weight)) for weight in weights.values())
    ratios = [Fraction(float(weight)) / total for weight in weights.values()]
    approximations = [ratio.limit_denominator(_SIMPLE_PERIOD) for ratio in ratios]
    period = math.lcm(*(ratio.denominator for ratio in approximations))
    is_accurate = all(
        math.isclose(*pair, rel_tol=1e-15) for pair in zip(ratios, approximations)
    )
    if period > _SIMPLE_PERIOD or not is_accurate:
        period = _FINE_PERIOD
    return {name: max(round(ratio * period), 1) for name, ratio in zip(weights, ratios)}


def _lookup_by_source(values: list, element_type: str = "long") -> Column:
    return lit(values).cast(f"array<{element_type}>")[col("number")]


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _multiply_divide(
    value: Column, factor: Column | int, divisor: Column | int, up: bool = False
) -> Column:
    """Return ``value * factor / divisor`` rounded down or ``up``; the product may exceed 64 bits."""
    product = value.cast("decimal(19, 0)") * factor
    return _div(product + (divisor - 1) if up else product, divisor)


def _build_schedule(
    spark: SparkSession, shares: list[int], num_slots: int
) -> DataFrame:
    """Return the source ``number``, ``block``, ``release`` and ``deadline`` for each ``slot``.

    Blocks due by a given slot take priority over all others, so their relative order does not
    affect which blocks are complete by then. Each task therefore warms up from one maximum-length
    window before its segment, treats all blocks released earlier as complete, and reaches the same
    state as a scheduler run from slot 0.
    """
    period = max(sum(shares), 1)
    share_array = lit(shares).cast("array<long>")
    max_window = min(-(-period // min(shares, default=1)), max(num_slots, 0)) + 1
    # A segment is at least one window long, so the warm-up at most doubles its work.
    segment_size = -(-max_window // _SCHEDULE_CHUNK_SIZE) * _SCHEDULE_CHUNK_SIZE
    empty_blocks = array().cast(_BLOCK_ARRAY_TYPE)

    def make_block(source_id: Column, block: Column) -> Column:
        return struct(
            _multiply_divide(block + 1, period, share_array[source_id], up=True).alias(
                "deadline"
            ),
            source_id.alias("number"),
            block.alias("block"),
            _multiply_divide(block, period, share_array[source_id]).alias("release"),
        )

    def make_state(pending: Column, scheduled: Column) -> Column:
        return struct(pending, scheduled).cast(
            f"struct<waiting: {_BLOCK_ARRAY_TYPE}, order: {_BLOCK_ARRAY_TYPE}>"
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def assign_block(selected: Column) -> Column:
            source_id = selected["number"]
            next_block = make_block(source_id, selected["block"] + 1)
            pending = transform(
                state["waiting"],
                lambda block, i: when(i == source_id, next_block).otherwise(block),
            )
            return make_state(pending, array_append(state["order"], selected))

        released = F.filter(state["waiting"], lambda block: block["release"] <= slot)
        # Bind the selected block through a single-element transform so it is evaluated only once.
        return transform(array(array_min(released)), assign_block)[0]

    def schedule_chunk(pending: Column, start: Column, end: Column) -> Column:
        chunk_slots = _range_array(start, least(start + _SCHEDULE_CHUNK_SIZE, end))
        return aggregate(chunk_slots, make_state(pending, empty_blocks), schedule_slot)

    segment_start = col("id")
    segment_end = least(col("id") + segment_size, lit(num_slots))
    warmup_start = greatest(segment_start - max_window, lit(0))
    completed = transform(
        share_array,
        lambda share: _multiply_divide(warmup_start, share, period, up=True),
    )
    initial_pending = aggregate(
        _range_array(
            aggregate(completed, lit(0).cast("long"), lambda a, b: a + b),
            segment_start,
            _SCHEDULE_CHUNK_SIZE,
        ),
        transform(
            completed, lambda block, source_id: make_block(source_id, block)
        ).cast(_BLOCK_ARRAY_TYPE),
        lambda pending, start: schedule_chunk(pending, start, segment_start)["waiting"],
    )
    pending_by_chunk = aggregate(
        _range_array(
            segment_start, segment_end - _SCHEDULE_CHUNK_SIZE, _SCHEDULE_CHUNK_SIZE
        ),
        array(initial_pending),
        lambda acc, start: array_append(
            acc, schedule_chunk(element_at(acc, -1), start, segment_end)["waiting"]
        ),
    )
    segments_df = spark.range(0, num_slots, segment_size)
    chunks_df = segments_df.select(
        "id", posexplode(pending_by_chunk).alias("stretch", "waiting")
    )
    start = segment_start + col("stretch").cast("long") * _SCHEDULE_CHUNK_SIZE
    scheduled = schedule_chunk(col("waiting"), start, segment_end)["order"]
    slots_df = chunks_df.select(
        start.alias("start"), posexplode(scheduled).alias("place", "chosen")
    )
    return slots_df.select((col("start") + col("place")).alias("slot"), "chosen.*")


def _range_array(start: Column, stop: Column, step: int = 1) -> Column:
    numbers = sequence(start, stop - 1, lit(step))
    return when(start < stop, numbers).otherwise(array().cast("array<long>"))


def _with_source_rank(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by ``draw`` per source, without moving a whole source to one task.

    ``draw`` is a uniform hash, so its leading bits split a source into evenly sized chunks. A row's
    rank is the number of rows in preceding chunks plus its rank within its own chunk.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked_df = df.withColumn(
        "chunk", shiftright("draw", 62 - num_partitions.bit_length())
    )
    chunk_counts = chunked_df.groupBy("number", "chunk").count()
    offset = F.sum("count").over(Window.partitionBy("number").orderBy("chunk")) - col(
        "count"
    )
    local_rank = (
        row_number().over(Window.partitionBy("number", "chunk").orderBy("draw")) - 1
    )
    return (
        chunked_df.withColumn("within", local_rank)
        .join(chunk_counts.withColumn("earlier", offset), ["number", "chunk"])
        .select("document", "number", (col("earlier") + col("within")).alias("rank"))
    )
