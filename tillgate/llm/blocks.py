"""Corpus-wide lookups for every document, without shuffling a row per word.

A shuffle with one row per word or n-gram is many times larger than the text, and common phrases
cause skew. Instead, the corpus is split into blocks, as in a block matrix. Each block aggregates
its keys into one *request* per distinct key and sends one compressed row to each shard of the key
space. A shard receives the requests for its keys from all blocks and returns one *response* per
request. Responses are sent back without their keys: they arrive in request order, which a block
can recompute from its text.

A hot key shared by a third of all documents is therefore sent once per block, like any other key.
With very many blocks and shards, an all-to-all exchange would degrade to one key per row. Requests
are then routed through *relays*. Each relay collects the requests for a key range from a subset of
senders, combines duplicates and repartitions them into narrower ranges. Rows stay large, and no
matter how many blocks contain a key, a task receives it once each from a bounded number of senders.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate.llm.arrays import list_offsets, find_runs, unique_counts
from tillgate.llm.texts import split_batches_by_bytes, estimate_row_bytes
from tillgate.operators.keys import union_all
from tillgate.sources.scratch import Workspace
from tillgate.sources.shipping import ship_package

# Target text size per block. A task needs about 30x this much memory. Use the largest blocks that
# fit on the executors: with fewer blocks, a common key is sent fewer times.
BLOCK_BYTES = 4 << 20
# Maximum number of receivers per block or relay.
_FAN_OUT = 1024

_BLOCK_SCHEMA = "block long, bytes long, documents binary"
_MESSAGE_SCHEMA = "block long, shard long, count long, records binary"

_KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("documents", "u4")])
_FREQUENCY_DTYPE = np.dtype("i8")
# The sum of two counts below this threshold fits in 32 bits.
_LARGE_COUNT = 1 << 31


class CombinedRequests(NamedTuple):
    """Combined requests and a function that maps their responses back to the original requests."""

    questions: np.ndarray
    share_out: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LookupSpec:
    """Definition of a lookup. A request is a record whose ``key`` field is a well-mixed hash.

    ``answer`` receives all requests for a set of keys and returns one response per request.
    ``merge`` receives a subset of the requests, sorted by key, and must preserve that order.
    """

    question_kind: np.dtype
    answer_kind: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray], CombinedRequests]


@dataclass(frozen=True)
class Block:
    """A batch of documents. ``number`` plus a row's index is a globally unique row ID."""

    number: int
    documents: pa.Table

    @property
    def texts(self) -> pa.ChunkedArray:
        return self.documents["text"]


@dataclass(frozen=True)
class LookupResponses:
    """Materialized lookup responses for all blocks."""

    messages: DataFrame
    kind: np.dtype

    def sums(
        self, metrics_fn: Callable[[np.ndarray], dict[str, int]], *names: str
    ) -> dict[str, int]:
        """Sum the named metrics, which ``metrics_fn`` computes for any chunk of the responses."""
        dtype = self.kind

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [metrics_fn(chunk) for chunk in _unpack_messages(batch, dtype)]
                )

        metrics_df = self.messages.mapInArrow(
            compute_metrics, ", ".join(f"{name} long" for name in names)
        )
        totals = metrics_df.agg(*map(F.sum, names)).first()
        return {name: total or 0 for name, total in zip(names, totals)}


class Blocks:
    """Documents, with all their columns, stored in a scratch table with one row per block.

    Materializing the table keeps each block's rows and row order stable across task retries.
    """

    def __init__(
        self,
        documents: DataFrame,
        workspace: Workspace,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = _FAN_OUT,
    ):
        spark = documents.sparkSession
        ship_package(spark)
        blocks_df = documents.mapInArrow(
            partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA
        )
        self._table = workspace.table(blocks_df)
        total_bytes = self._table.agg(F.sum("bytes")).first()[0] or 0
        num_shards = max(
            total_bytes / block_bytes,
            min(spark.sparkContext.defaultParallelism, fan_out),
            2,
        )
        self._hops = math.ceil(math.log(num_shards, fan_out))
        self._fan_out = math.ceil(num_shards ** (1 / self._hops))

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *lookups: LookupResponses,
    ) -> DataFrame:
        """Apply ``func`` to each ``Block`` and that block's responses from each of ``lookups``."""
        dtypes = [lookup.kind for lookup in lookups]

        def apply_with_responses(block: Block, messages: pa.Table) -> pa.Table:
            sorted_messages = messages.sort_by("shard")
            rounds = sorted_messages["round"].to_numpy()
            responses = (
                _unpack_and_concat(sorted_messages.filter(rounds == i), dtype)
                for i, dtype in enumerate(dtypes)
            )
            return func(block, *responses)

        if lookups:
            round_dfs = (
                lookup.messages.withColumn("round", lit(i))
                for i, lookup in enumerate(lookups)
            )
            return self.map_with(apply_with_responses, schema, union_all(round_dfs))
        arrow_schema = _parse_arrow_schema(schema)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from func(_deserialize_block(batch, row_index)).cast(
                        arrow_schema
                    ).to_batches()

        return self._table.mapInArrow(map_blocks, schema)

    def map_with(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
        other_df: DataFrame,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``func`` to each block and its rows."""
        arrow_schema = _parse_arrow_schema(schema)

        def apply_to_block(serialized: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return func(_deserialize_block(serialized, 0), matching_rows).cast(
                arrow_schema
            )

        cogrouped = self._table.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)

    def ask(
        self,
        workspace: Workspace,
        spec: LookupSpec,
        request_fn: Callable[..., np.ndarray],
        *lookups: LookupResponses,
    ) -> LookupResponses:
        """Run a lookup for every block and materialize the responses.

        ``request_fn`` is called like ``func`` in ``map`` and must return requests in ascending key order.
        """
        router = _ShardRouter(self._fan_out, self._hops, spec)

        def send_requests(block: Block, *prior_responses: np.ndarray) -> pa.Table:
            return router.deal(block.number, request_fn(block, *prior_responses), hop=1)

        responses_df = router.replies(
            self.map(send_requests, _MESSAGE_SCHEMA, *lookups), hop=1
        )
        return LookupResponses(workspace.table(responses_df), spec.answer_kind)

    def document_frequencies(
        self, workspace: Workspace, incidence_fn: Callable[[Block], "Incidence"]
    ) -> LookupResponses:
        """Look up the corpus-wide document frequency of each key in a block's ``Incidence.keys``."""

        def count_block_documents(block: Block) -> np.ndarray:
            incidence = incidence_fn(block)
            return make_records(
                _KEY_COUNT_DTYPE, incidence.keys, np.bincount(incidence.columns)
            )

        def aggregate_counts(requests: np.ndarray) -> np.ndarray:
            key_indices = np.unique(requests["key"], return_inverse=True)[1]
            return np.bincount(key_indices, requests["documents"])[key_indices]

        def combine_requests(requests: np.ndarray) -> CombinedRequests:
            sums, group_sizes = sum_counts_by_key(requests)
            return CombinedRequests(sums, partial(np.repeat, repeats=group_sizes))

        return self.ask(
            workspace,
            LookupSpec(
                _KEY_COUNT_DTYPE, _FREQUENCY_DTYPE, aggregate_counts, combine_requests
            ),
            count_block_documents,
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Routes requests to their shards. Each hop splits a key range into ``fan_out`` subranges."""

    fan_out: int
    hops: int
    topic: LookupSpec

    def deal(self, sender: int, requests: np.ndarray, hop: int) -> pa.Table:
        shard = (requests["key"] >> 32) * np.uint64(self.fan_out**hop) >> 32
        starts, counts = find_runs(shard)
        senders = np.full(len(starts), sender)
        return _pack_messages(senders, shard[starts].astype(np.int64), counts, requests)

    def replies(self, requests_df: DataFrame, hop: int) -> DataFrame:
        """Return one response message for each request message."""
        relays_per_shard = self.fan_out ** (self.hops - hop)
        spec = self.topic

        # Always sort messages by sender so that task retries are deterministic.
        def respond(messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("block")
            return self._in_reply(
                messages, spec.answer(_unpack_and_concat(messages, spec.question_kind))
            )

        def relay_requests(messages: pa.Table) -> pa.Table:
            _, combined = self._merge(messages.sort_by("block"))
            return self.deal(messages["relay"][0].as_py(), combined.questions, hop + 1)

        def relay_responses(
            request_messages: pa.Table, response_messages: pa.Table
        ) -> pa.Table:
            request_messages = request_messages.sort_by("block")
            sort_indices, combined = self._merge(request_messages)
            responses = np.empty(len(sort_indices), spec.answer_kind)
            responses[sort_indices] = combined.share_out(
                _unpack_and_concat(response_messages.sort_by("shard"), spec.answer_kind)
            )
            return self._in_reply(request_messages, responses)

        if relays_per_shard == 1:
            return requests_df.groupBy("shard").applyInArrow(respond, _MESSAGE_SCHEMA)
        relay_id = col("shard") * relays_per_shard + pmod(
            xxhash64("block"), relays_per_shard
        )
        by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
        responses_df = self.replies(
            by_relay.applyInArrow(relay_requests, _MESSAGE_SCHEMA), hop + 1
        )
        return by_relay.cogroup(responses_df.groupBy("block")).applyInArrow(
            relay_responses, _MESSAGE_SCHEMA
        )

    def _merge(self, messages: pa.Table) -> tuple[np.ndarray, CombinedRequests]:
        """Return the indices that sort the messages' requests by key, and the combined requests."""
        requests = _unpack_and_concat(messages, self.topic.question_kind)
        sort_indices = np.argsort(requests["key"], kind="stable")
        return sort_indices, self.topic.merge(requests[sort_indices])

    def _in_reply(self, messages: pa.Table, responses: np.ndarray) -> pa.Table:
        records = responses.astype(self.topic.answer_kind, copy=False)
        return _pack_messages(
            messages["block"], messages["shard"], messages["count"].to_numpy(), records
        )


class Incidence:
    """Sparse document-key incidence matrix of a block, in row-major order.

    Built from all key occurrences; ``column_of`` maps each one to its index in the sorted ``keys``.
    """

    def __init__(self, documents: np.ndarray, keys: np.ndarray):
        self.keys, self.column_of = np.unique(keys, return_inverse=True)
        entries, _ = unique_counts(documents << 32 | self.column_of)
        self.rows = entries >> 32
        self.columns = entries & 0xFFFFFFFF


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def sum_counts_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the 32-bit counts of adjacent records with the same ``key``; return sums and group sizes.

    A key whose total would overflow is split into several groups.
    """
    count_fields = records.dtype.names[1:]
    totals = sum(records[name].astype(np.int64) for name in count_fields)
    is_group_start = totals >= _LARGE_COUNT
    is_group_start[find_runs(records["key"])[0]] = True
    is_group_start[find_runs(list_offsets(totals) // _LARGE_COUNT)[0]] = True
    starts = np.flatnonzero(is_group_start)
    sums = (np.add.reduceat(records[name], starts) for name in count_fields)
    aggregated = make_records(records.dtype, records["key"][starts], *sums)
    return aggregated, np.diff(starts, append=len(records))


def _parse_arrow_schema(schema: StructType | str) -> pa.Schema:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(spark_schema)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 33
    buffer = []
    size_bytes = 0
    for batch in split_batches_by_bytes(batches, max(block_bytes // 8, 1)):
        buffer.append(batch)
        size_bytes += int(estimate_row_bytes(batch["text"]).sum())
        if size_bytes >= block_bytes:
            yield _serialize_block(block_id, size_bytes, buffer)
            block_id = block_id + sum(map(len, buffer))
            buffer = []
            size_bytes = 0
    if buffer:
        yield _serialize_block(block_id, size_bytes, buffer)


def _serialize_block(
    block_id: int, size_bytes: int, batches: list[pa.RecordBatch]
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as stream:
        stream.write(pa.concat_batches(batches))
    payload = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"block": [block_id], "bytes": [size_bytes], "documents": [payload]}
    )


def _deserialize_block(serialized: pa.Table | pa.RecordBatch, row_index: int) -> Block:
    # Arrow's allocator would otherwise retain memory from earlier blocks, on top of NumPy's arrays.
    pa.default_memory_pool().release_unused()
    documents = pa.ipc.open_stream(
        serialized["documents"][row_index].as_buffer()
    ).read_all()
    return Block(serialized["block"][row_index].as_py(), documents)


def _pack_messages(
    block_ids, shard_ids, counts: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack consecutive records into messages, byte-shuffled so small and sorted numbers compress well."""
    byte_matrix = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    )
    chunks = np.split(byte_matrix, np.cumsum(counts))[:-1]
    # ``copy`` transposes several times faster than ``tobytes`` does.
    compressed = [
        pa.compress(chunk.T.copy().tobytes(), "zstd", asbytes=True) for chunk in chunks
    ]
    payloads = pa.array(compressed, pa.binary())
    return pa.table(
        {"block": block_ids, "shard": shard_ids, "count": counts, "records": payloads}
    )


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> Iterator[np.ndarray]:
    for count, payload in zip(messages["count"].to_pylist(), messages["records"]):
        byte_planes = pa.decompress(
            payload.as_buffer(), count * dtype.itemsize, "zstd", asbytes=True
        )
        yield np.frombuffer(byte_planes, np.uint8).reshape(-1, count).T.copy().view(
            dtype
        ).ravel()


def _unpack_and_concat(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *_unpack_messages(messages, dtype)])
