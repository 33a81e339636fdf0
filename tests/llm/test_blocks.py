"""Test that each block receives the responses to its own lookup requests, regardless of routing."""

from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import collect_sorted_rows
from tillgate.llm.arrays import list_parent_indices
from tillgate.llm.blocks import (
    Block,
    Blocks,
    Incidence,
    CombinedRequests,
    LookupSpec,
    sum_counts_by_key,
    make_records,
)
from tillgate.llm.texts import NOT_SPACE, Texts, to_list_array
from tillgate.sources.scratch import Workspace

pytestmark = pytest.mark.side_by_side

KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])


@pytest.mark.parametrize("fan_out", [1024, 8, 4])
def test_computes_document_frequency_per_word(spark, fan_out):
    def build_incidence(block: Block) -> Incidence:
        words = Texts(block.texts).words(NOT_SPACE)
        return Incidence(list_parent_indices(words.counts), words.hashes)

    def lookup_frequencies(block: Block, frequencies: np.ndarray) -> pa.Table:
        counts = Texts(block.texts).words(NOT_SPACE).counts
        frequency_lists = to_list_array(
            frequencies[build_incidence(block).column_of], counts
        )
        return pa.table({"doc_id": block.documents["doc_id"], "found": frequency_lists})

    rng, workspace = Random(1), Workspace(spark)
    texts = [
        *(f"common {generate_text(rng, 20)}" for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    # A nondeterministic sort key changes the row order on every recomputation.
    random_key = expr("reflect('java.lang.Math', 'random')")
    nondeterministic_df = documents(spark, texts).sortWithinPartitions(random_key)
    blocks = Blocks(nondeterministic_df, workspace, block_bytes=1000, fan_out=fan_out)
    responses = blocks.document_frequencies(workspace, build_incidence)

    doc_counts = Counter(word for text in texts for word in set(split_words(text)))
    expected = [
        (n, [doc_counts[word] for word in split_words(text)])
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            blocks.map(lookup_frequencies, "doc_id long, found array<long>", responses)
        )
        == expected
    )
    assert (
        responses.messages.groupBy("block").count().agg(F.max("count")).first()[0]
        <= fan_out
    )


def test_hot_key_reaches_shard_once_per_relay(spark):
    response_dtype = np.dtype([("total", "i8"), ("heard", "i8")])

    def build_requests(block: Block) -> np.ndarray:
        return make_records(KEY_COUNT_DTYPE, [7], [block.documents.num_rows])

    def handle_requests(requests: np.ndarray) -> np.ndarray:
        return np.array(
            [(requests["count"].sum(), len(requests))] * len(requests), response_dtype
        )

    def combine_requests(requests: np.ndarray) -> CombinedRequests:
        sums, sizes = sum_counts_by_key(requests)
        return CombinedRequests(sums, partial(np.repeat, repeats=sizes))

    def to_table(block: Block, block_responses: np.ndarray) -> pa.Table:
        return pa.table({name: block_responses[name] for name in response_dtype.names})

    workspace = Workspace(spark)
    blocks = Blocks(
        documents(spark, ["x" * 936] * 60), workspace, block_bytes=1000, fan_out=4
    )
    responses = blocks.ask(
        workspace,
        LookupSpec(KEY_COUNT_DTYPE, response_dtype, handle_requests, combine_requests),
        build_requests,
    )
    totals, request_counts = zip(
        *collect_sorted_rows(blocks.map(to_table, "total long, heard long", responses))
    )
    assert totals == (60,) * 60 and max(request_counts) <= 4


def test_merged_counts_never_overflow():
    counts = [5, 6, 2**31 - 1, 2**31 - 1, 3, 2**32 - 1, 2**31, 1, 0, 0, 9]
    keys = [1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 4]
    sums, sizes = sum_counts_by_key(make_records(KEY_COUNT_DTYPE, keys, counts))
    assert np.repeat(sums["key"], sizes).tolist() == keys and len(sums) < len(keys)
    assert (
        sums["count"].tolist()
        == np.bincount(list_parent_indices(sizes), counts).tolist()
    )
