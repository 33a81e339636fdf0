"""Exact Jaccard similarity join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle matrix, A times its transpose gives every pairwise overlap. Two sets of
sizes m and n reach similarity t if and only if their overlap is at least t(m + n)/(1 + t). The same
bound prunes most of the product before it is computed:

1. Drop columns with a single entry, which contribute to no overlap, and rows left with less than a
   fraction t of their shingles. Deduplicate identical rows into one representative.
2. Partition the rows into bands of bounded size, co-locating most similar rows.
3. Apply prefix filtering (Xiao et al., 2008): rows can reach the bound only if they share one of
   their rarest shingles. Send a row to the tile of two bands only if the other band has such a row.
4. In each tile, accumulate overlap counts and discard pairs below the bound. Emit one record per
   row rather than per pair, holding its link count and the root of its local component.
5. Merge the local components of all tiles into connected components.

No link is missed. A large cluster of distinct but similar texts increases the number of tiles, not
their size. When link counts are not needed, such a cluster is first connected through the tiles of
adjacent bands, and its rows are not compared with each other again.

Shingles are identified by 64-bit hashes and shingle sets by 128-bit fingerprints.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillgate.llm.arrays import (
    GOLDEN_RATIO_64,
    chain,
    list_offsets,
    list_sums,
    mix64,
    list_parent_indices,
    ragged_indices,
    find_runs,
)
from tillgate.llm.blocks import BLOCK_BYTES, Block, Blocks, Incidence
from tillgate.llm.sparse import Matrix, overlap_counts
from tillgate.llm.texts import NOT_SPACE, Texts, to_list_array, flatten_list_array
from tillgate.operators.components import connected_components, find_component_roots
from tillgate.operators.keys import (
    flag_matches,
    keep_max_per_key,
    skew_aware_join,
    union_all,
)
from tillgate.sources.scratch import Workspace

_SHINGLE_SET_SCHEMA = (
    "block long, row long, doc_id long, n_shingles long, print_1 long, print_2 long,"
    " shared array<long>"
)
_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
_TILE_RESULT_SCHEMA = "node long, local_root long, n_links long"

# Every row uses at least this much band capacity, which bounds the size of a tile's overlap matrix.
_MIN_ROW_WEIGHT = 512


def jaccard_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    band_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle; a null or wordless text has no shingles or links.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component), ``n_links`` (links to other rows,
    including exact duplicates; only with ``count_links``) and ``is_first`` (true for exactly one
    row per component, whose id is the ``component_id``). Null ids sort last. ``band_rows`` and
    ``block_bytes`` do not affect the result.
    """
    input_df = documents.select("doc_id", "text")
    output = Workspace(documents.sparkSession)
    with Workspace(documents.sparkSession) as scratch:
        join = _SimilarityJoin(
            scratch, _as_fraction(threshold), shingle_words, band_rows
        )
        groups = join.group_rows(Blocks(input_df, scratch, block_bytes), count_links)
        return output.table(groups.drop("block", "row"))


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    band_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the first row of each ``jaccard_groups`` component, with all its columns.

    Identical rows are reduced to one. Rows without words have no links and are always kept.
    """
    input_df = documents.withColumns({name: col(name) for name in ("doc_id", "text")})
    output = Workspace(documents.sparkSession)
    blocks = Blocks(input_df, output, block_bytes)
    with Workspace(documents.sparkSession) as scratch:
        join = _SimilarityJoin(
            scratch, _as_fraction(threshold), shingle_words, band_rows
        )
        groups = join.group_rows(blocks, count_links=False)
        duplicates = output.table(
            groups.filter(~col("is_first")).select("block", "row")
        )

    def drop_rows(block: Block, rows_to_drop: pa.Table) -> pa.Table:
        keep_mask = np.ones(block.documents.num_rows, bool)
        keep_mask[rows_to_drop["row"].to_numpy() - block.number] = False
        return block.documents.filter(keep_mask)

    return blocks.map_with(drop_rows, input_df.schema, duplicates)


def _as_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise ValueError("threshold must be from 0.001 to 1")
    return Fraction(threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class _SimilarityJoin:
    steps: Workspace
    threshold: Fraction
    shingle_words: int
    band_rows: int

    def group_rows(self, blocks: Blocks, count_links: bool) -> DataFrame:
        doc_freqs = blocks.document_frequencies(
            self.steps, partial(_extract_shingles, self.shingle_words)
        )
        build_sets = partial(_build_shingle_sets, self.shingle_words, self.threshold)
        sets = self.steps.table(blocks.map(build_sets, _SHINGLE_SET_SCHEMA, doc_freqs))
        nodes = self.steps.table(_deduplicate_sets(sets))
        banded = nodes.join(
            self.steps.table(_assign_bands(nodes, self.band_rows)), "node"
        )

        prefix_index = _build_prefix_index(banded, self.threshold)
        tiles = []
        if not count_links:
            adjacent_bands = explode(array(col("band") - 1, col("band") + 1)).alias(
                "other"
            )
            hot_key_candidates = banded.filter("in_crowd").select(
                "node", adjacent_bands
            )
            tiles.append(self._multiply(banded, hot_key_candidates))
            prefix_index = _mark_largest_component(
                prefix_index, _find_component_roots(tiles[0])
            )
        tiles.append(
            self._multiply(banded, _find_candidate_bands(prefix_index, self.threshold))
        )

        result = skew_aware_join(
            sets.drop("shared"),
            _summarize_components(nodes, union_all(tiles)),
            _FINGERPRINT_COLUMNS,
        )
        link_count = coalesce("n_links", lit(0)).alias("n_links")
        return result.select(
            *("block", "row", "doc_id", "n_shingles"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            *([link_count] if count_links else []),
            coalesce(col("first.row") == col("row"), lit(True)).alias("is_first"),
        )

    def _multiply(self, nodes: DataFrame, candidate_bands: DataFrame) -> DataFrame:
        """Shuffle each ``node`` to its (``band``, ``other``) tiles and compute their links."""
        threshold = self.threshold

        def compute_tile(tile: pa.Table) -> pa.Table:
            return _compute_tile_links(threshold, tile)

        tile_rows = nodes.join(candidate_bands, "node").select(
            least("band", "other").alias("left"),
            greatest("band", "other").alias("right"),
            *("band", "node", "copies", "n_shingles", "shared"),
        )
        return self.steps.table(
            tile_rows.groupBy("left", "right").applyInArrow(
                compute_tile, _TILE_RESULT_SCHEMA
            )
        )


def _extract_shingles(shingle_words: int, block: Block) -> Incidence:
    words = Texts(block.texts, ascii_lower=True).words(NOT_SPACE)
    # Zero-pad each text so that one shorter than a full shingle still yields a single shingle.
    padding = shingle_words - 1
    padded = np.zeros(len(words.hashes) + padding * (len(words.counts) + 1), np.uint64)
    padded[
        np.arange(len(words.hashes)) + padding * list_parent_indices(words.counts)
    ] = words.hashes
    hashes = padded[: len(padded) - padding]
    for offset in range(1, shingle_words):
        hashes = chain(hashes, padded[offset : offset + len(hashes)])
    text_idx, pos = ragged_indices(
        np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    )
    return Incidence(
        text_idx, hashes[list_offsets(words.counts + padding)[text_idx] + pos]
    )


def _build_shingle_sets(
    shingle_words: int, threshold: Fraction, block: Block, frequencies: np.ndarray
) -> pa.Table:
    """Return each document's shingle count, fingerprint and shared shingles, rarest first.

    The shared shingle list is left empty if there are too few to reach ``threshold``.
    """
    matrix = _extract_shingles(shingle_words, block)
    num_rows = block.documents.num_rows
    frequency = frequencies[matrix.columns]
    hashes = matrix.keys[matrix.columns]
    sizes = np.bincount(matrix.rows, minlength=num_rows)
    shared_counts = list_sums(frequency > 1, sizes)
    shared_counts[
        shared_counts * threshold.denominator < sizes * threshold.numerator
    ] = 0
    shared_idx = np.flatnonzero((frequency > 1) & (shared_counts > 0)[matrix.rows])
    rarest_first = shared_idx[
        np.lexsort((frequency[shared_idx], matrix.rows[shared_idx]))
    ]
    return pa.table(
        {
            "block": np.full(num_rows, block.number),
            "row": block.number + np.arange(num_rows),
            "doc_id": block.documents["doc_id"],
            "n_shingles": sizes,
            "print_1": list_sums(hashes, sizes).view(np.int64),
            "print_2": list_sums(mix64(hashes + GOLDEN_RATIO_64), sizes).view(np.int64),
            "shared": to_list_array(hashes[rarest_first].view(np.int64), shared_counts),
        }
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct linkable set, with its ``copies`` and ``first`` row."""
    sort_key = struct(
        isnull("doc_id").alias("last"), "doc_id", *_FINGERPRINT_COLUMNS, "row"
    )
    return (
        sets.filter(F.size("shared") > 0)
        .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles")
        .agg(
            F.min("row").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("shared").alias("shared"),
        )
    )


def _assign_bands(nodes: DataFrame, band_rows: int) -> DataFrame:
    """Assign each ``node`` a ``band`` by its minimum shingle hash, which similar rows often share.

    A hash with too many rows for one band is a hot key. Its rows are flagged ``in_crowd`` and
    salted across dedicated consecutive bands.
    """
    capacity = band_rows * _MIN_ROW_WEIGHT
    weight = greatest(F.size("shared"), lit(_MIN_ROW_WEIGHT))
    weighted = nodes.select(
        "node", array_min("shared").alias("least"), weight.alias("weight")
    )
    num_bands = max(
        math.ceil((weighted.agg(F.sum("weight")).first()[0] or 0) / capacity), 1
    )
    splits = weighted.groupBy("least").agg(
        ceil(F.sum("weight") / capacity).alias("pieces")
    )
    is_hot_key = col("pieces") > 1
    key_hash = xxhash64("least")
    salted_band = shiftrightunsigned(key_hash, 2) + pmod(
        xxhash64("node"), col("pieces")
    )
    band = when(is_hot_key, salted_band).otherwise(pmod(key_hash, num_bands))
    with_splits = skew_aware_join(weighted, splits, ["least"], "inner")
    return with_splits.select("node", band.alias("band"), is_hot_key.alias("in_crowd"))


def _build_prefix_index(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each row's prefix shingles; any linked row must share at least one of them.

    For two linked rows, the overlap is at least a fraction t of the larger and 2t/(1 + t) of the
    smaller. Their rarest common shingle therefore lies in the *prefix* of both (all but the most
    frequent fraction t) and in the shorter *core* prefix of at least one.
    """

    def prefix_length(fraction: Fraction) -> Column:
        ceil_numerator = col("n_shingles") * fraction.numerator + (
            fraction.denominator - 1
        )
        min_overlap = call_function("div", ceil_numerator, lit(fraction.denominator))
        return (F.size("shared") - min_overlap + 1).cast("int")

    with_core = nodes.withColumn("core", prefix_length(2 * threshold / (1 + threshold)))
    prefix = posexplode(F.slice("shared", 1, prefix_length(threshold))).alias(
        "place", "shingle"
    )
    return with_core.select("node", "band", "n_shingles", "core", prefix).select(
        *("node", "band", "n_shingles", "shingle"),
        (col("place") < col("core")).alias("in_core"),
        lit(False).alias("joined"),
    )


def _mark_largest_component(prefix_index: DataFrame, roots: DataFrame) -> DataFrame:
    """For each shingle, set ``joined`` on the entries of its most frequent known component."""
    with_roots = prefix_index.join(roots, "node")
    sizes = with_roots.groupBy("shingle", "root").count()
    largest = keep_max_per_key(sizes, ["shingle"], ["count", "root"])
    in_largest = skew_aware_join(
        with_roots, largest, ["shingle", "root"], "semi"
    ).select("node", "shingle")
    return flag_matches(prefix_index.drop("joined"), in_largest, "joined")


def _find_candidate_bands(prefix_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``node`` with every band (``other``) in which it may have a link, its own included.

    Two entries that are both ``joined`` are already connected and do not produce a candidate.
    """
    band_stats = prefix_index.groupBy("shingle", col("band").alias("other")).agg(
        count("*").alias("rows"),
        bool_or("in_core").alias("in_a_core"),
        bool_and("joined").alias("all_joined"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    )
    allowed_flags = when(col("all_joined"), lit([False])).otherwise(lit([False, True]))
    band_index = band_stats.withColumn("joined", explode(allowed_flags))
    numerator = threshold.numerator
    denominator = threshold.denominator
    candidates = skew_aware_join(
        prefix_index, band_index, ["shingle", "joined"], "inner"
    ).filter(
        ((col("band") != col("other")) | (col("rows") > 1))
        & (col("in_core") | col("in_a_core"))
        & (col("smallest") * numerator <= col("n_shingles") * denominator)
        & (col("n_shingles") * numerator <= col("largest") * denominator)
    )
    return candidates.select("node", "other").distinct()


def _compute_tile_links(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compute overlaps between two bands and return each linked row's link count and local root."""
    band, node, copies, size = (
        tile[name].to_numpy() for name in ("band", "node", "copies", "n_shingles")
    )
    shingles, counts = flatten_list_array(tile["shared"])
    by_shingle = np.argsort(shingles)
    _, column_sizes = find_runs(shingles[by_shingle])
    rows = list_parent_indices(counts)[by_shingle]
    columns = list_parent_indices(column_sizes)

    def select_band(side: str) -> tuple[np.ndarray, Matrix]:
        in_band = band == tile[side][0].as_py()
        mask = in_band[rows]
        local_idx = np.cumsum(in_band) - 1
        return np.flatnonzero(in_band), Matrix(
            local_idx[rows[mask]], columns[mask], int(in_band.sum())
        )

    (left, left_matrix), (right, right_matrix) = select_band("left"), select_band(
        "right"
    )
    overlaps = overlap_counts(left_matrix, right_matrix, len(column_sizes))
    bounds = np.add.outer(size[left], size[right]) * threshold.numerator
    linked = overlaps * (threshold.numerator + threshold.denominator) >= bounds
    left_idx, right_idx = np.nonzero(
        np.triu(linked, 1) if np.array_equal(left, right) else linked
    )

    src, dst = left[left_idx], right[right_idx]
    n_links = np.bincount(src, copies[dst], len(node)) + np.bincount(
        dst, copies[src], len(node)
    )
    by_node = np.argsort(node)
    rank = np.argsort(by_node)
    root = node[by_node][find_component_roots(rank[src], rank[dst], len(node))[rank]]
    summary = pa.table(
        {"node": node, "local_root": root, "n_links": n_links.astype(np.int64)}
    )
    return summary.filter(n_links > 0)


def _find_component_roots(tiles: DataFrame) -> DataFrame:
    edges = tiles.filter(col("node") != col("local_root")).select("node", "local_root")
    return connected_components(edges.toDF("a", "b"))


def _summarize_components(nodes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each fingerprint with its component's ``first`` row and its per-copy ``n_links``."""
    link_counts = tiles.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    with_roots = (
        nodes.join(_find_component_roots(tiles), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            *_FINGERPRINT_COLUMNS,
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_rows = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return skew_aware_join(
        with_roots.drop("first"), first_rows, ["root"], "inner"
    ).drop("root")
