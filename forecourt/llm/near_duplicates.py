"""Near-duplicate document detection using MinHash LSH banding and connected components.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each bucket's members are compared with a single pivot. This connects most of a duplicate
   cluster, however large, at a cost linear in its size.
3. Buckets that still span multiple components are searched exhaustively, in bounded-size tiles,
   for edges between those components. Documents that only share a passage are pruned first,
   based on how many of their shingles are unique to them.

Every edge passes the signature check and is then verified against the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from forecourt.llm.arrays import to_list_array, from_list_array
from forecourt.llm.components import connected_components
from forecourt.llm.frames import (
    append_columns,
    column,
    filter_by_ids,
    select_id_and_text,
    map_batches,
    group_batches_by_key,
    stored,
    make_temp_column_name,
)
from forecourt.llm.minhash import MinHash

SHINGLES_PER_BLOCK = 1 << 18
# Per-document overhead added to the shingle count, so that many tiny documents also fill a block.
_DOCUMENT_WEIGHT = 64


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        offsets, shingles = minhash.shingles(batch)
        min_hashes = minhash.minima(offsets, shingles)
        return (
            np.diff(offsets),
            [
                hashlib.blake2b(doc, digest_size=16).digest()
                for doc in np.split(shingles, offsets[1:-1])
            ],
            minhash.signatures(min_hashes),
            minhash.buckets(min_hashes),
        )

    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    return append_columns(texts, [col("text")], lambda: sketch_batch, schema).drop(
        "text"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a ``bucket`` with multiple members, with the bucket's ``pivot`` and ``size``."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    return members.join(stored(buckets.filter("size > 1")), "bucket")


def _compute_shingle_sets(
    texts: DataFrame, ids: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``shingles`` for only the documents listed in ``ids``."""

    def shingle_batch(batch: pa.Array) -> tuple:
        return (to_list_array(*minhash.shingles(batch)),)

    selected_texts = filter_by_ids(
        texts, "doc_id", ids.distinct(), "left_semi"
    ).distinct()
    shingle_sets = append_columns(
        selected_texts, [col("text")], lambda: shingle_batch, "shingles array<long>"
    )
    return shingle_sets.drop("text").filter(size("shingles") > 0)


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both sides of each pair: the document's as ``one``, the pivot's as ``other``."""
    return pairs.join(values.toDF("doc_id", "one"), "doc_id").join(
        values.toDF("pivot", "other"), "pivot"
    )


def _find_pivot_edges(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return an edge for each member that is a near duplicate of its bucket's pivot."""

    def compare_signatures(left: pa.Array, right: pa.Array) -> tuple:
        return (minhash.agree(left, right),)

    pairs = _join_pair_values(
        members.filter("doc_id != pivot").select("doc_id", "pivot").distinct(),
        signatures,
    )
    compared = append_columns(
        pairs, [col("one"), col("other")], lambda: compare_signatures, "agrees boolean"
    )
    candidates = stored(compared.filter("agrees").select("doc_id", "pivot"))

    shingle_sets = stored(
        _compute_shingle_sets(
            texts, candidates.select(explode(array("doc_id", "pivot"))), minhash
        )
    )
    intersection_size = size(array_intersect("one", "other")).cast("long")
    meets_threshold = minhash.reaches(
        intersection_size, size("one") + size("other") - intersection_size
    )
    return (
        _join_pair_values(candidates, shingle_sets)
        .filter(meets_threshold)
        .select("doc_id", "pivot")
    )


def _with_components(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, defaulting to the node's own id."""
    joined = df.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn(output_col, coalesce("found", node_col)).drop("found")


def _find_unresolved_areas(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``component`` of members of buckets that may have undiscovered edges.

    Buckets whose pivots share a component form one ``area``, keyed by that component's id, so a
    duplicate cluster is searched once rather than once per band.
    """
    non_pivots = members.filter("size > 2 AND doc_id != pivot")
    non_pivots = _with_components(non_pivots, "doc_id", components, "component")
    non_pivots = stored(non_pivots.select("bucket", "pivot", "doc_id", "component"))
    buckets = non_pivots.groupBy("bucket", "pivot").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    areas = _with_components(
        buckets.filter("mixed"), "pivot", components, "area"
    ).select("bucket", "area")
    return (
        non_pivots.join(stored(areas), "bucket")
        .select("area", "doc_id", "component")
        .distinct()
    )


def _filter_candidate_sets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep sets that share enough shingles with the rest of their area to possibly meet the threshold."""
    shingle_sets = stored(shingle_sets.withColumn("row", monotonically_increasing_id()))
    occurrences = shingle_sets.select(
        "area", "row", explode("shingles").alias("shingle")
    )
    doc_frequencies = occurrences.groupBy("area", "shingle").agg(
        count("*").alias("holders"), F.min("row").alias("row")
    )
    unshared_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("unshared"))
    )
    set_size = size("shingles").cast("long")
    can_meet_threshold = minhash.reaches(
        set_size - coalesce("unshared", lit(0)), set_size
    )
    return (
        shingle_sets.join(unshared_counts, "row", "left")
        .filter(can_meet_threshold)
        .drop("unshared")
    )


def _with_signatures(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_signatures(shingles: pa.Array) -> tuple:
        return (minhash.signatures(minhash.minima(*from_list_array(shingles))),)

    return append_columns(
        shingle_sets, [col("shingles")], lambda: compute_signatures, "signature binary"
    )


def _find_remaining_edges(
    shingle_sets: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Find edges between the components of each area, comparing one pair of blocks per tile.

    Blocks of the area's own component are numbered last and are not compared with each other.
    """
    is_inner = col("component") == col("area")
    weight = size("shingles") + _DOCUMENT_WEIGHT
    n_outer_blocks = ceil(
        F.sum(when(is_inner, 0).otherwise(weight)) / block_size
    ).alias("outer")
    n_inner_blocks = ceil(
        F.sum(when(is_inner, weight).otherwise(0)) / block_size
    ).alias("inner")
    block_counts = stored(
        shingle_sets.groupBy("area")
        .agg(n_outer_blocks, n_inner_blocks)
        .filter(col("outer") > 0)
    )

    row_hash = xxhash64("row")
    block = col("block")
    paired_block = col("partner")
    block_id = when(is_inner, col("outer") + pmod(row_hash, "inner")).otherwise(
        pmod(row_hash, "outer")
    )
    paired_block_ids = sequence(
        lit(0), col("outer") + when(is_inner, 0).otherwise(col("inner")) - 1
    )
    tiled = (
        shingle_sets.join(block_counts, "area")
        .select(
            "*", block_id.alias("block"), explode(paired_block_ids).alias("partner")
        )
        .select(
            xxhash64(
                "area", least(block, paired_block), greatest(block, paired_block)
            ).alias("tile"),
            (block <= paired_block).alias("left"),
            (block >= paired_block).alias("right"),
            "component",
            "signature",
            "shingles",
        )
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for tile in group_batches_by_key(batches, "tile"):
            if edges := list(
                minhash.spanning_links(
                    tile.filter(tile["left"]), tile.filter(tile["right"])
                )
            ):
                yield np.array(edges).T

    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        find_tile_edges,
        "one long, other long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents share an edge if
    the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the smallest
    id in the connected component, and that document is the one kept. ``block_size`` limits how many
    shingles a task compares at once and does not affect the result.

    A null text or one with no words has no shingles and no edges. A row with a null id has no edges
    either: its component is null and it is kept. Rows with the same id are treated as one document
    that can match on any of their texts, and all of them are returned. Empty input gives an empty
    result. Texts are never truncated, and other columns are ignored.
    """
    texts = select_id_and_text(docs, doc_id, text)
    sketches = stored(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    distinct_sketches = stored(
        valid_sketches.withColumn("place", row_number).filter("place = 1")
    )
    canonical_ids = distinct_sketches.select("digest", col("doc_id").alias("first"))
    exact_edges = valid_sketches.join(canonical_ids, "digest").select("doc_id", "first")

    members = stored(_find_candidate_buckets(distinct_sketches))
    signatures = distinct_sketches.select("doc_id", "signature")
    initial_components = connected_components(
        _find_pivot_edges(members, signatures, texts, minhash).union(exact_edges)
    )

    areas = stored(_find_unresolved_areas(members, initial_components))
    shingle_sets = _compute_shingle_sets(texts, areas.select("doc_id"), minhash)
    candidates = stored(
        _with_signatures(
            _filter_candidate_sets(areas.join(shingle_sets, "doc_id"), minhash), minhash
        )
    )
    merged_components = connected_components(
        _find_remaining_edges(candidates, minhash, block_size)
    )

    groups = _with_components(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        initial_components,
        "component_id",
    )
    groups = _with_components(groups, "component_id", merged_components, "component_id")
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to one, using the text as the tiebreaker. All rows
    with a null id are retained.
    """
    groups = find_near_duplicate_groups(docs, minhash, doc_id=doc_id, text=text)
    id_stats = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = stored(id_stats.filter("NOT kept OR rows > 1"))
    unaffected_docs = filter_by_ids(
        docs, doc_id, affected_ids.select("doc_id"), "left_anti"
    )
    duplicate_id_docs = filter_by_ids(
        docs, doc_id, affected_ids.filter("kept").select("doc_id"), "left_semi"
    )
    rank_col = make_temp_column_name()
    id_window = Window.partitionBy(column(doc_id)).orderBy(column(text).desc())
    ranked_docs = duplicate_id_docs.withColumn(rank_col, F.row_number().over(id_window))
    return unaffected_docs.union(ranked_docs.filter(col(rank_col) == 1).drop(rank_col))
