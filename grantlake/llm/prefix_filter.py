"""Stages of the grouped prefix-filter similarity join, from shingle sets to verified links.

A *node* is a distinct shingle set. A *group* contains the nodes with the same size and prefix. A *party* is either a
known connected component or, with a negative id, the still unlinked members of one group. A *cell* contains the nodes
with the same party and group. Cells in the same component skip comparison; all other cells are compared.

Verification takes ``sets`` with the ``node``, ``size`` and ``shared`` columns from :func:`group_members`. A shingle
that is unique to one set cannot be in any intersection, so it only contributes to the set size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.folders import Folder
from grantlake.core.partitioning import KeySkew, skew_join
from grantlake.llm.frames import evaluate_once, store
from grantlake.llm.shingle_sets import (
    SimilarityConfig,
    thresholded_jaccard,
    spanning_links,
)

# Target shingles per block, and the minimum shingle count assumed per set, which also caps the members per block.
_BLOCK_SHINGLES, _LEAST_SET_WEIGHT = 1 << 16, 128
_GROUP_COLUMNS = ["group", "size", "n_shared", "prefix"]


def group_members(
    sets: DataFrame, similarity: SimilarityConfig, work: Folder
) -> DataFrame:
    """Return ``size``, ``shared`` shingles, ``n_shared``, ``prefix`` and ``group`` for each linkable ``node``."""
    shingles = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = store(
        shingles.groupBy("shingle").count().filter("count > 1"), work
    )
    size, n_shared = F.col("size"), F.size("shared")
    prefix = F.filter(
        "shared", lambda _, position: similarity.can_link(size, n_shared - position)
    )
    # A hash collision between two groups is harmless: each just gets the other's candidates as well.
    return (
        skew_join(shingles, shared_shingles, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
        .filter(similarity.can_link(size, n_shared))
        .withColumn("shared", F.sort_array("shared")["shingle"])
        .select(
            "node", "size", "shared", n_shared.alias("n_shared"), prefix.alias("prefix")
        )
        .withColumn("group", F.xxhash64("size", "n_shared", "prefix"))
    )


def _build_postings(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index groups by prefix ``shingle``, computing ``reach`` as if that shingle were the first match."""
    postings = groups.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")
    return postings.withColumn(
        "reach", similarity.reach(F.col("size"), F.col("n_shared") - F.col("position"))
    )


def _passes_positional_filter(left_col: str, right_col: str) -> Column:
    return F.expr(
        f"{left_col}.reach >= {right_col}.size AND {right_col}.reach >= {left_col}.size"
    )


def _join_sets(df: DataFrame, sets: DataFrame, skew: KeySkew) -> DataFrame:
    """Sort-merge join to avoid a broadcast: near-duplicates compress so well that file sizes are misleading."""
    return skew.join(df, sets.hint("merge"))


def first_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, work: Folder
) -> DataFrame:
    """Find links from each node to its group leader, its most representative neighbour and an arbitrary neighbour."""
    postings = _build_postings(
        members.groupBy(*_GROUP_COLUMNS).agg(F.min("node").alias("leader")), similarity
    )
    sort_keys = {
        "typical": -F.col("n_shared") / F.col("size"),
        "arbitrary": F.col("group"),
    }
    entries = {
        name: F.struct(key.alias("order"), "leader", "size", "reach")
        for name, key in sort_keys.items()
    }
    pivots = store(
        postings.groupBy("shingle").agg(
            *(F.min(entries[name]).alias(name) for name in sort_keys)
        ),
        work,
    )
    best_leaders = [
        F.min(F.when(_passes_positional_filter("own", name), F.col(name)))["leader"]
        for name in sort_keys
    ]
    group_postings = postings.select(
        "group", "leader", "shingle", F.struct("size", "reach").alias("own")
    )
    candidate_ids = F.array_distinct(F.array(F.min("leader"), *best_leaders)).alias(
        "partners"
    )
    candidates = store(
        skew_join(group_postings, pivots, "shingle")
        .groupBy("group")
        .agg(candidate_ids),
        work,
    )

    pairs = skew_join(members.select("node", "group"), candidates, "group")
    pairs = pairs.select(
        F.col("node").alias("a"), F.explode("partners").alias("b")
    ).filter("a != b")
    # Only b can be skewed, but salting both join keys the same way lets both joins reuse one shuffle of the sets.
    skew = KeySkew(pairs.selectExpr("b AS node"), "node")
    for side in ("b", "a"):
        side_sets = sets.toDF("node", f"size_{side}", f"shared_{side}")
        pairs = _join_sets(pairs.withColumn("node", F.col(side)), side_sets, skew).drop(
            "node"
        )
    n_shared = F.size(F.array_intersect("shared_a", "shared_b"))
    is_link = similarity.reach(F.col("size_a"), n_shared) >= F.col("size_b")
    return (
        pairs.withColumn("is_link", evaluate_once(is_link))
        .filter("is_link")
        .select("a", "b")
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, similarity: SimilarityConfig, work: Folder
) -> DataFrame:
    """Return the cell pairs ``x``, ``y`` that pass the prefix filter and are not in the same component.

    The filter runs at party level first, using the loosest bounds among each party's cells, so pairs within a
    component are never generated.
    """
    postings = _build_postings(cells, similarity)
    party_bounds = F.struct(
        F.min("size").alias("size"), "party", F.max("reach").alias("reach")
    )
    party_postings = store(
        postings.groupBy("shingle", "party").agg(party_bounds.alias("x")).drop("party"),
        work,
    )
    # The smaller set of a pair needs a reach of at least its own size, so it can be indexed by a shorter prefix.
    smaller_postings = party_postings.filter("x.reach >= x.size").withColumnRenamed(
        "x", "y"
    )
    pairs = skew_join(party_postings, smaller_postings, "shingle").filter(
        "y < x OR y = x AND x.party < 0"
    )
    for side in ("x", "y"):
        pairs = (
            pairs.filter(_passes_positional_filter("x", "y"))
            .withColumn("party", F.col(side)["party"])
            .drop(side)
        )
        cell_postings = postings.select(
            "shingle", "party", F.struct("size", "reach", "cell").alias(side)
        )
        pairs = pairs.join(cell_postings, ["shingle", "party"])
    pairs = pairs.filter(_passes_positional_filter("x", "y")).selectExpr(
        "x.cell AS x", "y.cell AS y"
    )
    return store(pairs.filter("x != y OR x.n_members > 1").distinct(), work)


def build_candidate_blocks(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, work: Folder
) -> DataFrame:
    """Find candidate group pairs and expand them into pairs of member blocks, ``left`` and ``right``.

    ``members`` must have a ``component`` column, which is null for unlinked nodes. A block holds ``size`` and
    ``shared`` for a bounded number of members. Each member's ``id`` is its component, falling back to its node.
    """
    party = F.coalesce("component", F.col("group").bitwiseOR(-(2**63)))
    members = members.withColumns(
        {"party": party, "id": F.coalesce("component", "node")}
    )
    n_blocks = F.ceil(
        F.count("*") * F.greatest("size", F.lit(_LEAST_SET_WEIGHT)) / _BLOCK_SHINGLES
    )
    cell = F.struct(
        "party", "group", F.count("*").alias("n_members"), n_blocks.alias("n_blocks")
    )
    pairs = _find_candidate_cell_pairs(
        members.groupBy("party", *_GROUP_COLUMNS).agg(cell.alias("cell")),
        similarity,
        work,
    )

    candidate_cells = (
        pairs.selectExpr("stack(2, x, y) AS cell")
        .distinct()
        .select("cell", "cell.party", "cell.group")
    )
    block_key = F.struct(
        "cell", F.pmod(F.xxhash64("node"), "cell.n_blocks").alias("number")
    ).alias("block")
    blocks = store(
        skew_join(
            members.select("party", "group", "node", "id"),
            candidate_cells,
            ["party", "group"],
        )
        .join(sets.hint("merge"), "node")
        .groupBy(block_key)
        .agg(F.collect_list(F.struct("id", "size", "shared")).alias("members")),
        work,
    )
    for side in ("x", "y"):
        exploded = pairs.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col(side)["n_blocks"] - 1))
        )
        pairs = exploded.withColumn(
            side, F.struct(F.col(side).alias("cell"), "number")
        ).drop("number")
    pairs = pairs.filter("x.cell != y.cell OR x.number <= y.number")
    with_left = _join_sets(pairs, blocks.toDF("x", "left"), KeySkew(pairs, "x"))
    block_pairs = _join_sets(with_left, blocks.toDF("y", "right"), KeySkew(pairs, "y"))
    return block_pairs.selectExpr("left", "right", "x = y AS is_one_block")


def _verify_block_pairs(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left ids, right ids and thresholded Jaccard matrix of each block pair with at least one link."""
    for batch in batches:
        for left, right, is_same_block in zip(*batch.columns):
            jaccard = thresholded_jaccard(left.values, right.values, similarity)
            if (
                jaccard := np.triu(jaccard, 1) if is_same_block.as_py() else jaccard
            ).any():
                yield left.values.field("id").to_numpy(), right.values.field(
                    "id"
                ).to_numpy(), jaccard


def find_all_links(block_pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidate pairs and return every link ``a``, ``b`` with its ``jaccard`` index."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, jaccard in _verify_block_pairs(batches, similarity):
            rows, columns = np.nonzero(jaccard)
            yield pa.record_batch(
                {
                    "a": left[rows],
                    "b": right[columns],
                    "jaccard": jaccard[rows, columns],
                }
            )

    return block_pairs.mapInArrow(verify_batches, "a long, b long, jaccard double")


def connecting_links(block_pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidate pairs and return just enough pairs ``a``, ``b`` to preserve the connected components."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, jaccard in _verify_block_pairs(batches, similarity):
            yield pa.record_batch(
                list(spanning_links(left, right, jaccard > 0)), ["a", "b"]
            )

    return block_pairs.mapInArrow(verify_batches, "a long, b long")
