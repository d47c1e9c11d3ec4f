"""Exact nearest neighbour search over sparse vectors using cosine similarity.

Vectors are packed into blocks and each pair of blocks is multiplied independently, which distributes the work for
even the most frequent feature. A Cartesian join forms the pairs by rereading the materialized blocks instead of
shuffling copies, and each task keeps only the top k per vector. Disk usage is therefore linear in the number of
entries, although computation is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.ragged import concat_ranges, rank_within_groups, slice_by_cost
from grantlake.core.ranking import top_k_per_group
from grantlake.core.scratch import materialize, scratch_space

# These three limits bound per-task memory regardless of vector length.
_BLOCK_ENTRIES = 1_000_000
_MAX_PRODUCTS_PER_BATCH = 500_000
_MAX_DENSE_CELLS = 8_000_000
# Features shared by more than this fraction of vector pairs are cheaper to multiply as dense rows.
_DENSITY_THRESHOLD = 1 / 256
# Similarities equal to this many decimal places are tied, so summation order does not affect the ranking.
_DECIMALS = 9
# Number of tasks per query block. Keeping it fixed keeps their output linear in the number of vectors.
_TASKS_PER_BLOCK = 4


class _VectorBlock:
    """L2-normalized vectors ordered by ``ids``, stored as an inverted index of rows (``owners``) and ``weights``."""

    def __init__(self, serialized: pa.StructScalar) -> None:
        self.ids = serialized["ids"].values
        self.features = serialized["features"].values
        self.size = len(self.ids)
        self.owners = np.frombuffer(serialized["owners"].as_buffer(), np.int32)
        self.weights = np.frombuffer(serialized["weights"].as_buffer(), np.float64)
        self.n_holders = np.frombuffer(serialized["n_holders"].as_buffer(), np.int64)
        self.first_holder = np.cumsum(self.n_holders) - self.n_holders

    def dense(self, feature_indices: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per selected feature and one column per vector."""
        matrix = np.zeros((len(feature_indices), self.size))
        counts = self.n_holders[feature_indices]
        entries = concat_ranges(self.first_holder[feature_indices], counts)
        matrix[
            np.repeat(np.arange(len(feature_indices)), counts), self.owners[entries]
        ] = self.weights[entries]
        return matrix


def _serialize_block(vectors: pa.Table) -> pa.Table:
    """Serialize vectors into one ``_VectorBlock`` row. Numeric arrays are stored as bytes to skip Spark conversion."""
    vectors = vectors.sort_by("id")
    features = (
        pc.list_flatten(vectors["features"])
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    row_indices = np.repeat(
        np.arange(vectors.num_rows, dtype=np.int32),
        pc.list_value_length(vectors["weights"]).to_numpy(),
    )
    feature_indices = features.indices.to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    weights = weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    order = np.argsort(feature_indices, kind="stable")
    list_cols = {"ids": vectors["id"].combine_chunks(), "features": features.dictionary}
    binary_cols = {
        "owners": row_indices[order],
        "weights": weights[order],
        "n_holders": np.bincount(feature_indices),
    }
    return pa.table(
        {"block": vectors["block"][:1]}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_cols.items()
        }
        | {name: [values.tobytes()] for name, values in binary_cols.items()}
    )


class _TopKSearch:
    """Track the ``k`` nearest neighbours of each vector in a query block across the candidate blocks seen so far."""

    def __init__(self, queries: _VectorBlock, k: int) -> None:
        self._own, self._k, self._best = queries, k, []
        order = np.argsort(queries.owners, kind="stable")
        self._owners = queries.owners[order]
        self._weights = queries.weights[order]
        self._features = np.repeat(
            np.arange(len(queries.features), dtype=np.int32), queries.n_holders
        )[order]
        self._first_entry = np.searchsorted(self._owners, np.arange(queries.size + 1))
        self._to_beat = np.full(queries.size, -np.inf)

    def _cosines(self, candidates: _VectorBlock) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the cosine similarity matrix in row slices, each with its starting row index."""
        queries = self._own
        feature_map = (
            pc.index_in(queries.features, candidates.features).fill_null(-1).to_numpy()
        )
        candidate_counts = np.where(
            feature_map >= 0, candidates.n_holders[feature_map], 0
        )
        n_products = queries.n_holders * candidate_counts
        dense_features = np.flatnonzero(
            n_products > _DENSITY_THRESHOLD * queries.size * candidates.size
        )
        dense_features = np.sort(
            dense_features[
                np.argsort(-n_products[dense_features])[
                    : _MAX_DENSE_CELLS // max(queries.size, candidates.size)
                ]
            ]
        )
        query_matrix = queries.dense(dense_features).T
        candidate_matrix = candidates.dense(feature_map[dense_features])

        candidate_counts[dense_features] = 0
        n_matches = candidate_counts[self._features]
        posting_offsets = candidates.first_holder[feature_map]
        for start, stop in slice_by_cost(
            np.add.reduceat(n_matches, self._first_entry[:-1]) + candidates.size,
            _MAX_PRODUCTS_PER_BATCH,
        ):
            left = slice(self._first_entry[start], self._first_entry[stop])
            counts = n_matches[left]
            right = concat_ranges(posting_offsets[self._features[left]], counts)
            flat_indices = (
                np.repeat((self._owners[left] - start) * candidates.size, counts)
                + candidates.owners[right]
            )
            similarities = query_matrix[start:stop] @ candidate_matrix
            np.add.at(
                similarities.reshape(-1),
                flat_indices,
                np.repeat(self._weights[left], counts) * candidates.weights[right],
            )
            yield start, similarities

    def offer(self, candidates: _VectorBlock) -> None:
        """Score all query vectors against a candidate block and update their top ``k`` neighbours."""
        self_matches = (
            pc.index_in(self._own.ids, candidates.ids).fill_null(-1).to_numpy()
        )
        matches = []
        for start, similarities in self._cosines(candidates):
            rows = np.arange(len(similarities))
            self_cols = self_matches[start : start + len(similarities)]
            similarities[rows[self_cols >= 0], self_cols[self_cols >= 0]] = 0
            eligible_cols = np.flatnonzero(
                (
                    similarities >= self._to_beat[start + rows, None] - 10**-_DECIMALS
                ).any(axis=0)
            )
            similarities = similarities.take(eligible_cols, axis=1)
            rounded = np.where(
                similarities == 0, -np.inf, similarities.round(_DECIMALS)
            )
            for _ in range(min(self._k, len(eligible_cols))):
                best_cols = rounded.argmax(axis=1)
                matches.append(
                    (
                        start + rows,
                        eligible_cols[best_cols],
                        similarities[rows, best_cols],
                        rounded[rows, best_cols],
                    )
                )
                rounded[rows, best_cols] = -np.inf
        if matches:
            rows, best_cols, similarities, rounded = map(np.concatenate, zip(*matches))
            pairs = {
                "row": rows,
                "neighbour": candidates.ids.take(best_cols),
                "similarity": similarities,
                "rounded": rounded,
            }
            self._keep_best(
                pa.table(pairs).filter(
                    np.isfinite(rounded) & (rounded >= self._to_beat[rows])
                )
            )

    def _keep_best(self, pairs: pa.Table) -> None:
        if not pairs.num_rows:
            return
        sort_keys = [
            ("row", "ascending"),
            ("rounded", "descending"),
            ("neighbour", "ascending"),
        ]
        pairs = (
            pa.concat_tables([*self._best, pairs]).combine_chunks().sort_by(sort_keys)
        )
        rank = rank_within_groups(pairs["row"].to_numpy())
        self._best, kth_best = [pairs.filter(rank <= self._k)], pairs.filter(
            rank == self._k
        )
        self._to_beat[kth_best["row"].to_numpy()] = kth_best["rounded"].to_numpy()

    def closest(self) -> Iterator[pa.RecordBatch]:
        """Yield the nearest neighbours as batches of ``id``, ``neighbour``, ``similarity`` and ``rounded``."""
        for pairs in self._best:
            yield from pairs.set_column(
                0, "id", self._own.ids.take(pairs["row"].to_numpy())
            ).to_batches()


def _find_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Find the ``k`` nearest candidates for each query vector across all block pairs in a partition."""
    searches = {}
    for batch in batches:
        for query_block, candidate_block in zip(batch["asking"], batch["offered"]):
            if (block_id := query_block["block"].as_py()) not in searches:
                searches[block_id] = _TopKSearch(_VectorBlock(query_block), k)
            searches[block_id].offer(_VectorBlock(candidate_block))
    for search in searches.values():
        yield from search.closest()


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[Column, int]:
    """Return a block id expression and the block count. Long vectors are grouped because their products are dense."""
    length_bucket = F.floor(F.log(4.0, F.size("weights")))
    block_id, n_blocks = F.lit(0), 0
    for bucket, n_vectors, n_entries in (
        vectors.groupBy(length_bucket)
        .agg(F.count("*"), F.sum(F.size("weights")))
        .collect()
    ):
        n_bucket_blocks = math.ceil(
            max(n_vectors / block_size, n_entries / _BLOCK_ENTRIES)
        )
        block_id = F.when(
            length_bucket == bucket,
            n_blocks + F.pmod(F.xxhash64("id"), n_bucket_blocks),
        ).otherwise(block_id)
        n_blocks += n_bucket_blocks
    return block_id.cast("int"), max(1, n_blocks)


def nearest_neighbours(
    entries_df: DataFrame, k: int, block_size: int = 16_000
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours, given sparse entries of ``id``, ``feature`` and ``weight``.

    Returns ``id``, ``neighbour``, ``similarity`` and ``rank``. ``block_size`` is the approximate maximum number of
    vectors per block and does not affect the result. Ties are broken by smallest neighbour id. Pairs with a cosine
    similarity of 0, such as those with no features in common, are excluded.
    """
    with scratch_space(entries_df.sparkSession, "neighbours") as scratch:
        vectors_df = materialize(
            entries_df.filter("weight <> 0")
            .groupBy("id")
            .agg(
                F.collect_list(
                    F.struct("feature", F.col("weight").cast("double").alias("weight"))
                ).alias("entries")
            )
            .selectExpr(
                "id", "entries.feature AS features", "entries.weight AS weights"
            ),
            scratch,
        )
        block_id, n_blocks = _assign_blocks(vectors_df, block_size)
        partitioned_df = vectors_df.withColumn("block", block_id).repartitionById(
            n_blocks, "block"
        )
        binary_cols = (f"X'' AS {name}" for name in ("owners", "weights", "n_holders"))
        block_schema = partitioned_df.selectExpr(
            "block", "array(id) AS ids", "features", *binary_cols
        ).schema.toNullable()
        blocks_df = materialize(
            partitioned_df.groupBy("block").applyInArrow(_serialize_block, block_schema)
        )
    candidates_df = blocks_df.coalesce(_TASKS_PER_BLOCK).select(
        F.struct("*").alias("offered")
    )
    queries_df = blocks_df.repartitionById(n_blocks, "block").select(
        F.struct("*").alias("asking")
    )
    # The join streams candidate blocks (left) against each query partition (right), which holds a single block.
    block_pairs_df = candidates_df.crossJoin(queries_df.hint("shuffle_replicate_nl"))
    schema = entries_df.selectExpr(
        "id", "id AS neighbour", "0D AS similarity", "0D AS rounded"
    ).schema.toNullable()
    local_top_k_df = block_pairs_df.mapInArrow(
        lambda batches: _find_top_k(batches, k), schema
    )
    return top_k_per_group(
        local_top_k_df, ["id"], [F.desc("rounded"), "neighbour"], k
    ).drop("rounded")
