"""Exact Jaccard self-join on word shingles, using a grouped prefix filter (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.

1. Deduplicate identical sets, and prune sets that have too many corpus-unique shingles to reach the similarity
   threshold. A fixed fraction of the shingles is enough to detect most of these.
2. Count shingle frequencies in the remaining sets, and group the sets by size and prefix. Shingles that occur in
   only one set cannot match, so only their count is needed.
3. Join groups on their prefix shingles, applying size and positional filters.
4. Expand group pairs to their members, and compare all their shared shingles in blocks of bounded size.

Connected components do not need every link. Each set is therefore first compared with three likely candidates, and
step 3 then joins only groups from different components. A cluster of near-duplicates costs three comparisons per set
instead of an all-pairs comparison. The steps are implemented in ``prefix_filter``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.algorithms.components import connected_components
from grantlake.core.folders import Folder
from grantlake.core.partitioning import skew_join
from grantlake.core.scratch import scratch_space
from grantlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    semi_join_documents,
    store,
    join_texts,
    text_or_empty,
    anti_join_documents,
)
from grantlake.llm.prefix_filter import (
    find_all_links,
    build_candidate_blocks,
    connecting_links,
    first_links,
    group_members,
)
from grantlake.llm.shingle_sets import (
    SimilarityConfig,
    summarize_shingle_set,
    shingle_set,
)


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "row")


def _find_candidate_sets(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``node`` id, ``digest`` and ``first`` document of each set that passes the unique-shingle prefilter.

    A set that occurs in multiple rows always passes, since none of its shingles is unique.
    """
    unique_counts = (
        rows.select("row", F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("n_rows"))
        .filter("n_rows = 1")
        .groupBy("row")
        .agg(F.count("*").alias("n_unique"))
    )
    size = F.col("size")
    return (
        rows.filter(size > 0)
        .join(unique_counts, "row", "left")
        .filter(similarity.can_link(size, size - F.zeroifnull("n_unique")))
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.min(_document_sort_key()).alias("first"))
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` with the ``text`` of its first document, even if that document is duplicated."""
    texts = join_texts(docs, nodes.select("node", "first.doc_id", "first.text_hash"))
    # The null-safe join already partitioned the texts by these keys, so deduplicating on them avoids a second shuffle.
    null_safe_keys = {
        "id_or_zero": F.zeroifnull("doc_id"),
        "unnamed": F.isnull("doc_id"),
    }
    return (
        texts.withColumns(null_safe_keys)
        .dropDuplicates([*null_safe_keys, "text_hash"])
        .select("node", "text")
    )


def _merge_components(
    members: DataFrame, links: DataFrame, scratch_dir: Folder
) -> DataFrame:
    """Assign the same ``component`` id to all components and unassigned nodes connected by ``links``."""
    edges = store(
        links.select(F.col("a").cast("string"), F.col("b").cast("string")), scratch_dir
    )
    if edges.isEmpty():
        return members
    merged = connected_components(edges).selectExpr(
        "bigint(node) AS id", "bigint(component) AS merged"
    )
    relabelled = skew_join(
        members.withColumn("id", F.coalesce("component", "node")), merged, "id", "left"
    )
    return store(
        relabelled.withColumn("component", F.coalesce("merged", "component")).drop(
            "id", "merged"
        ),
        scratch_dir,
    )


class _PrefixIndex:
    """Intermediate tables used by both :func:`similarity_components` and :func:`similar_pairs`."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch_dir: Folder
    ) -> None:
        summaries = docs.select(
            *document_key(),
            summarize_shingle_set(text_or_empty(), similarity).alias("summary"),
        )
        row_id = F.monotonically_increasing_id().alias("row")
        with scratch_space(docs.sparkSession, "screen") as prefilter_dir:
            rows = store(
                summaries.select(row_id, *DOCUMENT_KEY, "summary.*"), prefilter_dir
            )
            self.nodes = store(_find_candidate_sets(rows, similarity), scratch_dir)
            self.rows = store(rows.drop("screened"), scratch_dir)
        texts = _get_node_texts(docs, self.nodes)
        with scratch_space(docs.sparkSession, "count") as count_dir:
            sets = store(
                texts.select(
                    "node", shingle_set(F.col("text"), similarity).alias("shingles")
                ),
                count_dir,
            )
            members = store(group_members(sets, similarity, count_dir), scratch_dir)
        self.sets = members.select("node", "size", "shared")
        self.members = members.drop("shared").withColumn(
            "component", F.lit(None).cast("long")
        )

    def rows_with(self, set_metadata: DataFrame) -> DataFrame:
        """Left-join the document rows with ``set_metadata`` on ``digest``."""
        return skew_join(self.rows, set_metadata, "digest", "left")


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_representative``.

    ``component_id`` is the smallest id in the connected component, and exactly one row with that id is marked as its
    representative. Null and empty texts have no shingles and form singleton components. Duplicate rows are linked to
    each other. Null ids sort last, so ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored, and empty input returns an empty result.
    """
    with scratch_space(docs.sparkSession, "jaccard") as scratch_dir:
        index = _PrefixIndex(docs, similarity, scratch_dir)
        members = _merge_components(
            index.members,
            first_links(index.members, index.sets, similarity, scratch_dir),
            scratch_dir,
        )
        cross_component_links = connecting_links(
            build_candidate_blocks(members, index.sets, similarity, scratch_dir),
            similarity,
        )
        labels = _merge_components(
            members.select("node", "component"), cross_component_links, scratch_dir
        )

        nodes = index.nodes.join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        representatives = store(
            nodes.groupBy("component").agg(F.min("first").alias("head")), scratch_dir
        )
        labelled_rows = index.rows_with(
            skew_join(nodes, representatives, "component").select("digest", "head")
        )
        representative = F.coalesce("head", _document_sort_key())
        return store(
            labelled_rows.select(
                *DOCUMENT_KEY,
                F.col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                (representative["row"] == F.col("row")).alias("is_representative"),
            )
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs ``set_a <= set_b`` with their ``jaccard`` index, and each row's ``doc_id`` and ``set_id``.

    Documents with identical sets share their smallest id as ``set_id``. Every similar pair of distinct sets is
    returned, so the output size is not capped. Edge cases are handled as in :func:`similarity_components`.
    """
    with scratch_space(docs.sparkSession, "jaccard") as scratch_dir:
        index = _PrefixIndex(docs, similarity, scratch_dir)
        ids = index.nodes.select("node", "first.doc_id")
        links = store(
            find_all_links(
                build_candidate_blocks(
                    index.members, index.sets, similarity, scratch_dir
                ),
                similarity,
            ),
            scratch_dir,
        )
        links = skew_join(
            skew_join(links, ids.toDF("a", "id_a"), "a"), ids.toDF("b", "id_b"), "b"
        )
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        set_id = F.coalesce("first", _document_sort_key())["doc_id"]
        return (
            store(
                links.select(
                    sorted_ids[0].alias("set_a"),
                    sorted_ids[1].alias("set_b"),
                    "jaccard",
                )
            ),
            store(
                index.rows_with(index.nodes).select("doc_id", set_id.alias("set_id"))
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one representative row per component with all its columns, even if that row is duplicated."""
    per_document = similarity_components(docs, similarity).groupBy(*DOCUMENT_KEY)
    doc_stats = per_document.agg(
        F.bool_or("is_representative").alias("stays"), F.count("*").alias("n_rows")
    )
    duplicate_keys = store(doc_stats.filter("NOT stays OR n_rows > 1"))
    unique_docs = anti_join_documents(docs, duplicate_keys)
    keys_to_deduplicate = duplicate_keys.filter("stays")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, store(keys_to_deduplicate)).dropDuplicates(
            ["doc_id", "text"]
        )
    )
