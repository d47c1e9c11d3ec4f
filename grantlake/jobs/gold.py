"""Jobs that build word counts, sketches, clusters and the search index from the qualified table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.partitioning import ensure_parallelism
from grantlake.core.scratch import materialize
from grantlake.operators import clusters, corpus, search, sketches, versions, words
from grantlake.operators.current import get_latest_qualified
from grantlake.sinks import search_index
from grantlake.sinks.search_index import ChangeFeed, SearchIndex
from grantlake.storage import tables
from grantlake.storage.lake import Lake
from grantlake.storage.tables import QUALIFIED_DATA


def get_default_index(lake: Lake) -> SearchIndex:
    """Return the default search index: bulk files inside the lake."""
    return SearchIndex(folder=(lake.root / "search").path)


def publish_search_index(
    lake: Lake, index: SearchIndex, by_filename: bool = False, source: str | None = None
) -> int:
    """Overwrite the index with each qualified row's abstract, title and publication year, and return the row count.

    ``by_filename`` publishes only the latest row per document, keyed by an id that later updates can target.
    ``source`` names a catalog table, possibly written by another tool, to publish instead of the qualified table.
    """
    qualified = lake.spark.table(source) if source else lake.read(QUALIFIED_DATA)
    documents = (
        get_latest_qualified(qualified).drop("file_path")
        if by_filename
        else search.search_documents(qualified)
    )
    return search_index.publish(documents, index)


def sync_search_index(lake: Lake, incoming: DataFrame, index: SearchIndex) -> DataFrame:
    """Write the bulk index actions for incoming bronze rows, then read them back and return them.

    The index is assumed to match the qualified table, so run this before merging the same rows into that table.
    An index published without ids is rejected.
    """
    feed = ChangeFeed.after_publishing(lake.spark, index)
    batch_no = feed.next_batch_no()
    indexed = lake.read_partitions(QUALIFIED_DATA, lake.partitions_of(incoming))
    feed.write(
        versions.index_actions(indexed, versions.delivered_versions(incoming)), batch_no
    )
    return feed.read(batch_no)


def publish_changes(
    lake: Lake, changes: DataFrame, index: SearchIndex, run: str
) -> None:
    """Write the index actions for changes to the qualified table. Idempotent per ``run``."""
    feed = ChangeFeed.after_publishing(lake.spark, index)
    feed.write(
        versions.change_actions(changes),
        lake.progress(run).pin("index-batch", feed.next_batch_no()),
    )


def adjust_word_counts(
    lake: Lake, changes: DataFrame, stop_words: DataFrame, run: str
) -> None:
    """Apply the qualified table's changes to the word counts, or compute the counts in full if none exist yet.

    A retried ``run`` starts from the same table version as its first attempt, so no change is counted twice.
    """
    base_version = lake.progress(run).pin(
        "word-counts", lake.versions(tables.WORD_FREQUENCY).number()
    )
    if not base_version:
        count_words(lake, stop_words)
        return
    added, removed = (
        words.count_words(words.paragraphs(changes.filter(cond)), stop_words)
        for cond in ("change > 0", "change < 0")
    )
    counts = union_all(
        [
            lake.read(tables.WORD_FREQUENCY, base_version),
            added,
            removed.withColumn("n", -F.col("n")),
        ]
    )
    lake.replace(
        tables.WORD_FREQUENCY,
        counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter("n <> 0"),
    )


def count_words(lake: Lake, stop_words: DataFrame) -> None:
    """Count the words in the abstracts per language and overwrite the word frequency table."""
    paragraphs = words.paragraphs(ensure_parallelism(lake.read(QUALIFIED_DATA)))
    lake.replace(tables.WORD_FREQUENCY, words.count_words(paragraphs, stop_words))


def build_inverted_index(lake: Lake, stop_words: DataFrame) -> None:
    """Overwrite the inverted index, which maps each English word to the documents that contain it."""
    lake.replace(
        tables.INVERTED_INDEX,
        search.inverted_index(lake.read(QUALIFIED_DATA), stop_words),
    )


def sketch_vocabulary(lake: Lake) -> None:
    """Overwrite the vocabulary sketches, which support queries over any year range without rescanning the text."""
    lake.replace(
        tables.VOCABULARY_SKETCHES,
        sketches.vocabulary_sketches(ensure_parallelism(lake.read(QUALIFIED_DATA))),
    )


def cluster_documents(lake: Lake, stop_words: DataFrame, k: int = 12) -> None:
    """Overwrite the documents' technology cluster assignments and each cluster's size and top terms."""
    terms = materialize(corpus.term_frequencies(lake.read(QUALIFIED_DATA), stop_words))
    lake.replace(tables.DOCUMENT_CLUSTERS, clusters.assign_clusters(terms, k))
    lake.replace(
        tables.CLUSTER_SUMMARIES,
        clusters.summarise_clusters(lake.read(tables.DOCUMENT_CLUSTERS), terms),
    )
