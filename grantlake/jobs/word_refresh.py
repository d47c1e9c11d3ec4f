"""Incremental refresh of the English word counts, without recounting unchanged documents.

A state table stores the text counted for each document. Each load first upserts its changes into that table,
along with the text they replace, and then applies the deltas to the counts. Batch n of the state table corresponds
to version n of the counts, so a restarted job can detect a delta that has not been applied yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.partitioning import ensure_parallelism
from grantlake.core.scratch import materialize, scratch_space
from grantlake.functions.rules import is_qualified
from grantlake.functions.text import english_abstract
from grantlake.operators.current import get_superseding_versions
from grantlake.operators.documents import well_formed_documents
from grantlake.operators.words import drop_english_stop_words, explode_words
from grantlake.storage.keyed import KeyedTable
from grantlake.storage.lake import Lake
from grantlake.storage.tables import COUNTED_ABSTRACTS, ENGLISH_WORD_COUNTS, RAW_DATA


def _with_counted_text(bronze: DataFrame) -> DataFrame:
    documents = well_formed_documents(bronze, "titles", "abstract_langs", "abstract")
    return documents.withColumn("text", F.when(is_qualified(), english_abstract()))


def _record_changes(
    lake: Lake, state_table: KeyedTable, load: DataFrame, batch_no: int
) -> None:
    with scratch_space(lake.spark, "word-refresh") as scratch:
        incoming = materialize(
            _with_counted_text(load).select("filename", "file_path", "text"), scratch
        )
        existing = state_table.read(only=incoming).select(*incoming.columns)
        changes = get_superseding_versions(
            incoming, existing, lake.read(RAW_DATA), _with_counted_text, scratch
        )
        state_table.upsert(
            changes.selectExpr(*incoming.columns, "replaced.text AS replaced_text"),
            batch_no,
        )


def _apply_count_deltas(lake: Lake, changes: DataFrame, stop_words: DataFrame) -> None:
    text_changes = ensure_parallelism(changes).filter(
        "text IS DISTINCT FROM replaced_text"
    )
    signed_texts = text_changes.selectExpr(
        "stack(2, text, 1L, replaced_text, -1L) AS (text, n)"
    )
    deltas = drop_english_stop_words(explode_words(signed_texts), stop_words)
    counts = (
        lake.read(ENGLISH_WORD_COUNTS)
        .unionByName(deltas)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    lake.replace(ENGLISH_WORD_COUNTS, counts.filter("n <> 0"))


def refresh_word_counts(lake: Lake, load: DataFrame, stop_words: DataFrame) -> None:
    """Update the stored word counts with a load that has already been appended to bronze.

    Only a document's current version is counted, and only if it qualifies. Loads may arrive out of order or be
    replayed. ``stop_words`` must be the same for every load.
    """
    state_table = KeyedTable(lake, COUNTED_ABSTRACTS)
    lake.register(ENGLISH_WORD_COUNTS)
    batch_no = lake.versions(ENGLISH_WORD_COUNTS).number() + 1
    if state_table.has_batch(batch_no):
        _apply_count_deltas(lake, state_table.batch(batch_no), stop_words)
        batch_no += 1
    _record_changes(lake, state_table, load, batch_no)
    _apply_count_deltas(lake, state_table.batch(batch_no), stop_words)
