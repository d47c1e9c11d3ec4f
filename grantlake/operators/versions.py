"""Change tracking across deliveries: document version history and incremental merges into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.ordering import OrderedGroups
from grantlake.core.partitioning import KeySkew, skew_join
from grantlake.core.ranking import first_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.keys import digest
from grantlake.functions.paths import delivery_week
from grantlake.functions.rules import title_in
from grantlake.functions.text import english_abstract
from grantlake.operators.current import current_documents, with_tie_breaker
from grantlake.operators.documents import (
    RULE_FIELDS,
    well_formed_documents,
    with_language_rules,
)

_IN_DELIVERY_ORDER = OrderedGroups(["filename"], ["file_path", "tie_breaker"])
_SEARCH_FIELDS = ("title", "abstract", "publication_year")


def _document_states(bronze: DataFrame) -> DataFrame:
    state = F.struct(
        title_in("en").alias("title"),
        english_abstract().alias("abstract"),
        "grant_date",
    )
    documents = well_formed_documents(
        with_tie_breaker(bronze), "titles", "abstract", "grant_date"
    )
    return documents.select(
        "filename", "file_path", "tie_breaker", state.alias("state")
    )


def _changes(states: DataFrame) -> DataFrame:
    with_previous_state = _IN_DELIVERY_ORDER.previous(states, "state_before", "state")
    return with_previous_state.filter("state IS DISTINCT FROM state_before").drop(
        "state_before"
    )


def _number_versions(changes: DataFrame) -> DataFrame:
    versions = _IN_DELIVERY_ORDER.running_total(changes, "version_no", F.lit(1))
    return _IN_DELIVERY_ORDER.following(versions, "valid_to", "file_path").selectExpr(
        "filename",
        "int(version_no) AS version_no",
        "file_path AS valid_from",
        "valid_to",
        "state.*",
    )


def version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each document's English title, English abstract and grant date.

    A version is valid from the archive that introduced it until the archive that introduced the next. Non-skewed
    filenames need one shuffle; hot keys (filenames that recur in very many deliveries) are split across tasks.
    """
    skew = KeySkew(bronze, "filename")
    if skew.is_even:
        return _number_versions(_changes(_document_states(bronze)))
    non_skewed_changes = _changes(_document_states(bronze.filter(~skew.is_crowded())))
    skewed_changes = _changes(
        _IN_DELIVERY_ORDER.slice(
            _document_states(bronze.filter(skew.is_crowded())).distinct()
        )
    )
    return _number_versions(non_skewed_changes).unionByName(
        _number_versions(materialize(skewed_changes))
    )


def weekly_corrections(history: DataFrame) -> DataFrame:
    """Count new documents, corrections and changes to each field per delivery week."""
    fields = {
        "title": "n_title_changes",
        "abstract": "n_abstract_changes",
        "grant_date": "n_date_changes",
    }
    digests = history.select(
        "filename",
        "version_no",
        "valid_from",
        *(digest(name).alias(name) for name in fields),
    )
    previous = digests.select(
        "filename",
        (F.col("version_no") + 1).alias("version_no"),
        F.struct(*fields).alias("old"),
    )
    return (
        digests.join(previous, ["filename", "version_no"], "left")
        .groupBy(
            F.coalesce(delivery_week("valid_from"), F.lit("unknown")).alias(
                "delivery_week"
            )
        )
        .agg(
            F.count_if(F.isnull("old")).alias("n_new"),
            F.count("old").alias("n_corrections"),
            *(
                F.count_if(F.col(name) != F.col("old")[name]).alias(count_col)
                for name, count_col in fields.items()
            ),
        )
    )


def delivered_versions(bronze: DataFrame) -> DataFrame:
    """Return each document's current bronze version with the qualified table's columns plus ``is_qualified``."""
    current = with_language_rules(current_documents(bronze, *RULE_FIELDS, "abstract"))
    return current.select("filename", "file_path", *_SEARCH_FIELDS, "is_qualified")


def _drop_stale_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join incoming versions to ``stored`` and drop those older than its ``stored_path``."""
    return incoming.join(stored, "filename", "left").filter(
        "stored_path IS NULL OR stored_path <= file_path"
    )


def get_versions_to_merge(qualified: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming versions for which the qualified table has no row from a newer delivery."""
    stored = qualified.groupBy("filename").agg(F.max("file_path").alias("stored_path"))
    return _drop_stale_versions(incoming, stored).drop("stored_path")


def merge_versions(qualified: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, replacing all rows with the same filename. An unqualified update only deletes them."""
    unchanged = skew_join(
        qualified, updates.select("filename"), "filename", "left_anti"
    )
    return unchanged.unionByName(updates.filter("is_qualified").drop("is_qualified"))


def merge_changes(qualified: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the change feed of :func:`merge_versions`: ``change`` is -1 for deleted rows and 1 for inserted rows."""
    deleted = skew_join(qualified, updates.select("filename"), "filename").withColumn(
        "change", F.lit(-1)
    )
    return deleted.unionByName(
        updates.filter("is_qualified")
        .drop("is_qualified")
        .withColumn("change", F.lit(1))
    )


def change_actions(changes: DataFrame) -> DataFrame:
    """Return the :func:`index_actions` for a change feed from :func:`merge_changes`."""
    final_states = first_per_group(
        changes, ["filename"], [F.desc("change"), F.desc("file_path")]
    )
    return index_actions(
        changes.filter("change < 0"),
        final_states.withColumn("is_qualified", F.col("change") > 0),
    )


def index_actions(indexed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``create``, ``update`` and ``delete`` actions that sync a search index with incoming versions.

    ``indexed`` holds the qualified rows that the index was built from. They are compared by digest to avoid
    shuffling their text.
    """
    stored = (
        indexed.withColumn("abstract", english_abstract())
        .withColumn("digest", digest(*_SEARCH_FIELDS))
        .groupBy("filename")
        .agg(
            F.max("file_path").alias("stored_path"),
            F.when(F.min("digest") == F.max("digest"), F.min("digest")).alias(
                "stored_digest"
            ),
        )
    )
    is_qualified = F.col("is_qualified")
    action = (
        F.when(F.isnull("stored_path"), F.when(is_qualified, "create"))
        .when(~is_qualified, "delete")
        .when(~F.equal_null(digest(*_SEARCH_FIELDS), "stored_digest"), "update")
    )
    fields = [F.when(is_qualified, F.col(name)).alias(name) for name in _SEARCH_FIELDS]
    return (
        _drop_stale_versions(incoming, stored)
        .withColumn("abstract", english_abstract())
        .select("filename", action.alias("action"), *fields)
        .filter("action IS NOT NULL")
    )
