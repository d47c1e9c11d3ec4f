"""End-to-end pipelines that run each layer, from the landing folder to the search index."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantlake.errors import AuditError
from grantlake.functions.paths import to_local_path
from grantlake.jobs import bronze, gold, silver
from grantlake.sinks.search_index import SearchIndex, has_ids
from grantlake.sources.binary_files import FileLabel, read_files
from grantlake.storage import tables
from grantlake.storage.lake import Lake

logger = logging.getLogger(__name__)


def _run_layers(
    lake: Lake, run_id: str, layers: dict[str, Callable[[], object]]
) -> None:
    """Write the layers in order and mark each as complete, skipping those already completed for this run."""
    lake.create_databases(*layers)
    for layer, write in layers.items():
        success_marker = lake.progress(run_id) / layer
        if success_marker.exists():
            logger.info("%s: %s is finished already", run_id, layer)
            continue
        write()
        success_marker.create()


def _publish_audited(lake: Lake, index: SearchIndex, by_filename: bool) -> None:
    filenames = lake.read(tables.QUALIFIED_DATA).select("filename")
    n_expected = (filenames.distinct() if by_filename else filenames).count()
    n_published = gold.publish_search_index(lake, index, by_filename)
    if n_published != n_expected:
        raise AuditError(
            f"silver has {n_expected} documents to publish, but the index got {n_published}"
        )


def build_lake(
    spark: SparkSession,
    landing: str,
    location: str,
    stop_words: DataFrame,
    build_id: str = "initial",
    glob: str | None = None,
    label: FileLabel | None = None,
    index: SearchIndex | None = None,
    by_filename: bool = False,
) -> SearchIndex:
    """Build bronze, silver and gold at ``location`` from the archives in ``landing``, and return the search index.

    ``index`` defaults to bulk files inside the lake. With ``by_filename``, silver and the index contain only the
    current version of each document, keyed by an id that later updates can target. Otherwise they contain every row.

    Each layer overwrites its tables. Rerunning with the same ``build_id`` resumes after the last completed
    layer; a new ``build_id`` triggers a full rebuild.
    """
    lake = Lake(spark, location)
    index = index or gold.get_default_index(lake)

    def write_bronze() -> None:
        bronze.draft_load(lake, read_files(spark, landing, glob, label=label)).replace()

    def write_silver() -> None:
        silver.qualify(lake)
        if by_filename:
            silver.drop_outdated(lake)

    def write_gold() -> None:
        gold.count_words(lake, stop_words)
        _publish_audited(lake, index, by_filename)

    layers = {
        tables.BRONZE: write_bronze,
        tables.SILVER: write_silver,
        tables.GOLD: write_gold,
    }
    _run_layers(lake, f"build-{build_id}", layers)
    return index


def update_lake(
    lake: Lake,
    archives: DataFrame,
    stop_words: DataFrame,
    update_id: str,
    index: SearchIndex | None = None,
) -> SearchIndex:
    """Incrementally load a delivery into all layers and return the search index. Deliveries may arrive out of order.

    Missing members are appended to bronze. Silver then processes all rows of the delivered archives, including those
    from an interrupted load. Gold receives only deltas: word counts are adjusted and bulk actions are written for the
    index. An index published without ids cannot be updated incrementally, so it is republished, again without ids.

    ``stop_words`` must match those used for the build. Rerunning with the same ``update_id`` (e.g. the delivery week)
    resumes after the last completed layer. Finish an interrupted update before starting the next one.
    """
    run_id = f"update-{update_id}"
    index = index or gold.get_default_index(lake)

    def write_gold() -> None:
        changes = lake.read_load(tables.QUALIFIED_CHANGES, run_id)
        gold.adjust_word_counts(lake, changes, stop_words, run_id)
        index_has_ids = has_ids(lake.spark, index)
        if index_has_ids:
            gold.publish_changes(lake, changes, index, run_id)
        else:
            _publish_audited(lake, index, by_filename=index_has_ids is None)

    layers = {
        tables.BRONZE: lambda: bronze.ingest_missing(
            lake, archives, load_id=run_id, keep_namesakes=True
        ),
        tables.SILVER: lambda: silver.take_in(
            lake, archives.select(to_local_path("path").alias("file_path")), run_id
        ),
        tables.GOLD: write_gold,
    }
    _run_layers(lake, run_id, layers)
    return index
