"""Run a job on a lake, or a named query on a data folder."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grantlake.core.scratch import release_scratch
from grantlake.errors import LakeError
from grantlake.jobs import bronze, gold, silver, topics, upkeep
from grantlake.jobs.build import build_lake, update_lake
from grantlake.operators.deliveries import describe_archives, reconcile
from grantlake.plans import named_queries
from grantlake.session import build_session
from grantlake.sinks.search_index import BULK_FILES, ChangeFeed, SearchIndex
from grantlake.sources.archives import register_sql_functions
from grantlake.sources.binary_files import list_files, read_files, watch_listing
from grantlake.sources.stop_words import read_stop_words
from grantlake.sources.topic_lists import read_topic_lists
from grantlake.storage.lake import Lake
from grantlake.storage.settings import PERIODS, TABLE_FORMATS, LakeSettings
from grantlake.storage.tables import BRONZE, GOLD, QUALIFIED_DATA, RAW_DATA, SILVER
from grantlake.streaming.gold import start_alerts, start_search_feed, start_word_counts
from grantlake.streaming.landing import start_delivery_monitor, start_ingest
from grantlake.streaming.silver import start_qualify, start_upsert

_ARGUMENTS = {
    "landing": {"help": "the folder in which archives arrive"},
    "lake": {"help": "the lake's root folder"},
    "lists": {"help": "the folder with the topic lists"},
    "searches": {
        "help": "Parquet with the columns search_id, query_text, year_from and year_to"
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "a lake's root, or a folder with one <name>.parquet per data set"},
    "update_id": {
        "help": "a name for this update, such as the delivery week; the same name continues it"
    },
    "--glob": {"default": "*.tgz", "help": "which files are archives"},
    "--first": {"type": int, "help": "take only this many archives, in path order"},
    "--files": {
        "type": int,
        "help": "write this many even files instead of sizing them by their bytes",
    },
    "--batch": {"type": int, "help": "the most files to take at a time"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--build-id": {
        "default": "initial",
        "help": "the same id continues a build, a new one starts afresh",
    },
    "--stop-words": {
        "help": "Parquet with the columns lang and word, instead of Spark's own lists"
    },
    "--index": {"default": "patents", "help": "the name of the index"},
    "--sink": {
        "default": BULK_FILES,
        "help": "bulk files in the lake, or the format name of a connector",
    },
    "--nodes": {"default": "localhost", "help": "the connector's search nodes"},
    "--port": {"type": int, "default": 9200, "help": "their port"},
    "--wan-only": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "use only those nodes",
    },
    "--by-filename": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "publish one document per filename, with that as the id by which changes address it",
    },
    "--table": {
        "help": "publish this catalog table instead of the lake's qualified table"
    },
    "--table-format": {
        "choices": TABLE_FORMATS,
        "default": "parquet",
        "help": "the file format of the tables",
    },
    "--databases": {
        "nargs": 3,
        "default": [BRONZE, SILVER, GOLD],
        "help": "the names for bronze, silver and gold",
    },
    "--period": {
        "choices": list(PERIODS),
        "default": "year",
        "help": "how much time a partition of silver spans",
    },
    "--raw-data": {"help": "the catalog table to copy into bronze"},
    "--qualified-data": {"help": "the catalog table to copy into the qualified table"},
    "--output": {"help": "write the result to this new folder instead of showing it"},
    "--format": {
        "default": "parquet",
        "help": "the format of the output, such as json or, given its jar, delta",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}
_OUTPUT_OPTIONS = ("--output", "--format", "--rows")
_STREAMING_OPTIONS = ("--batch", "--interval")
_INDEX_OPTIONS = ("--index", "--sink", "--nodes", "--port", "--wan-only")

_CommandHandler = Callable[[SparkSession, Namespace], None]


class _Command(NamedTuple):
    run: _CommandHandler
    summary: str
    arguments: tuple[str, ...]


_COMMANDS: dict[str, _Command] = {}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _register_command(
    name: str, *arguments: str
) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS[name] = _Command(handler, _get_doc_summary(handler), arguments)
        return handler

    return register


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format)
    else:
        df.show(args.rows, truncate=80)


def _index(lake: Lake, args: Namespace) -> SearchIndex:
    return SearchIndex(
        args.index,
        args.sink,
        gold.get_default_index(lake).folder,
        args.nodes,
        args.port,
        args.wan_only,
    )


@_register_command("create", "lake", "--table-format", "--databases", "--period")
def _create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty lake with custom settings."""
    Lake.create(
        spark, args.lake, LakeSettings(args.table_format, *args.databases, args.period)
    )


@_register_command("adopt", "lake", "--raw-data", "--qualified-data")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy bronze and silver catalog tables created by another tool into the lake."""
    sources = {RAW_DATA: args.raw_data, QUALIFIED_DATA: args.qualified_data}
    upkeep.adopt_tables(
        Lake(spark, args.lake), {table: name for table, name in sources.items() if name}
    )


@_register_command("list", "landing", *_OUTPUT_OPTIONS)
def _list(spark: SparkSession, args: Namespace) -> None:
    """List the archives in a landing folder without opening them."""
    _output_result(
        describe_archives(
            list_files(spark, args.landing).withColumnRenamed("size", "length")
        ),
        args,
    )


@_register_command("reconcile", "landing", "lake", *_OUTPUT_OPTIONS)
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Report archives that are missing, partially loaded or duplicated in bronze."""
    report_df = reconcile(
        list_files(spark, args.landing), Lake(spark, args.lake).read(RAW_DATA)
    )
    _output_result(report_df.filter("status <> 'ok'"), args)


@_register_command("probe", "landing", "--glob", "--first", *_OUTPUT_OPTIONS)
def _probe(spark: SparkSession, args: Namespace) -> None:
    """Parse the archives in a landing folder without ingesting them."""
    _output_result(
        bronze.probe_archives(read_files(spark, args.landing, args.glob, args.first)),
        args,
    )


@_register_command(
    "build",
    "landing",
    "lake",
    "--glob",
    "--build-id",
    "--stop-words",
    "--by-filename",
    *_INDEX_OPTIONS,
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold from a landing folder, or resume an interrupted build."""
    stop_words_df = read_stop_words(spark, args.stop_words)
    sink_options = {
        "index": _index(Lake(spark, args.lake), args),
        "by_filename": args.by_filename,
    }
    build_lake(
        spark,
        args.landing,
        args.lake,
        stop_words_df,
        args.build_id,
        args.glob,
        **sink_options,
    )


@_register_command(
    "update", "landing", "lake", "update_id", "--glob", "--stop-words", *_INDEX_OPTIONS
)
def _update(spark: SparkSession, args: Namespace) -> None:
    """Update all layers of an existing lake with a new delivery."""
    lake = Lake(spark, args.lake)
    archives_df = read_files(spark, args.landing, args.glob)
    update_lake(
        lake,
        archives_df,
        read_stop_words(spark, args.stop_words),
        args.update_id,
        _index(lake, args),
    )


@_register_command("ingest", "landing", "lake", "--glob", "--first", "--files")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the archives in a landing folder to bronze."""
    bronze.ingest(
        Lake(spark, args.lake),
        read_files(spark, args.landing, args.glob, args.first),
        args.files,
    )


@_register_command("resume", "landing", "lake", "--glob")
def _resume(spark: SparkSession, args: Namespace) -> None:
    """Append only the archive members missing from bronze."""
    bronze.ingest_missing(
        Lake(spark, args.lake), read_files(spark, args.landing, args.glob)
    )


@_register_command("compact", "lake", "--files")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate bronze and compact it into evenly sized files."""
    bronze.compact(Lake(spark, args.lake), args.files)


@_register_command("rebalance", "lake", "--files")
def _rebalance(spark: SparkSession, args: Namespace) -> None:
    """Rewrite bronze into evenly sized files, keeping all rows."""
    bronze.rebalance(Lake(spark, args.lake), args.files)


def _make_lake_command(job: Callable[[Lake], None]) -> _Command:
    return _Command(
        lambda spark, args: job(Lake(spark, args.lake)),
        _get_doc_summary(job),
        ("lake",),
    )


def _make_word_command(job: Callable[[Lake, DataFrame], None]) -> _Command:
    def run(spark: SparkSession, args: Namespace) -> None:
        job(Lake(spark, args.lake), read_stop_words(spark, args.stop_words))

    return _Command(run, _get_doc_summary(job), ("lake", "--stop-words"))


_COMMANDS |= {
    "screen": _make_lake_command(silver.screen),
    "parse": _make_lake_command(silver.parse),
    "curate": _make_lake_command(silver.curate),
    "qualify": _make_lake_command(silver.qualify),
    "record-history": _make_lake_command(silver.record_history),
    "split-descriptions": _make_lake_command(silver.split_descriptions),
    "split-bibliography": _make_lake_command(silver.split_bibliography),
    "save-schema": _make_lake_command(silver.save_schema),
    "nest": _make_lake_command(silver.nest),
    "sketch-vocabulary": _make_lake_command(gold.sketch_vocabulary),
    "count-words": _make_word_command(gold.count_words),
    "index-words": _make_word_command(gold.build_inverted_index),
    "cluster": _make_word_command(gold.cluster_documents),
}


@_register_command("score-topics", "lists", "lake", "--stop-words")
def _score_topics(spark: SparkSession, args: Namespace) -> None:
    """Load the topic lists and compute topic scores for all qualified documents."""
    lake = Lake(spark, args.lake)
    topic_lines_df = read_topic_lists(spark, args.lists)
    stop_words_df = read_stop_words(spark, args.stop_words)
    topics.profile_lists(lake, topic_lines_df)
    topics.classify_documents(lake, topic_lines_df, stop_words_df)
    topics.suggest_additions(lake, topic_lines_df, stop_words_df)


@_register_command("publish", "lake", "--by-filename", "--table", *_INDEX_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the search index with the qualified documents."""
    lake = Lake(spark, args.lake)
    gold.publish_search_index(lake, _index(lake, args), args.by_filename, args.table)


@_register_command("merge", "lake", *_INDEX_OPTIONS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Sync bronze changes to the search index, then merge bronze into the qualified table."""
    lake = Lake(spark, args.lake)
    bronze_df = lake.read(RAW_DATA)
    gold.sync_search_index(lake, bronze_df, _index(lake, args))
    silver.merge(lake, bronze_df)


@_register_command("monitor", "landing", "lake", "--interval")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Track daily totals of incoming archives and late arrivals."""
    start_delivery_monitor(
        Lake(spark, args.lake), watch_listing(spark, args.landing), args.interval
    ).awaitTermination()


@_register_command("watch", "landing", "lake", "--glob", *_STREAMING_OPTIONS)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new archives into bronze, ingesting each one once."""
    start_ingest(
        Lake(spark, args.lake), args.landing, args.batch, args.interval, args.glob
    ).awaitTermination()


@_register_command("follow-qualified", "lake", *_STREAMING_OPTIONS)
def _stream_qualified(spark: SparkSession, args: Namespace) -> None:
    """Append to the qualified table as new bronze rows arrive."""
    start_qualify(Lake(spark, args.lake), args.batch, args.interval).awaitTermination()


@_register_command("follow-documents", "lake", *_STREAMING_OPTIONS)
def _stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming bronze rows into silver, keeping one current row per document."""
    start_upsert(Lake(spark, args.lake), args.batch, args.interval).awaitTermination()


@_register_command("follow-words", "lake", "--stop-words", *_STREAMING_OPTIONS)
def _stream_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Update running word counts as qualified documents arrive."""
    stop_words_df = read_stop_words(spark, args.stop_words)
    start_word_counts(
        Lake(spark, args.lake), stop_words_df, args.batch, args.interval
    ).awaitTermination()


@_register_command("follow-index", "lake", *_STREAMING_OPTIONS, *_INDEX_OPTIONS)
def _stream_to_index(spark: SparkSession, args: Namespace) -> None:
    """Stream new qualified documents to the search index."""
    lake = Lake(spark, args.lake)
    feed = ChangeFeed(spark, _index(lake, args), "stream")
    start_search_feed(lake, feed, args.batch, args.interval).awaitTermination()


@_register_command(
    "follow-searches", "searches", "lake", "--stop-words", *_STREAMING_OPTIONS
)
def _stream_search_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert when an incoming document matches a saved search."""
    searches_df = spark.read.parquet(args.searches)
    stop_words_df = read_stop_words(spark, args.stop_words)
    start_alerts(
        Lake(spark, args.lake), searches_df, stop_words_df, args.batch, args.interval
    ).awaitTermination()


@_register_command("sql", "lake", "statement", *_OUTPUT_OPTIONS)
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the lake's tables."""
    upkeep.register_tables(Lake(spark, args.lake))
    register_sql_functions(spark)
    _output_result(spark.sql(args.statement), args)


@_register_command("superseded", "lake")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of superseded table versions for cleanup by a retention policy."""
    for version in upkeep.list_superseded_versions(Lake(spark, args.lake)):
        print(version.path)


@_register_command("query", "name", "data", *_OUTPUT_OPTIONS)
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a lake or a folder of Parquet datasets."""
    _output_result(named_queries()[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grantlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, summary, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("grantlake").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.run(spark, args)
    except LakeError as error:
        raise SystemExit(f"grantlake: {error}") from error
    finally:
        release_scratch(spark)
