"""Full-text search over qualified documents: search documents, an inverted index and saved searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.ordering import assign_ordered_ids
from grantlake.core.partitioning import skew_join
from grantlake.core.ranking import top_k_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.keys import rounded_score_desc
from grantlake.functions.text import english_abstract, english_paragraphs, words
from grantlake.operators.corpus import term_frequencies
from grantlake.operators.words import drop_english_stop_words, explode_words

_WITHIN_YEARS = """(year_from IS NULL OR publication_year >= year_from)
    AND (year_to IS NULL OR publication_year <= year_to)"""


def search_documents(qualified: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the search fields from each qualified row."""
    return qualified.select(
        *passthrough_cols,
        english_abstract().alias("abstract"),
        "title",
        "publication_year"
    )


def _build_posting_lists(
    qualified: DataFrame, stop_words: DataFrame, section_bits: int
) -> DataFrame:
    """Materialize sorted ``postings`` and their count ``n`` per word and ``section`` (a contiguous filename range)."""
    doc_ids = assign_ordered_ids(qualified.select("filename"), "number")
    sections = doc_ids.select(
        "filename", F.shiftright("number", section_bits).alias("section")
    )
    postings = F.transform(
        "run", lambda posting: F.concat_ws(":", posting["filename"], posting["tf"])
    )
    return materialize(
        term_frequencies(qualified, stop_words)
        .join(sections, "filename")
        .groupBy("word", "section")
        .agg(F.sort_array(F.collect_list(F.struct("filename", "tf"))).alias("run"))
        .select("word", "section", F.size("run").alias("n"), postings.alias("postings"))
    )


def inverted_index(
    qualified: DataFrame,
    stop_words: DataFrame,
    block_size: int = 1000,
    section_bits: int = 13,
) -> DataFrame:
    """Build each word's posting list of ``filename:tf`` entries, sorted by filename and split into fixed-size blocks.

    A frequent word has too many postings for one task, so postings are sorted within sections of at most
    ``2 ** section_bits`` filenames. Block boundaries are then computed from the per-section counts alone.
    """
    posting_lists = _build_posting_lists(qualified, stop_words, section_bits)
    word_window = Window.partitionBy("word").orderBy("section")
    offsets = posting_lists.select(
        "word",
        "section",
        (F.sum("n").over(word_window) - F.col("n")).alias("offset"),
        F.sum("n")
        .over(
            word_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("df"),
    )
    offset = F.col("offset")
    block_numbers = F.sequence(
        F.floor(offset / block_size), F.floor((offset + F.col("n") - 1) / block_size)
    )
    block_start = F.col("block_no") * block_size - offset
    slice_start = F.greatest(block_start, F.lit(0))
    return (
        posting_lists.join(offsets, ["word", "section"])
        .withColumn("block_no", F.explode(block_numbers))
        .withColumn(
            "piece",
            F.slice(
                "postings", slice_start + 1, block_start + block_size - slice_start
            ),
        )
        .groupBy("word", F.col("block_no").cast("int").alias("block_no"))
        .agg(
            F.sum(F.size("piece")).cast("int").alias("n_docs"),
            F.max("df").alias("df"),
            F.expr(
                "listagg(array_join(piece, ','), ',') WITHIN GROUP (ORDER BY section)"
            ).alias("postings"),
        )
    )


def search_terms(searches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per search and distinct query term (``word``), with the search's ID and year bounds."""
    return drop_english_stop_words(
        explode_words(searches, "query_text"), stop_words
    ).distinct()


def ranked_hits(
    qualified: DataFrame,
    searches: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each search's top ``k`` documents by BM25, among those in its year range that contain any query term."""
    query_terms = search_terms(searches, stop_words)
    # Words that appear in no query only contribute to the document length.
    term_counts = materialize(
        term_frequencies(
            qualified, stop_words, wanted=query_terms.select("word").distinct()
        )
    )
    doc_stats = materialize(
        union_all([qualified.select("filename", "publication_year"), term_counts])
        .groupBy("filename")
        .agg(
            F.max("publication_year").alias("publication_year"),
            F.zeroifnull(F.sum("tf")).alias("length"),
        )
    )
    n_documents, avg_doc_length = doc_stats.agg(
        F.count("*"), F.zeroifnull(F.avg("length"))
    ).first()

    postings = term_counts.filter("word IS NOT NULL")
    tf = F.col("tf")
    doc_freq = F.col("df")
    idf = F.ln(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_saturation = tf / (tf + k1 * (1 - b + b * F.col("length") / avg_doc_length))
    term_stats = materialize(
        query_terms.join(postings.groupBy("word").agg(F.count("*").alias("df")), "word")
    )
    scores = (
        skew_join(postings, term_stats, "word")
        .join(doc_stats, "filename")
        .filter(_WITHIN_YEARS)
        .groupBy("search_id", "filename")
        .agg(F.sum(idf * tf_saturation).alias("score"))
    )
    ranked = top_k_per_group(
        scores, ["search_id"], [rounded_score_desc("score"), "filename"], k
    )
    return ranked.select("search_id", "rank", "filename", "score")


def _row_words(qualified: DataFrame) -> DataFrame:
    """Explode each row's English text into distinct words. The ``wording`` hash distinguishes a document's rows."""
    return (
        qualified.withColumn("text", F.concat_ws(" ", "title", english_paragraphs()))
        .withColumn("wording", F.sha2("text", 256))
        .select(
            "filename",
            "publication_year",
            "wording",
            F.explode(F.array_distinct(words("text"))).alias("word"),
        )
    )


def matching_rows(
    qualified: DataFrame, searches: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``search_id``, ``filename`` and ``publication_year`` where a single row contains all query terms.

    Rows are joined to searches on ``word``, and match if the number of shared terms equals the query's term count.
    """
    n_terms = F.count("*").over(Window.partitionBy("search_id"))
    return (
        skew_join(
            _row_words(qualified),
            search_terms(searches, stop_words).withColumn("n_terms", n_terms),
            "word",
        )
        .filter(_WITHIN_YEARS)
        .groupBy("search_id", "filename", "publication_year", "wording", "n_terms")
        .agg(F.size(F.collect_set("word")).alias("n_found"))
        .filter("n_found = n_terms")
        .select("search_id", "filename", "publication_year")
    )


def year_facets(
    qualified: DataFrame, searches: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count the documents that match each search per publication year."""
    matches = matching_rows(qualified, searches, stop_words)
    return matches.groupBy("search_id", "publication_year").agg(
        F.count_distinct("filename").alias("n_docs")
    )


def diagnose_searches(
    qualified: DataFrame, searches: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count each search's query terms and matching documents, with a ``status`` that explains empty results."""
    query_terms = search_terms(searches, stop_words)
    term_occurrences = skew_join(
        _row_words(qualified), query_terms.select("word"), "word", "left_semi"
    )
    known_terms = term_occurrences.select("word", F.lit(True).alias("is_known"))
    query_stats = (
        query_terms.join(known_terms.distinct(), "word", "left")
        .groupBy("search_id")
        .agg(
            F.count("*").alias("n_words"),
            F.count_if(F.isnull("is_known")).alias("n_unknown_words"),
        )
    )
    matches = matching_rows(qualified, searches, stop_words)
    status = (
        F.when(F.col("n_docs") > 0, "ok")
        .when(F.col("n_words") == 0, "no_words")
        .when(F.col("year_from") > F.col("year_to"), "reversed_years")
        .when(F.col("n_unknown_words") > 0, "unknown_word")
        .otherwise("too_narrow")
    )
    count_cols = ["n_words", "n_unknown_words", "n_docs"]
    return (
        searches.join(query_stats, "search_id", "left")
        .join(
            matches.groupBy("search_id").agg(
                F.count_distinct("filename").alias("n_docs")
            ),
            "search_id",
            "left",
        )
        .fillna(0, count_cols)
        .select("search_id", *count_cols, status.alias("status"))
    )
