"""Document quality rules and host-level filtering.

If most of a host's documents fail the rules, all of its documents are rejected, including those that pass. Raw
failure rates could reject a host for a single bad page, so they are shrunk towards the corpus mean using a beta
prior estimated from all hosts (empirical Bayes). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.partitioning import KeySkew
from grantlake.llm.frames import let, index_range, store, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3
# Clamp the prior's effective sample size to between one and a million documents, regardless of between-host variance.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. The first two are base rules, which reject a document regardless of its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return each base rule's failure condition on the metric columns."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * F.col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition on the metric columns."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram hashes in ``windows``. Sorting makes duplicates adjacent."""

    def count_covered_words(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(ordered, i - 1)["hash"]) | (
                window["hash"] == F.get(ordered, i + 1)["hash"]
            )

        starts = F.filter(ordered, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda i: F.sequence(i, i + _REPEAT_NGRAM_SIZE - 1)
                    )
                )
            )
        )

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed_windows), count_covered_words)
    )


def _compute_word_metrics(words: Column) -> Column:
    windows = F.transform(
        index_range(F.size(words) - _REPEAT_NGRAM_SIZE + 1),
        lambda start: F.xxhash64(
            *(words[start + i] for i in range(_REPEAT_NGRAM_SIZE))
        ),
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        let(windows, _count_repeated_ngram_words).alias("n_repeat_words"),
    )


def _compute_line_metrics(lines: Column) -> Column:
    n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def compute_document_metrics(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, quality metrics, ``failed_rules`` and ``base_failed``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, and ``n_repeat_words`` counts
    words in any trigram that occurs more than once in the text. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. All metrics are 0 for null or empty text.
    """
    text = text_or_empty()
    metrics = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        let(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _compute_word_metrics
        ).alias("words"),
        let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
            _compute_line_metrics,
        ).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    ).select("doc_id", "host", "words.*", "lines.*", "n_symbols")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.failures().items())
        )
    )
    return metrics.select(
        "doc_id", "host", *(F.col(name).cast("long") for name in metric_cols)
    ).withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": F.greatest(*rules.base_failures().values()),
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the beta distribution of the hosts' true failure rates from their ``n_docs`` and ``n_failed``.

    Uses the beta-binomial method of moments: variance beyond sampling noise is attributed to differences between
    hosts. If there is no excess variance, the prior has the maximum allowed strength.
    """
    n_hosts, n_docs, n_failed, squared_rates, squared_sizes = hosts.agg(
        F.count("*"),
        F.sum("n_docs"),
        F.sum("n_failed"),
        F.sum(F.pow("n_failed", 2) / F.col("n_docs")),
        F.sum(F.pow("n_docs", 2)),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    bernoulli_variance = mean * (1 - mean)
    excess = squared_rates - n_docs * mean**2 - bernoulli_variance * (n_hosts - 1)
    max_excess = bernoulli_variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    strength = max_excess / excess - 1 if min(excess, max_excess) > 0 else max_strength
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's ``n_docs``, ``n_failed`` (any rule), smoothed ``host_failure_rate`` and ``host_rejected``."""
    hosts = store(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = F.round((F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta), 9)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return :func:`compute_document_metrics` output plus ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept unless it fails a base rule or its host is rejected. If the host is null, the rate is null and
    only the base rules apply. Null and empty texts fail as too short. Every row is counted and returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    metrics = store(compute_document_metrics(docs, host, rules))
    host_results = evaluate_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = (
        KeySkew(metrics, "host")
        .join(metrics, host_results, "left")
        .fillna({"host_rejected": False})
    )
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
