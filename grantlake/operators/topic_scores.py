"""Score every document against every topic, using the topic lists as training data.

The model is a Rocchio (nearest centroid) classifier on L2-normalized TF-IDF vectors. It has no hyperparameters,
and all topics are trained together in one join and one aggregation, regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.partitioning import skew_join
from grantlake.core.scratch import materialize
from grantlake.operators.corpus import document_count, term_frequencies
from grantlake.operators.topic_lists import list_entries, positive_entries, with_topic

# Unweighted sentinel word added to every document and topic, so the join keeps pairs that share no real word.
_EMPTY_WORD = ""
# Sigmoid slope that maps a topic's two centroids, at margins of +0.5 and -0.5, to scores of 0.95 and 0.05.
_SLOPE = 6
# Sentinel list name for the whole corpus. It cannot collide, because no positive list has an empty name.
_ALL_DOCUMENTS_KEY = ""


def is_held_out() -> Column:
    """Return whether ``filename`` is in the deterministic 25% test split."""
    return F.substring(F.sha2("filename", 256), 1, 1) < "4"


class _TfidfVectors:
    """TF-IDF document vectors, stored as three factors: ``tf`` per term, ``idf`` per word, ``norm`` per document.

    The factors are applied after each aggregation, so the large term table is written only once. The vocabulary
    and ``idf`` are fitted on the distinct filenames in ``learn_from``, or on all documents if it is omitted.
    """

    def __init__(
        self,
        qualified: DataFrame,
        stop_words: DataFrame,
        learn_from: DataFrame | None = None,
    ) -> None:
        self._terms = materialize(term_frequencies(qualified, stop_words)).withColumn(
            "tf", 1 + F.ln("tf")
        )
        train_terms = (
            self._terms
            if learn_from is None
            else self._terms.join(learn_from, "filename")
        )
        idf = F.ln(
            (document_count(qualified if learn_from is None else train_terms) + 1)
            / F.col("count")
        )
        self._words = materialize(
            train_terms.groupBy("word").count().select("word", idf.alias("idf"))
        )
        self.documents = materialize(
            union_all(
                [
                    qualified.select("filename"),
                    skew_join(self._terms, self._words, "word"),
                ]
            )
            .groupBy("filename")
            .agg(F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2))).alias("norm"))
        )

    def centroids(self, members: DataFrame, group_by: list[str]) -> DataFrame:
        """Return each word's ``idf`` and ``mean`` weight per group of ``members``, which must include ``norm``."""
        members_with_counts = skew_join(
            members, materialize(members.groupBy(*group_by).count()), group_by
        )
        return (
            self._terms.join(members_with_counts, "filename")
            .groupBy(*group_by, "word")
            .agg(F.sum(F.col("tf") / F.col("norm") / F.col("count")).alias("mean_tf"))
            .join(self._words, "word")
            .selectExpr(*group_by, "word", "idf", "mean_tf * idf AS mean")
        )

    def project(self, directions: DataFrame, topics: DataFrame) -> DataFrame:
        """Return every document's ``projection`` onto each topic's ``direction``; 0 if they share no word."""
        terms = union_all(
            [self._terms, self.documents.withColumn("word", F.lit(_EMPTY_WORD))]
        )
        weights = union_all([directions, topics.withColumn("word", F.lit(_EMPTY_WORD))])
        product = F.col("tf") * F.col("idf") * F.col("direction")
        return (
            skew_join(terms, weights, "word")
            .groupBy("topic", "filename")
            .agg(F.zeroifnull(F.sum(product) / F.max("norm")).alias("projection"))
        )


def classify(
    qualified: DataFrame, lines: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Score each document from 0 to 1 for each topic that has both positive and negative training examples.

    A score of 0.5 is midway between the positive and negative centroids. Files in both lists get a null
    ``label``. These and files marked ``is_test`` are excluded from training, including the vocabulary and IDF.
    """
    labels = materialize(
        with_topic(list_entries(lines))
        .filter("topic IS NOT NULL")
        .groupBy("topic", "filename")
        .agg(F.when(F.count("*") == 1, F.min("label")).alias("label"))
    )
    train_labels = labels.filter(F.isnotnull("label") & ~is_held_out())
    vectors = _TfidfVectors(
        qualified, stop_words, learn_from=train_labels.select("filename").distinct()
    )
    train_documents = materialize(train_labels.join(vectors.documents, "filename"))
    label_counts = train_documents.groupBy("topic").agg(
        F.count_distinct("label").alias("n_labels")
    )
    topics = materialize(label_counts.filter("n_labels = 2").select("topic"))

    mean = F.col("mean")
    direction = F.col("direction")
    directions = materialize(
        vectors.centroids(
            skew_join(train_documents, topics, "topic"), ["topic", "label"]
        )
        .groupBy("topic", "word", "idf")
        .agg(
            F.sum(F.when(F.col("label") == 1, mean).otherwise(-mean)).alias(
                "direction"
            ),
            F.sum(mean / 2).alias("midpoint"),
        )
    )
    margin_params = directions.groupBy("topic").agg(
        F.sum(direction * F.col("midpoint")).alias("boundary"),
        F.sum(direction * direction).alias("span"),
    )
    margin = F.zeroifnull(F.try_divide(F.col("projection") - F.col("boundary"), "span"))
    projections = vectors.project(directions, topics).join(
        labels, ["topic", "filename"], "left"
    )
    return (
        skew_join(projections, materialize(margin_params), "topic", "left")
        .withColumns(
            {"is_test": is_held_out(), "score": 1 / (1 + F.exp(-_SLOPE * margin))}
        )
        .select("topic", "filename", "label", "is_test", "score")
    )


def rank_by_similarity(
    qualified: DataFrame, lines: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Score each document by similarity to each positive list's centroid minus similarity to the corpus centroid.

    The ``role`` of a listed document is ``example`` or ``held_out``; the latter is scored as if ``unlisted``.
    """
    vectors = _TfidfVectors(qualified, stop_words)
    role = F.when(is_held_out(), "held_out").otherwise("example")
    entries = positive_entries(lines).select(
        F.col("list_name").alias("topic"), "filename", role.alias("role")
    )
    examples = materialize(
        entries.filter("role = 'example'")
        .drop("role")
        .join(vectors.documents, "filename")
    )

    members = examples.unionByName(
        vectors.documents.withColumn("topic", F.lit(_ALL_DOCUMENTS_KEY))
    )
    centroids = materialize(
        vectors.centroids(members, ["topic"]).withColumnRenamed("mean", "direction")
    )
    is_baseline = F.col("topic") == _ALL_DOCUMENTS_KEY
    baseline = F.max(F.when(is_baseline, F.col("projection"))).over(
        Window.partitionBy("filename")
    )
    return (
        vectors.project(centroids, materialize(members.select("topic").distinct()))
        .withColumn("score", F.col("projection") - baseline)
        .filter(~is_baseline)
        .join(entries, ["topic", "filename"], "left")
        .selectExpr(
            "topic AS list_name",
            "filename",
            "coalesce(role, 'unlisted') AS role",
            "score",
        )
    )
