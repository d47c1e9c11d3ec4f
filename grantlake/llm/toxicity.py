"""Document- and sentence-level toxicity classification, trained on document-level labels.

This is multiple-instance learning: a document is toxic if any of its sentences is, so sentence probabilities are
combined by noisy-or and trained against the document label (see ``noisy_or``). The model is fitted on a bounded
sample. It has a fixed size and is broadcast, so every document is scored in full without a shuffle.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.core.scratch import scratch_space
from grantlake.llm.arrays import split_batch
from grantlake.llm.frames import (
    document_key,
    share,
    store,
    valid_utf8_text,
    text_or_empty,
    with_struct_fields,
)
from grantlake.llm.noisy_or import SENTENCE_ENDS, NoisyOrModel, fit_noisy_or

_SENTENCES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "score": pa.float64()})
)
_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "offending_sentences": _SENTENCES_TYPE}
)
_SENTENCE_END = re.compile(f"[{SENTENCE_ENDS}]")
_TOXICITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _get_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct labelled text, with ``text_hash``, one ``doc_id``, ``n_bytes`` and ``toxic``."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    return (
        docs.select(*document_key(), F.octet_length(text_or_empty()).alias("n_bytes"))
        .join(doc_labels, "doc_id")
        .groupBy("text_hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _sample_balanced(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[int, int, bool, float]]:
    """Sample up to half the budget from each class. Return ``doc_id``, ``text_hash``, label and sample weight."""
    sample_rows = []
    for toxic, n_examples in sorted(examples.groupBy("toxic").count().collect()):
        selected, remaining_bytes = [], max_bytes // 2
        for row in (
            examples.where(F.col("toxic") == toxic)
            .orderBy("text_hash")
            .take(max_examples // 2)
        ):
            if row.n_bytes <= remaining_bytes:
                selected.append(row)
                remaining_bytes -= row.n_bytes
        sample_rows += [
            (row.doc_id, row.text_hash, toxic, n_examples / len(selected))
            for row in selected
        ]
    return sample_rows


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 24 << 20,
) -> NoisyOrModel:
    """Fit the model to ``labels`` (``doc_id``, ``toxic``) on a bounded sample of untruncated texts.

    The sample holds at most ``max_examples`` texts and ``max_bytes`` in total. It is selected by text hash and
    reweighted to the original class distribution. Texts are deduplicated, and conflicting labels resolve to toxic.
    Null labels and IDs are ignored. If no toxic example contains words, the model scores every text 0.
    """
    spark = docs.sparkSession
    with scratch_space(spark, "toxicity") as scratch_dir:
        sample_rows = _sample_balanced(
            store(_get_labelled_examples(docs, labels), scratch_dir),
            max_examples,
            max_bytes,
        )
    sample = spark.createDataFrame(
        sample_rows, "doc_id long, text_hash long, toxic boolean, importance double"
    )
    texts = docs.select(*document_key(), "text").join(
        F.broadcast(sample), ["doc_id", "text_hash"]
    )
    table = (
        texts.dropDuplicates(["text_hash"])
        .withColumn("text", valid_utf8_text())
        .toArrow()
        .sort_by("text_hash")
    )
    weights = table["importance"].to_numpy()
    relative_weights = weights / weights.min(initial=np.inf)
    return fit_noisy_or(
        table["text"].combine_chunks(), table["toxic"].to_numpy(), relative_weights
    )


def _score_texts(texts: pa.Array, model: NoisyOrModel) -> pa.Array:
    sentences, hazards = model.sentence_hazards(texts)
    scores = -np.expm1(
        -np.bincount(sentences.text, hazards, len(texts)).astype(np.float64)
    )
    offending: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(scores >= _TOXICITY_THRESHOLD):
        text = texts[row].as_py()
        bounds = [0, *(end.end() for end in _SENTENCE_END.finditer(text)), len(text)]
        doc_slice = slice(*np.searchsorted(sentences.text, [row, row + 1]))
        probs = -np.expm1(-hazards[doc_slice])
        flagged = probs >= _TOXICITY_THRESHOLD
        flagged[probs.argmax()] = True
        offending[row] = [
            (bounds[n], bounds[n + 1], p)
            for n, p in zip(sentences.number[doc_slice][flagged], probs[flagged])
        ]
    return pa.StructArray.from_arrays(
        [scores, pa.array(offending, _SENTENCES_TYPE)], fields=list(_RESULT_TYPE)
    )


def score_toxicity(docs: DataFrame, model: NoisyOrModel) -> DataFrame:
    """Add ``score``, ``is_toxic`` (score of at least 0.5) and ``offending_sentences`` columns.

    For a toxic text, ``offending_sentences`` lists the highest-scoring sentence and any others scoring at least
    0.5, each with its ``score`` and half-open code point range. Scores depend only on the text, and texts without
    words, including null or empty ones, score 0. Other columns are preserved, and empty input returns an empty result.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(chunk, broadcast_model.value) for chunk in split_batch(texts)]
        )

    scored = with_struct_fields(docs, score(valid_utf8_text()))
    return scored.withColumn("is_toxic", F.col("score") >= _TOXICITY_THRESHOLD)
