"""Encode texts to token ids and decode them again, without a shuffle.

``token_ids`` is a binary of little-endian unsigned 32-bit integers; read it with ``numpy.frombuffer(ids, "<u4")``.
Texts are streamed through the transducer in chunks, so memory use beyond the row itself is independent of text
length, and tasks emit results in small batches. The size of the broadcast tokenizer scales with its vocabulary.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.arrays import split_batch
from grantlake.llm.bpe_transducer import StreamDecoder, StreamEncoder, Tokenizer
from grantlake.llm.frames import share, valid_utf8_text, with_struct_fields

# Characters when encoding, bytes when decoding. Must be a multiple of the 4-byte token id size.
_CHUNK_LENGTH = 1 << 16


def _feed_chunks(feed: Callable, value: str | bytes) -> Iterator:
    for start in range(0, len(value), _CHUNK_LENGTH):
        yield feed(
            value[start : start + _CHUNK_LENGTH], start + _CHUNK_LENGTH >= len(value)
        )


def _encode(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    feed = StreamEncoder(tokenizer).feed
    return pa.array(
        [b"".join(_feed_chunks(feed, text.as_py())) for text in texts], pa.binary()
    )


def _decode(token_ids: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    feed = StreamDecoder(tokenizer).feed
    return pa.array(
        ["".join(_feed_chunks(feed, ids.as_py())).encode() for ids in token_ids],
        pa.string(),
    )


def _count_tokens() -> Column:
    return (F.length("token_ids") / 4).cast("long")


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Special tokens in the text are recognised, but none are inserted.

    A null or empty text has no tokens. Each row is encoded independently and without truncation, regardless of its
    id. Other columns are preserved, and empty input returns an empty result.
    """
    broadcast = share(docs.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _encode(texts, broadcast.value)
            for batch in batches
            for texts in split_batch(batch)
        )

    return docs.withColumn(
        "token_ids", encode.asNondeterministic()(valid_utf8_text())
    ).withColumn("n_tokens", _count_tokens())


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast = share(df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode(token_ids, broadcast.value)
            for batch in batches
            for token_ids in split_batch(batch)
        )

    return df.withColumn(
        "decoded", decode.asNondeterministic()(F.coalesce("token_ids", F.lit(b"")))
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one UDF, for checking that encoding is lossless."""
    broadcast = share(docs.sparkSession, tokenizer)

    @F.arrow_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in (
            _encode(texts, broadcast.value)
            for batch in batches
            for texts in split_batch(batch)
        ):
            yield pa.StructArray.from_arrays(
                [token_ids, _decode(token_ids, broadcast.value)],
                ["token_ids", "decoded"],
            )

    return with_struct_fields(docs, encode_and_decode(valid_utf8_text())).withColumn(
        "n_tokens", _count_tokens()
    )
