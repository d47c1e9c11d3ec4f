"""Tests for reading archives, standalone XML files and lists from disk. All corrupt data is synthetic."""

import bz2
import hashlib
import io
import lzma
import random
import tarfile
import zlib

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from grantlake.sources.stop_words import read_stop_words
from grantlake.sources.topic_lists import read_topic_lists
from tests.support.builders import tar
from tests.support.compare import assert_same_rows

MEMBERS = st.lists(
    st.tuples(st.text("abü. ", min_size=1, max_size=150), st.binary(max_size=1500)),
    max_size=6,
)
COMPRESSIONS = st.sampled_from(["", "gz", "bz2", "xz"])


def _compress_with_corrupt_tail(data: bytes, compression: str) -> bytes:
    """Compress the data into an unterminated stream and append an invalid block."""
    if compression == "gz":
        compressor = zlib.compressobj(wbits=31)
        valid_prefix = compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)
    elif compression == "bz2":
        valid_prefix = bz2.compress(data)[:-9]
    else:
        valid_prefix = lzma.compress(data)[:-24]
    return valid_prefix + b"\xff" * 200_000


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "week 1").mkdir()
    for name in ("a.tgz", "b 100%.tgz", "week 1/c.tgz"):
        (tmp_path / name).write_bytes(tar([(f"{name}.xml", "<x/>")]))
    (tmp_path / "a.tgz.md5").write_text("no archive")
    (tmp_path / "empty.tgz").touch()
    return str(tmp_path)


def test_read_topic_lists_keeps_blank_lines_and_uses_filename_as_list_name(
    spark, tmp_path
):
    (tmp_path / "heat + cold.positive.txt").write_bytes(b"a/1.xml\r\n\r\n b/2.xml")
    lines_df = read_topic_lists(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [("heat + cold.positive.txt", line) for line in ("a/1.xml", "", " b/2.xml")],
    )


def test_read_stop_words_defaults_to_spark_builtin_lists(spark):
    assert {("en", "the"), ("de", "und"), ("fr", "avec"), ("es", "para")} <= set(
        read_stop_words(spark).collect()
    )
