"""Byte-level BPE as a streaming transducer, with memory use independent of text length.

Appending text can only change tokens within a bounded distance of the end, determined by the merge list (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers that many bytes and emits everything
before them. Token ids are packed as little-endian unsigned 32-bit integers, the layout training loaders memory-map.
"""

import codecs
import re
import struct
import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from grantlake.llm.arrays import flatten_texts

_NO_MERGE = sys.maxsize
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32
# A partial piece with more characters than this must be a run of one character class, not a contraction.
_MAX_BUFFERED_PIECE_LENGTH = 8


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes may be tokenised differently when more text is appended.

    A difference propagates left, by the length of ``left``, only when a merge ``(left, right)`` crosses its boundary
    in one of the two texts. Propagating further requires a later merge whose right side starts with ``left``.
    The lookahead is the longest such chain, computed by iterating over the merges in reverse.
    """
    lookahead_by_prefix: dict[bytes, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + lookahead_by_prefix.get(left, 0)
        for end in range(1, len(right) + 1):
            lookahead_by_prefix[right[:end]] = max(
                chain_length, lookahead_by_prefix.get(right[:end], 0)
            )
    return max(lookahead_by_prefix.values(), default=0)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _PieceCache(dict):
    """Cache of packed token ids by piece, populated on a miss and cleared when full."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class _MergeList:
    """Ranked BPE merges, applied to pieces of any length using a fixed-size sliding window."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token from earlier ones"
                )
            known_tokens.add(left + right)
        self.lookahead = compute_lookahead(merges)
        self._token_lengths = {token_id: len(token) for token, token_id in ids.items()}
        self._window = 2 * self.lookahead + max(self._token_lengths.values())
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [ids[left + right] for left, right in merges]

    def _merge(self, data: bytes) -> list[int]:
        """Apply merges to at most one window of bytes, in rank order and then left to right."""
        get_rank = self._ranks.get
        ids = [self._byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(rank)
            ids[pos] = merged_id = self._merged_ids[rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids

    def settle(self, partial_piece: bytes) -> tuple[bytes, bytes]:
        """Split a partial piece into ids that further input cannot change and at most one window of remaining bytes."""
        stable_ids, start = [], 0
        while len(partial_piece) - start > self._window:
            stable_end = start + self._window - self.lookahead
            for token_id in self._merge(partial_piece[start : start + self._window]):
                if start + self._token_lengths[token_id] > stable_end:
                    break
                stable_ids.append(token_id)
                start += self._token_lengths[token_id]
        return _pack_ids(stable_ids), partial_piece[start:]

    def finish(self, piece: bytes) -> bytes:
        """Return the packed ids of a complete piece, or of its final remainder."""
        stable_ids, remainder = self.settle(piece)
        return stable_ids + _pack_ids(self._merge(remainder))


class Tokenizer:
    """A BPE vocabulary with its merges, special tokens, and the pre-tokenizer that splits text into pieces."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[str, int],
        split: Callable[[str], list[str]],
    ) -> None:
        tokens = {token_id: token for token, token_id in ids.items()}
        tokens |= {token_id: text.encode() for text, token_id in special_ids.items()}
        self.token_bytes = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
        )
        self.merges = _MergeList(ids, merges)
        self.pieces = _PieceCache(self.merges.finish)
        self.split = split
        self.special_ids = dict(special_ids)
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
            or "(?!)"
        )


class StreamEncoder:
    """Incrementally encodes text to token ids. The output is independent of chunk boundaries."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._special_reach = max(map(len, tokenizer.special_ids), default=1) - 1
        self._held_text = ""
        self._begun_piece = b""

    @property
    def n_held(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._held_text) + len(self._begun_piece)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Return the ids that are now stable. After the ``final`` chunk, the encoder can be reused for another text."""
        text = self._held_text + chunk
        safe_end = len(text) if final else len(text) - self._special_reach
        ids, start = [], 0
        for match in self._tokenizer.special.finditer(text):
            if match.start() >= safe_end:
                break
            ids += self._feed_plain(text[start : match.start()], True), _pack_ids(
                [self._tokenizer.special_ids[match[0]]]
            )
            start = match.end()
        stop = max(start, safe_end)
        ids.append(self._feed_plain(text[start:stop], final))
        self._held_text += text[stop:]
        return b"".join(ids)

    def _feed_plain(self, text: str, final: bool) -> bytes:
        tokenizer = self._tokenizer
        pieces = tokenizer.split(text)
        partial_piece = self._held_text = ""
        if not final and pieces and len(pieces[-1]) > _MAX_BUFFERED_PIECE_LENGTH:
            # Buffering two characters is enough for the pre-tokenizer to resume the run.
            run = pieces.pop()
            partial_piece, self._held_text = run[:-2], run[-2:]
        elif not final:
            # The second-to-last piece can also still change: an apostrophe and "r" may become "'re".
            pieces, self._held_text = pieces[:-2], "".join(pieces[-2:])

        carryover_ids = b""
        if self._begun_piece and pieces:
            carryover_ids = tokenizer.merges.finish(
                self._begun_piece + pieces.pop(0).encode()
            )
            self._begun_piece = b""
        stable_ids, self._begun_piece = tokenizer.merges.settle(
            self._begun_piece + partial_piece.encode()
        )
        return (
            carryover_ids
            + b"".join(map(tokenizer.pieces.__getitem__, pieces))
            + stable_ids
        )


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._token_bytes = tokenizer.token_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, packed_ids: bytes, final: bool = False) -> str:
        """Return the fully decoded characters. Unknown ids are skipped, and invalid bytes become U+FFFD."""
        ids = np.frombuffer(packed_ids, "<u4")
        data, _ = flatten_texts(
            self._token_bytes.take(ids[ids < len(self._token_bytes)])
        )
        return self._utf8.decode(data.tobytes(), final)
