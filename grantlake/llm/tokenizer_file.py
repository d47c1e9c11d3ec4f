"""Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file."""

import json
import re
import sys
from collections.abc import Callable
from functools import cache
from pathlib import Path

from tokenizers import Regex, pre_tokenizers

from grantlake.llm.bpe_transducer import Tokenizer

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@cache
def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build the pre-tokenizer with character classes from ``tokenizers``, as Python's Unicode version differs."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    # Process in blocks because the library has a high memory overhead per character.
    blocks = [
        characters[start : start + 0x8000]
        for start in range(0, len(characters), 0x8000)
    ]
    ranges = {}
    for name, char_class in _CHARACTER_CLASSES.items():
        class_filter = pre_tokenizers.Split(Regex(f"[^{char_class}]+"), "removed")
        ranges[name] = [
            (run[0], run[-1])
            for block in blocks
            for run, _ in class_filter.pre_tokenize_str(block)
        ]

    def compile_pattern(max_char: str) -> re.Pattern:
        classes = {
            name: "".join(
                f"{low}-{high}" for low, high in ranges[name] if low <= max_char
            )
            for name in ranges
        }
        return re.compile(_PRETOKENIZER_PATTERN.format(**classes))

    # Python checks ranges above U+FFFF one by one, so use a faster pattern for texts without such characters.
    bmp_re = compile_pattern("\uffff")
    full_re = compile_pattern(characters[-1])
    non_bmp_re = re.compile("[^\0-\uffff]")
    return lambda text: (full_re if non_bmp_re.search(text) else bmp_re).findall(text)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer, ignoring truncation and padding. The file is only needed on the submitting machine."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(non_printable_bytes)}

    def token_to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Tokenizer(
        {token_to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        {token["content"]: token["id"] for token in added_tokens},
        _build_pretokenizer(),
    )
