"""Byte-level BPE vocabulary loading and text pre-tokenization."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from straypoint.llm.arrays import build_binary_array, unpack_binary_array
from straypoint.llm.texts import code_points

DEFAULT_FILE = "byte_bpe_50k.json"
# English contraction suffixes. Each forms its own pre-token, including the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, BLANK = range(4)
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


class Vocabulary(NamedTuple):
    """A trained BPE vocabulary. Its size is bounded by its file, so it is safe to broadcast.

    Attributes:
        pieces: the token bytes, indexed by token id.
        byte_ids: the token id of each single byte.
        merges: (left id, right id, merged id) rows, ordered by rank.
        special_ids: the ids of special tokens, which always encode as a single token.
    """

    pieces: list[bytes]
    byte_ids: list[int]
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``.

        Raises:
            ValueError: if the file is not a plain byte-level BPE.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE without normaliser or affixes"
            )

        token_ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        pieces = {token_id: text for text, token_id in special_ids.items()}
        for token, token_id in token_ids.items():
            if token_id not in pieces:
                pieces[token_id] = token.translate(to_latin1).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            [token_ids[char] for char in alphabet],
            np.array(merges, np.int64).reshape(-1, 3),
            special_ids,
        )

    @classmethod
    def load_ranks(
        cls, path: str, special_ids: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Load a ``tiktoken`` rank file, with one Base64-encoded token and its id per line.

        The format stores neither special tokens nor pre-tokenization rules. The vocabulary must
        have been trained with the same rules as :func:`pre_tokenize`.

        Raises:
            ValueError: if a token is not the merge of two lower-ranked tokens.
        """
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        token_ids = {
            base64.b64decode(token): int(token_id) for token, token_id in lines
        }
        special_tokens = {
            text.encode(): token_id for text, token_id in (special_ids or {}).items()
        }
        pieces = {
            token_id: piece for piece, token_id in (token_ids | special_tokens).items()
        }
        merged_tokens = sorted(
            (token for token in token_ids if len(token) > 1), key=token_ids.get
        )
        merges = [
            (*_find_merge_pair(token, token_ids), token_ids[token])
            for token in merged_tokens
        ]
        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            [token_ids[bytes([byte])] for byte in range(256)],
            np.array(merges, np.int64).reshape(-1, 3),
            special_tokens,
        )


def _find_merge_pair(token: bytes, token_ids: Mapping[bytes, int]) -> list[int]:
    """Apply lower-ranked merges to a token and return the ids of the two remaining parts."""
    parts = [bytes([byte]) for byte in token]
    token_rank = token_ids[token]
    while len(parts) > 2:
        rank, pos = min(
            (token_ids.get(a + b, token_rank), pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        )
        if rank >= token_rank:
            raise ValueError(f"token {token_rank} is not the merge of two earlier ones")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [token_ids[part] for part in parts]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to U+0100 and up."""
    fallback_codepoints = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codepoints))
        for byte, is_visible in enumerate(visible)
    ]


class PreTokens(NamedTuple):
    """The dictionary-encoded pre-tokens of a batch of texts.

    Attributes:
        distinct: the unique pre-tokens, as bytes.
        codes: all pre-tokens in order, as indices into ``distinct``.
        offsets: the boundaries of each text in ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def pre_tokenize(texts: pa.Array, special_tokens: Collection[bytes]) -> PreTokens:
    """Split texts into special tokens, contractions and runs of one character class.

    A space is attached to the following run. Concatenating a text's pre-tokens reproduces the text.
    """
    codepoints, offsets = code_points(texts)
    special_spans = _find_specials(texts, offsets, special_tokens)
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True
    is_start = _token_start_mask(codepoints, is_boundary)
    for start, end in special_spans.tolist():
        is_start[start + 1 : end] = False

    data, _ = unpack_binary_array(texts)
    token_offsets = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    encoded = build_binary_array(
        data, byte_offsets.take(token_offsets)
    ).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, offsets),
    )


def _find_specials(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    longest_first = sorted(
        (text.decode() for text in special_tokens), key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(offsets.tolist(), texts.to_pylist())
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_characters(codepoints: np.ndarray) -> np.ndarray:
    """Classify code points with Arrow's tables, which use the same Unicode version as ``tokenizers``."""
    alphabet = np.union1d(np.arange(256), codepoints[codepoints > 255])
    characters = pa.array([chr(codepoint) for codepoint in alphabet.tolist()])
    class_masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        BLANK: pc.match_substring_regex(characters, WHITE_SPACE),
    }
    lookup = np.full(alphabet[-1] + 1, OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        lookup[alphabet[mask.to_numpy(zero_copy_only=False)]] = char_class
    return lookup.take(codepoints)


def _token_start_mask(codepoints: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token start positions. Pre-tokens never cross a boundary."""
    classes = _classify_characters(codepoints)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    whitespace_ends = np.flatnonzero(
        (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_boundary[1:-1]
    )
    is_start[whitespace_ends] = True
    is_start[whitespace_ends + 1] = codepoints[whitespace_ends] != ord(" ")

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(char)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
