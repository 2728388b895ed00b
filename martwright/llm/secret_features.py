"""Tokenisation and feature extraction for the secret tagger.

A token is a run of letters, digits and underscores, or a run of a single other symbol. Features
are 64-bit codes. Token features are computed once per distinct token in each batch of texts.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import to_binary_array, flatten_bytes, hash_sequences

# Relative positions used to classify a token: wide enough to see the name in ``"name": "value"``.
CONTEXT_WINDOW = range(-4, 3)
_PADDING = max(-CONTEXT_WINDOW[0], CONTEXT_WINDOW[-1])

GLUED, SPACE, LINE_END = range(3)

_BLANK, _WORD = 0, 1
_LENGTH_BIN_EDGES = [1, 2, 4, 6, 9, 13, 17, 20, 24, 32, 41, 65]


def _build_byte_table(default: np.ndarray, overrides: dict[str, int]) -> np.ndarray:
    table = default.astype(np.uint8)
    for characters, value in overrides.items():
        table[list(characters.encode("latin-1"))] = value
    return table


_NON_ASCII_CHARS = "".join(map(chr, range(0x80, 0x100)))
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_BYTE_CLASSES = _build_byte_table(
    np.arange(256),
    {
        _BLANK_CHARS: _BLANK,
        f"{string.ascii_letters}{string.digits}_{_NON_ASCII_CHARS}": _WORD,
    },
)
_ALPHABETS = _build_byte_table(
    np.zeros(256),
    {
        string.digits: 1,
        string.ascii_lowercase[:6]: 2,
        string.ascii_lowercase[6:]: 4,
        string.ascii_uppercase: 8,
        string.punctuation: 16,
        _NON_ASCII_CHARS: 32,
    },
)
_CASES = _build_byte_table(
    np.zeros(256),
    {string.digits: 1, string.ascii_lowercase: 2, string.ascii_uppercase: 3},
)
_IS_SYNTAX = _build_byte_table(np.zeros(256), {"=:;\"'{}()[]<>/": 1})


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts, padded before each text and at the end."""

    types: (
        np.ndarray
    )  # each token's row index in ``features``; the last row is for padding
    features: (
        np.ndarray
    )  # three shape features, then the word, its prefix and its suffix
    file_features: np.ndarray  # one row per text
    bounds: np.ndarray  # token offsets of each text, including padding
    starts: np.ndarray  # byte offset of each token from the start of the first text
    type_lengths: np.ndarray  # length in bytes; 0 for padding and leading whitespace
    type_gaps: np.ndarray  # trailing separator: GLUED (none), SPACE or LINE_END


def tokenise(texts: pa.Array) -> TokenBatch:
    data, byte_offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) & (
        byte_classes[1:] != _BLANK
    )
    is_boundary[byte_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    # Encode each token with its trailing whitespace, which contributes to its shape features.
    encoded = to_binary_array(data, split_offsets).dictionary_encode()
    types = encoded.indices.to_numpy()
    text_offsets = np.searchsorted(split_offsets, byte_offsets)
    features, lengths, gaps, categories = _extract_token_features(encoded.dictionary)

    pad_positions = np.repeat(text_offsets, _PADDING)
    padded_offsets = text_offsets + _PADDING * np.arange(len(text_offsets))
    padded_offsets[-1] += _PADDING
    return TokenBatch(
        np.insert(types, pad_positions, len(features)).astype(np.int64),
        np.vstack([features, np.zeros(features.shape[1], np.uint64)]),
        _extract_file_features(texts, categories[types], text_offsets),
        padded_offsets,
        np.insert(split_offsets[:-1], pad_positions, 0),
        np.append(lengths, 0),
        np.append(gaps, SPACE),
    )


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each distinct token's features, length, trailing separator and category.

    The category is 1 for syntax characters, 2 for random-looking tokens and 0 otherwise.
    """
    data, offsets = flatten_bytes(tokens)
    starts, cases = offsets[:-1], _CASES.take(data)
    lengths = np.add.reduceat(data > ord(" "), starts, dtype=np.int64)
    is_transition = np.zeros(len(data), bool)
    is_transition[1:] = (cases[1:] != cases[:-1]) & (cases[1:] > 0) & (cases[:-1] > 0)
    is_transition[starts] = False
    transition_bins = np.digitize(
        np.add.reduceat(is_transition, starts, dtype=np.int64), [1, 2, 4, 8]
    )
    alphabet_masks = np.bitwise_or.reduceat(_ALPHABETS.take(data), starts)
    length_bins = np.digitize(lengths, _LENGTH_BIN_EDGES)
    last_bytes = data[offsets[1:] - 1]
    gaps = np.select(
        [last_bytes == ord("\n"), last_bytes <= ord(" ")], [LINE_END, SPACE], GLUED
    )

    lowercased = np.where(cases == 3, data | 0x20, data)
    suffixes = _pack_bytes(
        lowercased, starts + np.maximum(lengths - 4, 0), np.minimum(lengths, 4)
    )
    features = _hash_features(
        [alphabet_masks, length_bins],
        [alphabet_masks, transition_bins],
        [_BYTE_CLASSES[data[starts]], gaps],
        [_pack_bytes(lowercased, starts, np.minimum(lengths, 7)), suffixes, lengths],
        [_pack_bytes(data, starts, np.minimum(lengths, 4))],
        [suffixes],
    )
    return (
        features,
        lengths,
        gaps,
        np.where(transition_bins > 3, np.uint8(2), _IS_SYNTAX[data[starts]]),
    )


def _extract_file_features(
    texts: pa.Array, categories: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag whether each text looks like code or config, a checksum list, or a private key file."""
    token_counts = np.maximum(np.diff(offsets), 1)
    syntax_counts, random_counts = (
        np.diff(np.searchsorted(np.flatnonzero(categories == c), offsets))
        for c in (1, 2)
    )
    has_private_key = pc.match_substring_regex(texts, "PRIVATE KEY-----").to_numpy(
        zero_copy_only=False
    )
    flags = [
        syntax_counts / token_counts > 0.2,
        (random_counts > 4) & (random_counts / token_counts > 0.1),
        has_private_key,
    ]
    return np.column_stack([2 * i + flag for i, flag in enumerate(flags)])


def _pack_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to seven bytes from each start offset into one integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return uint64_windows[starts] & ((1 << 8 * lengths) - 1).astype(np.uint64)


def _hash_features(*features: list[np.ndarray]) -> np.ndarray:
    feature_ids = np.arange(len(features))[:, None]
    return np.column_stack(
        [
            hash_sequences([feature_id, *parts])
            for feature_id, parts in zip(feature_ids, features)
        ]
    )
