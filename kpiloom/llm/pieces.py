"""Cutting texts into the pieces that byte-level BPE encodes on their own."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import tiktoken

SPACE, LETTER, DIGIT, SYMBOL = range(4)


def character_classes() -> np.ndarray:
    """White space, letter, digit or symbol for every code point.

    The tokenizer library is asked which characters it takes for letters, digits and white
    space, because other tables may follow an older or newer Unicode version.
    """
    classes = np.full(0x110000, SYMBOL, np.uint8)
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        matcher = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        for first in range(0, 0x110000, 0x8000):  # all at once would take some 150 MB
            block = "".join(chr(c) for c in range(first, first + 0x8000) if not 0xD800 <= c < 0xE000)
            matched = bytes(matcher.encode_ordinary(block)).decode()
            classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return classes


def split_pieces(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                 specials: Collection[bytes] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of some texts: runs of letters, digits or symbols, each with
    one blank before it, English contractions, and white space. ``specials`` are pieces too, and
    divide their text. ``data`` holds the texts' UTF-8 bytes, ``offsets`` where each begins."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[chars]
    code = lead.astype(np.int32)
    wide = np.flatnonzero(lead >= 0x80)
    if len(wide):
        at, first = chars[wide], lead[wide].astype(np.int32)
        byte = lambda k: data[np.minimum(at + k, len(data) - 1)].astype(np.int32) & 0x3F
        code[wide] = np.select([first < 0xE0, first < 0xF0], [(first & 0x1F) << 6 | byte(1), (first & 0xF) << 12 | byte(1) << 6 | byte(2)],
                               (first & 7) << 18 | byte(1) << 12 | byte(2) << 6 | byte(3))
    kind, n = classes[code], len(chars)
    opens = np.zeros(n + 1, bool)  # the text or special token begins here
    opens[np.searchsorted(chars, offsets)] = True
    marked = []
    raw = data.tobytes() if specials else b""
    for token in specials:
        at = -1
        while (at := raw.find(token, at + 1)) >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right"):
                marked.append((np.searchsorted(chars, at), np.searchsorted(chars, at + len(token))))
    for a, b in marked:
        opens[[a, b]] = True
    space, blank = kind == SPACE, lead == 0x20
    begins = opens[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    begins[:-1] |= space[:-1] & ~space[1:] & ~opens[1:n]
    begins[1:] &= opens[1:n] | space[1:] | ~blank[:-1]
    quotes = np.flatnonzero((lead == 0x27) & begins)
    if len(quotes):
        padded = np.concatenate([np.where(opens[:n], 0, lead), np.zeros(3, np.uint8)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        single = np.isin(one, list(b"stmd"))
        double = (two == ord("e")) & np.isin(one, list(b"rv")) | (one == ord("l")) & (two == ord("l"))
        begins[quotes[single | double] + 1] = False
        rest = np.concatenate([quotes[single] + 2, quotes[double] + 3])
        rest = rest[rest < n]
        begins[rest[kind[rest] == LETTER]] = True
    for a, b in marked:
        begins[a + 1:b] = False
    starts = chars[begins]
    return starts, np.append(starts[1:], len(data))[:len(starts)]
