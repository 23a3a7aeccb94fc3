r"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

The splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on neighbouring characters, so a whole batch is split with a few vectorized operations.
"""

import sys

import numpy as np
import regex

OTHER, LETTER, NUMBER, BLANK = range(4)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and digits added after Unicode 16. The tokenizers library still classifies them as symbols.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
""".split()


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), OTHER, dtype=np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for hex_range in NEWER_CHARACTERS:
        first, _, last = hex_range.partition("-")
        classes[int(first, 16) : int(last or first, 16) + 1] = OTHER
    return classes


def mark_word_starts(
    data: bytes, text_starts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word, given concatenated UTF-8 texts and their start offsets."""
    mask = np.zeros(len(data) + 1, dtype=bool)
    mask[text_starts] = True
    char_offsets = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)

    # Pad with three characters, each treated as a separate text, so that lookaheads need no bounds checks.
    code_points = np.frombuffer(
        (data.decode() + "\0\0\0").encode("utf-32-le"), dtype="<u4"
    )
    is_text_start = np.append(mask[char_offsets], [True] * 3)
    char_classes = classes.take(code_points)
    is_whitespace = char_classes == BLANK

    is_word_start = is_text_start.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    mask[char_offsets] = is_word_start[:-3]
    return mask[:-1]
