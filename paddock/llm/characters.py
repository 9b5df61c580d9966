"""Characters that tokenizers treat by older Unicode tables than Python does.

Vocabularies were made, and texts are encoded, with the tables of the tokenizers
library: its classes of characters are those of Unicode 16, its composition of
characters that of Unicode 9. All ranges include their ends.
"""

from __future__ import annotations

import unicodedata

import regex

#: Letters and numbers since Unicode 17; tokenizers take them for neither.
LATE_LETTERS = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC),
    (0x208F, 0x208F), (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4),
    (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF),
    (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F),
    (0x12475, 0x1247F), (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3),
    (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128),
    (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6), (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81),
    (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5)]

#: Combining marks since Unicode 10; tokenizers neither reorder nor compose them.
LATE_MARKS = [
    (0x7FD, 0x7FD), (0x898, 0x89F), (0x8CA, 0x8D3), (0x9FE, 0x9FE), (0xC3C, 0xC3C),
    (0xD3B, 0xD3C), (0xEBA, 0xEBA), (0x1715, 0x1715), (0x1ABF, 0x1ACE), (0x1DF6, 0x1DFA),
    (0xA82C, 0xA82C), (0x10D24, 0x10D27), (0x10EAB, 0x10EAC), (0x10EFD, 0x10EFF),
    (0x10F46, 0x10F50), (0x10F82, 0x10F85), (0x11070, 0x11070), (0x1133B, 0x1133B),
    (0x1145E, 0x1145E), (0x11839, 0x1183A), (0x11930, 0x11930), (0x1193D, 0x1193E),
    (0x11943, 0x11943), (0x119E0, 0x119E0), (0x11A34, 0x11A34), (0x11A47, 0x11A47),
    (0x11A99, 0x11A99), (0x11D42, 0x11D42), (0x11D44, 0x11D45), (0x11D97, 0x11D97),
    (0x11F41, 0x11F42), (0x16FF0, 0x16FF1), (0x1E08F, 0x1E08F), (0x1E130, 0x1E136),
    (0x1E2AE, 0x1E2AE), (0x1E2EC, 0x1E2EF), (0x1E4EC, 0x1E4EF)]

#: Capitals since Unicode 16, and how far their small letters are from them.
LATE_CAPITALS = [
    (0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, -42343), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1),
    (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1), (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, -42561),
    (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27)]

_AS_SYMBOL = {i: "*" for first, last in LATE_LETTERS for i in range(first, last + 1)}
_SMALL = {i: i + step for first, last, step in LATE_CAPITALS for i in range(first, last + 1)}
_MARKS = [chr(i) for first, last in LATE_MARKS for i in range(first, last + 1)]
_MARK = regex.compile(f"([{''.join(_MARKS)}])")
_LETTERS = frozenset(map(chr, _AS_SYMBOL))
_CHANGED = frozenset([*_MARKS, *map(chr, _SMALL)])


def split_words(pattern: regex.Pattern, text: str) -> list[str]:
    """The matches of ``pattern``, late letters being neither letter nor number."""
    if _LETTERS.isdisjoint(text):
        return pattern.findall(text)
    return [text[m.start():m.end()] for m in pattern.finditer(text.translate(_AS_SYMBOL))]


def compose_and_lower(text: str) -> str:
    """Composed characters in lower case, each letter by itself: a capital
    sigma never becomes a final one."""
    if _CHANGED.isdisjoint(text):
        text = unicodedata.normalize("NFC", text)
    else:
        text = "".join(unicodedata.normalize("NFC", x) for x in _MARK.split(text)).translate(_SMALL)
    return text.replace("Σ", "σ").lower()
