"""Normalization of obfuscated spellings, such as leetspeak and homoglyphs, used to evade word filters."""

import re
import unicodedata

# Maps each Latin letter to the digits and the Latin, Cyrillic and Greek letters that resemble it. "l" is normalized to
# "i" because "1" can represent either.
_HOMOGLYPHS = {
    "a": "4аАαΑɑ",
    "b": "8ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1lLıіІιΙӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[@$!]?\d{0,3}[^\W\d])")
_NUMBER = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?!\w)")
_COMBINING_MARKS = range(0x300, 0x370)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each code point's replacement on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        category = unicodedata.category(chr(codepoint))
        is_invisible = category == "Cf" or codepoint in _COMBINING_MARKS
        self[codepoint] = (
            ""
            if is_invisible
            else chr(codepoint).lower()[0] if category[0] in "LMN" else " "
        )
        if self[codepoint] not in ("", " ", chr(codepoint)):
            self[codepoint] = self[ord(self[codepoint])]
        return self[codepoint]


_TRANSLATION_TABLE = _LazyTranslationTable(
    {ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
)


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs to Latin: ``1D!0T`` and ``ｉｄｉｏｔ`` become ``idiot``.

    Invisible characters and standalone numbers are dropped, and punctuation is a word boundary. Accented letters are
    preserved because they distinguish words in many languages.
    """
    text = _SYMBOL_IN_WORD.sub(
        lambda match: _SYMBOLS[match[0]], unicodedata.normalize("NFKC", text)
    )
    return _NUMBER.sub(" ", text).translate(_TRANSLATION_TABLE).split()


def fold(text: str) -> str:
    """Return the normalized words of a text, joined by single spaces."""
    return " ".join(normalize_words(text))
