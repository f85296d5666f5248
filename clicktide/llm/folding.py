"""Normalize text to a confusable skeleton so that obfuscated spellings of a word compare equal."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to the digits and the Cyrillic, Greek and small-capital letters that
# resemble it. The digit 1 can represent both i and l, so those two share a skeleton.
_HOMOGLYPHS = {
    "a": "4АаΑαᴀ",
    "b": "8ВвΒβʙ",
    "c": "Ссᴄ",
    "d": "ԁᴅ",
    "e": "3ЕеΕεᴇ",
    "g": "9ɡɢ",
    "h": "НнһΗʜ",
    "i": "1LlІіΙιıɪʟӏ",
    "j": "Јјᴊ",
    "k": "КкΚκᴋ",
    "m": "МмΜᴍ",
    "n": "Νηɴ",
    "o": "0ОоΟοᴏ",
    "p": "РрΡρᴘ",
    "r": "ʀ",
    "s": "5Ѕѕꜱ",
    "t": "7ТтΤτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak symbols. They are replaced only within a word, and not in a decorative run of symbols.
_SYMBOL_TO_LETTER = str.maketrans("@$!|", "asii")
_SYMBOLS_IN_WORD = re.compile(
    r"""[@$!|] (?:
          (?<=\w[!|]) [!|]? (?=\w)
        | (?<=\w[@$]) [@$]? (?![@$])
        | (?<=[@$]) (?<![@$]{2}) (?=\w)
    )""",
    re.VERBOSE,
)


class _SkeletonTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's skeleton."""

    _letter_of = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def __missing__(self, code_point: int) -> str | int:
        skeleton = "".join(
            map(self._plain, unicodedata.normalize("NFKD", chr(code_point)))
        )
        self[code_point] = ord(skeleton) if len(skeleton) == 1 else skeleton
        return self[code_point]

    def _plain(self, character: str) -> str:
        if character in self._letter_of:
            return self._letter_of[character]
        if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        return character.casefold() if character.isalnum() else " "


_SKELETON_TABLE = _SkeletonTable()


def fold_words(text: str) -> list[str]:
    """Split into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    substituted = _SYMBOLS_IN_WORD.sub(
        lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
    )
    return substituted.translate(_SKELETON_TABLE).split()
