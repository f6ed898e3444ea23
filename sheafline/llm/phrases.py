"""Exact whole-word phrase matching on text normalized by ``CaseFolder``."""

import re
from collections.abc import Iterable

import ahocorasick

# Scripts that are written without spaces: Han, and Thai, Lao, Burmese, Khmer and kana.
_HAN = "㐀-鿿豈-﫿\U00020000-\U0003ffff"
_PHONETIC_SCRIPTS = "฀-໿က-႟ក-៿぀-ヿｦ-ﾟ"
_UNSPACED = re.compile(f"[{_HAN}{_PHONETIC_SCRIPTS}]")
_SPACED_WORD = f"[^\0{_HAN}{_PHONETIC_SCRIPTS}]+"
_UNIT = re.compile(f"{_UNSPACED.pattern}|{_SPACED_WORD}")
_WORD = re.compile(f"[{_HAN}]{{1,2}}|[{_PHONETIC_SCRIPTS}]{{1,5}}|{_SPACED_WORD}")


class PhraseIndex:
    """Aho-Corasick index of non-empty phrases. In unspaced scripts, a word may end at any character."""

    def __init__(self, phrases: Iterable[str]):
        phrases_by_key: dict[str, list[str]] = {}
        for phrase in phrases:
            phrases_by_key.setdefault(_mark_word_boundaries(phrase), []).append(phrase)
        self._automaton = ahocorasick.Automaton()
        for key, variants in phrases_by_key.items():
            self._automaton.add_word(key, (len(key) - 1, variants))
        self._automaton.make_automaton()

    def hits(self, text: str) -> list[tuple[int, int, str]]:
        """Return all ``(start, end, phrase)`` matches sorted by end. Adjacent ones share a boundary."""
        if not self._automaton:
            return []
        matches = self._automaton.iter(_mark_word_boundaries(text))
        return [
            (end - length, end, phrase)
            for end, (length, variants) in matches
            for phrase in variants
        ]


def count_words(phrase: str) -> int:
    """Count words, estimating from the typical word length for scripts without spaces."""
    return len(_WORD.findall(phrase))


def _mark_word_boundaries(text: str) -> str:
    """Return the text with a NUL character at every possible word boundary."""
    if _UNSPACED.search(text):
        text = "\0".join(_UNIT.findall(text))
    return f"\0{text}\0"
