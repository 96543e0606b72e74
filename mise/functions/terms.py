"""Finding whole-word terms in text: all terms in one pass, however many there are and however long."""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick

WORD = re.compile(r"(?:[^\W_]|')+")


def plain(text: str) -> str:
    """Lower-cased words of letters, digits and apostrophes, with a space before and after each."""
    return f" {' '.join(WORD.findall(text.lower()))} "


class TermSearch:
    """An automaton of terms, each with a value of its own; terms and texts are cut into words alike."""

    def __init__(self, terms: Iterable[tuple[str, object]]):
        self.automaton = ahocorasick.Automaton()
        for term, value in terms:
            if (key := plain(term)).strip():
                self.automaton.add_word(key, (*self.automaton.get(key, ()), value))
        self.automaton.make_automaton()

    def find(self, text: str) -> list:
        """The values of all terms in ``text``, each once, in the order in which they end."""
        if not len(self.automaton):
            return []
        return list(dict.fromkeys(value for _, values in self.automaton.iter(plain(text)) for value in values))
