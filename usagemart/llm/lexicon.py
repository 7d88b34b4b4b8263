"""Looking words up in a lexicon although they may be misspelt.

The lexicon is a trie of whole words and of stems, which match every word that
begins with them. A Levenshtein automaton runs along the trie: its states are
the places that the letters read so far may have led to, with the number of
edits that took. States are worked out when a word first needs them and kept,
so nearly every word is settled by a few table look-ups, and most words fall
out of the trie after some letters.
"""

from __future__ import annotations

from collections.abc import Iterable

_END = "$"


def allowed_edits(entry: str) -> int:
    """Short entries are matched as they are: one edit would turn them into other words."""
    return 0 if len(entry.rstrip(_END)) < 5 + (not entry.endswith(_END)) else 1


class FuzzyLexicon:
    """Finds the entry that a word spells, at most one edit away. Entries that end in ``$`` are whole words."""

    def __init__(self, entries: Iterable[str]):
        self.entries = sorted(set(entries))
        self.children: list[dict[str, int]] = [{}]
        self.entry_at: dict[int, int] = {}  # by node: the entry that ends there
        self.edits_below = [0]  # by node: the most edits that an entry below allows
        for k, entry in enumerate(self.entries):
            node, edits = 0, allowed_edits(entry)
            self.edits_below[0] = max(self.edits_below[0], edits)
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits_below.append(0)
                node = self.children[node][letter]
                self.edits_below[node] = max(self.edits_below[node], edits)
            self.entry_at[node] = k
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []  # by state: (edits, entry) of the best entry reached
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of the state that holds these places and all that missing letters lead to."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            for letter, child in self.children[node].items():
                place = (child, edits + 1)
                if letter != _END and edits < self.edits_below[child] and place not in places:
                    places.add(place)
                    todo.append(place)
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.next.append({})
            reached = [(edits, self.entry_at[node]) for node, edits in key
                       if node in self.entry_at and edits <= allowed_edits(self.entries[self.entry_at[node]])]
            self.found.append(min(reached, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            for label, child in self.children[node].items():
                if label == letter:
                    places.add((child, edits))
                elif _END not in (label, letter) and edits < self.edits_below[child]:
                    places.add((child, edits + 1))
            if letter != _END and edits < self.edits_below[node]:
                places.add((node, edits + 1))
        self.next[state][letter] = found = self._state(places)
        return found

    def look_up(self, word: str) -> tuple[int, int] | None:
        """(edits, entry) of the nearest entry that the word spells or begins with, or None."""
        state, best = self.start, None
        for letter in word + _END:
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if (found := self.found[state]) is not None and (best is None or found < best):
                best = found
            if not self.members[state]:
                break
        return best
