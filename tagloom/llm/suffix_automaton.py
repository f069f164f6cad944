"""A generalised suffix automaton for matching word windows of benchmark items in a stream."""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate


class _AutomatonBuilder:
    """Incrementally builds each state's transitions, suffix link and longest string length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        """Append a word to the item prefix ending at ``state`` and return the resulting state."""
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def of_windows(self, words: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``width`` words in an item."""
        state = 0
        for n_read, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_read >= width:
                yield state


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the given items. Words are integer IDs.

    Each item has its own window width. The built automaton is stored in flat arrays, using about
    70 bytes per input word.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        builder = _AutomatonBuilder()
        for words in items:
            state = 0
            for word in words:
                state = builder.extend(state, word)
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._words = array(
            "i", (word for transitions in builder.moves for word in sorted(transitions))
        )
        self._targets = array(
            "i",
            (
                transitions[w]
                for transitions in builder.moves
                for w in sorted(transitions)
            ),
        )

        windows = sorted(
            (state, width, item)
            for item, (words, width) in enumerate(zip(items, widths))
            for state in set(builder.of_windows(words, width))
        )
        self._widths = array("i", (width for _, width, _ in windows))
        self._items = array("i", (item for _, _, item in windows))
        n_windows = [0] * len(self._links)
        for state, _, _ in windows:
            n_windows[state] += 1
        self._first_window = array("i", accumulate(n_windows, initial=0))
        # Map each state to the nearest state on its suffix link chain with a window, or the root.
        self._with_window = array("i", [0]) * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            inherited = self._with_window[self._links[state]]
            self._with_window[state] = state if n_windows[state] else inherited

    def _move(self, state: int, word: int) -> int:
        """Return the target state of a transition, or 0 if there is none."""
        end = self._first_move[state + 1]
        index = bisect_left(self._words, word, self._first_move[state], end)
        return self._targets[index] if index < end and self._words[index] == word else 0

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        state = match_len = 0
        for word in words:
            while not (target := self._move(state, word)) and state:
                state = self._links[state]
                match_len = self._lengths[state]
            state = target
            match_len = match_len + 1 if target else 0
            yield state, match_len

    def windows_ending(self, state: int, match_len: int) -> Iterator[tuple[int, range]]:
        """Yield the windows that end a match, widest first, as (width, indices for `items_of`)."""
        while state := self._with_window[state]:
            start = self._first_window[state]
            end = bisect_right(
                self._widths, match_len, start, self._first_window[state + 1]
            )
            if end > start:
                yield self._widths[end - 1], range(start, end)
            state = self._links[state]

    def items_of(self, windows: range) -> Sequence[int]:
        return self._items[windows.start : windows.stop]
