"""Generalized suffix automaton over token sequences (Blumer et al. 1985), with an index of their windows.

The automaton accepts exactly the substrings of the sequences and has at most twice as many states as
there are tokens. Each state represents the substrings that share a set of end positions. These are
suffixes of its longest substring, down to one token longer than the longest substring of its suffix link.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, one token at a time."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.longest = array("i", [0])
        for tokens in sequences:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.links) - 1

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add_state(self.longest[state] + 1, _ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._split(state, token)
        return new_state

    def window_states(self, tokens: Sequence[int], length: int) -> Iterator[int]:
        """Yield the state for each window of ``length`` tokens. ``tokens`` must be one of the indexed sequences."""
        state = _ROOT
        for n_consumed, token in enumerate(tokens, 1):
            state = self.moves[state][token]
            while self.longest[self.links[state]] >= length:
                state = self.links[state]
            if n_consumed >= length:
                yield state


class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, which are cheap to serialize to tasks.

    A sequence shorter than ``window`` is treated as a single window.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], window: int):
        builder = _AutomatonBuilder(sequences)
        self._links = builder.links
        self._longest = builder.longest
        self._first_moves = array("i", accumulate(map(len, builder.moves), initial=0))
        self._tokens = array(
            "i",
            (token for transitions in builder.moves for token in sorted(transitions)),
        )
        self._targets = array(
            "i",
            (
                transitions[token]
                for transitions in builder.moves
                for token in sorted(transitions)
            ),
        )

        self._lengths = array("i", (min(window, len(tokens)) for tokens in sequences))
        states_by_seq = map(builder.window_states, sequences, self._lengths)
        pairs = sorted(
            (state, seq_id)
            for seq_id, states in enumerate(states_by_seq)
            for state in set(states)
        )
        self._marked_states, self._marking_sequences = (
            array("i", (pair[i] for pair in pairs)) for i in (0, 1)
        )
        self._nearest_marked, marked = array("i", [_ROOT]) * len(self._links), set(
            self._marked_states
        )
        for state in sorted(range(1, len(self._links)), key=self._longest.__getitem__):
            self._nearest_marked[state] = (
                state if state in marked else self._nearest_marked[self._links[state]]
            )

    def _move(self, state: int, token: int) -> int:
        """Return the transition target for ``token``, or the root (never a valid target) if there is none."""
        stop = self._first_moves[state + 1]
        index = bisect_left(self._tokens, token, self._first_moves[state], stop)
        return (
            self._targets[index]
            if index < stop and self._tokens[index] == token
            else _ROOT
        )

    def _longest_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state, match_length = _ROOT, 0
        for token in tokens:
            while (target := self._move(state, token)) == _ROOT and state != _ROOT:
                state = self._links[state]
                match_length = self._longest[state]
            state = target
            match_length = match_length + (target != _ROOT)
            yield state, match_length

    def windows_in(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, stop, length of the longest match ending at stop, sequence index) for each window found."""
        for stop, (state, match_length) in enumerate(self._longest_matches(tokens), 1):
            while (state := self._nearest_marked[state]) != _ROOT:
                lo, hi = (
                    bisect_left(self._marked_states, bound)
                    for bound in (state, state + 1)
                )
                for seq_id in self._marking_sequences[lo:hi]:
                    if self._lengths[seq_id] <= match_length:
                        yield stop - self._lengths[seq_id], stop, match_length, seq_id
                state = self._links[state]
