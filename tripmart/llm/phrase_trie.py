"""A double-array trie over phrases of word ids, walked by numpy at many places at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Words are spelled in digits of so many bits, which keeps a state's children close together.
DIGIT_BITS = 9
DIGITS = 1 << DIGIT_BITS


class PhraseTrie:
    """Phrases as paths: digit ``d`` leads from state ``s`` to ``t = base[s] + d`` if ``check[t] == s``.

    ``phrases`` has a row of word ids for each phrase, filled up with -1. The states of
    single words are their ids. ``phrase[s]`` is the row that ends in state ``s``, or -1.
    """

    def __init__(self, phrases: np.ndarray, n_words: int):
        self.shifts = [DIGIT_BITS * i for i in range(-(-max(1, (n_words - 1).bit_length()) // DIGIT_BITS))][::-1]
        phrases = phrases.astype(np.int64)
        lengths = (phrases >= 0).sum(1)
        node = phrases[:, 0].copy()
        parents, digits, number = [np.empty(0, np.int64)], [np.empty(0, np.int64)], n_words
        for depth in range(1, phrases.shape[1]):
            longer = np.flatnonzero(lengths > depth)
            for shift in self.shifts:
                digit = (phrases[longer, depth] >> shift) & (DIGITS - 1)
                steps, back = np.unique(node[longer] * DIGITS + digit, return_inverse=True)
                parents.append(steps // DIGITS)
                digits.append(steps % DIGITS)
                node[longer] = number + back
                number += len(steps)
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        bases, size = _place(first, digit, n_words)
        # Nodes are numbered in the order of their creation; states are their places.
        sizes = np.diff(np.append(first, len(parent)))
        state = np.concatenate([np.arange(n_words), np.repeat(bases, sizes) + digit])
        kind = np.int32 if size < 1 << 31 else np.int64
        self.base, self.check = np.zeros(size, kind), np.full(size, -1, kind)
        self.base[state[parent[first]]] = bases
        self.check[state[n_words:]] = state[parent]
        self.phrase = np.full(size, -1, np.int32)
        self.phrase[state[node]] = np.arange(len(phrases))

    def walk(self, words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``length`` words: the places where a path of so many begins, and its states.

        ``words`` are ids in text order; -1 stands for anything that ends a phrase.
        """
        places = np.flatnonzero(words >= 0)
        states = words[places].astype(np.int64)
        yield places, states
        ended = np.append(words, np.int32(-1))
        for depth in range(1, length):
            word = ended[np.minimum(places + depth, len(words))]
            known = word >= 0
            places, states, word = places[known], states[known], word[known]
            for shift in self.shifts:
                to = self.base[states] + ((word >> shift) & (DIGITS - 1))
                known = self.check[to] == states
                places, states, word = places[known], to[known], word[known]
            yield places, states


def _place(first: np.ndarray, digit: np.ndarray, taken_before: int) -> tuple[np.ndarray, int]:
    """A base for each group of siblings, at which all its digits find free places, and the array's size.

    Large groups come first. All groups of about a size try places at once; those that meet
    taken ones or each other try again.
    """
    sizes = np.diff(np.append(first, len(digit)))
    bases = np.zeros(len(first), np.int64)
    taken = np.zeros(taken_before + 2 * DIGITS + 4 * len(digit), bool)
    taken[:taken_before] = True
    random = np.random.default_rng(7)
    for level in range(DIGIT_BITS, -1, -1):
        left = np.flatnonzero((sizes > (1 << level) >> 1) & (sizes <= 1 << level))
        tries = 0
        while len(left):
            tries += 1
            if tries % 64 == 0:
                taken = np.append(taken, np.zeros(len(taken), bool))
            base = random.integers(taken_before, len(taken) - DIGITS, len(left))
            start = np.cumsum(sizes[left]) - sizes[left]
            group = np.repeat(np.arange(len(left)), sizes[left])
            places = base[group] + digit[np.arange(len(group)) - start[group] + first[left][group]]
            one_of = np.unique(places, return_index=True)[1]
            good = np.zeros(len(places), bool)
            good[one_of] = ~taken[places[one_of]]
            fits = np.logical_and.reduceat(good, start)
            taken[places[fits[group]]] = True
            bases[left[fits]] = base[fits]
            left = left[~fits]
    return bases, len(taken)
