"""A run-length compressed Burrows-Wheeler index that streams matching statistics.

The transform of repetitive text has few runs, and the index keeps only them: each run's letter,
its length, and the text position at its first and last row.  A pattern is read from right to left.
While its next letter agrees with the run, the match grows; where it does not, the search jumps to
the nearer run of that letter above or below and goes on with what still matches there.
"""

from __future__ import annotations

import numpy as np

#: Ends each indexed string; no UTF-8 text holds this byte.
END = 0xFF


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(all strings, each followed by END, with room to read past the last; end of each string)."""
    data = np.frombuffer(b"\xff".join(strings) + b"\xff" * 33, np.uint8)
    return data, np.cumsum([len(s) + 1 for s in strings]) - 1


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; equal ones, which end with their string, keep the strings' order."""
    n = int(ends[-1]) + 1
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    left = ends[owner] - np.arange(n) + 1  # letters up to and with the string's end
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = key << np.uint64(8) | np.where(left > j, text[j: j + n], 0).astype(np.uint64)
    order = np.argsort(key)
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    slots, length = np.arange(n), 8
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    while True:
        # Only suffixes that are still equal to a neighbour are sorted again, by what follows.
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        own = order[tied]
        after = np.where(left[own] > length, rank[np.minimum(own + length, n - 1)], owner[own])
        key = rank[own] << 32 | after
        by_key = np.argsort(key)
        key, own = key[by_key], own[by_key]
        order[tied] = own
        new[tied] = np.diff(key, prepend=-1) != 0
        rank[own] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        length *= 2


class RunLengthIndex:
    def __init__(self, strings: list[bytes]):
        self.text, ends = joined(strings)
        order = suffix_order(self.text, ends)
        before = np.where(order > 0, self.text[order - 1], END)
        self.heads = np.flatnonzero(np.diff(before, prepend=-1) != 0)
        tails = np.append(self.heads[1:], len(order)) - 1
        self.letters = before[self.heads].astype(np.int64)
        self.first, self.last = order[self.heads], order[tails]
        sizes = tails - self.heads + 1
        by_letter = np.argsort(self.letters, kind="stable")
        self.sizes = sizes
        #: Row to which the first row of each run leads when its letter is put in front.
        self.leads = np.empty(len(sizes), np.int64)
        self.leads[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        self.runs = by_letter
        self.codes = self.letters[by_letter] * len(sizes) + by_letter

    def _common(self, at: np.ndarray, other: np.ndarray, other_at: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Length of the common prefix of text[at:] and other[other_at:], up to `limit`."""
        out = np.zeros(len(at), np.int64)
        going = np.flatnonzero(limit > 0)
        steps = np.arange(16)
        while len(going):
            a = np.minimum((at[going] + out[going])[:, None] + steps, len(self.text) - 1)
            b = np.minimum((other_at[going] + out[going])[:, None] + steps, len(other) - 1)
            same = self.text[a] == other[b]
            length = np.where(same.all(axis=1), 16, np.argmin(same, axis=1))
            out[going] += length
            going = going[(length == 16) & (out[going] < limit[going])]
        return np.minimum(out, limit)

    def matches(self, patterns: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, place) wherever `size` letters of a pattern occur in the indexed strings."""
        data, ends = joined(patterns)
        lengths = np.diff(ends, prepend=-1) - 1
        count, runs = len(patterns), len(self.heads)
        run, row = np.zeros(count, np.int64), np.zeros(count, np.int64)
        position, matched = np.full(count, self.first[0]), np.zeros(count, np.int64)
        found_pattern, found_place = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        going = np.arange(count)
        for step in range(int(lengths.max())):
            # A pattern is done when the letters left cannot make its match long enough.
            left = lengths[going] - step
            going = live = going[(left > 0) & (matched[going] + left >= size)]
            if not len(live):
                break
            at = ends[live] - 1 - step
            letter = data[at].astype(np.int64)
            stay = self.letters[run[live]] == letter
            jump, want = live[~stay], letter[~stay]
            if len(jump):
                after = np.searchsorted(self.codes, want * runs + run[jump])
                below, above = self.runs[np.minimum(after, runs - 1)], self.runs[np.maximum(after - 1, 0)]
                has_below = (after < runs) & (self.letters[below] == want)
                has_above = (after > 0) & (self.letters[above] == want)
                still = [self._common(p, data, at[~stay] + 1, np.where(has, matched[jump], 0))
                         for p, has in ((self.first[below], has_below), (self.last[above], has_above))]
                down = has_below & (~has_above | (still[0] >= still[1]))
                chosen = np.where(down, below, above)
                none = ~has_below & ~has_above
                run[jump] = np.where(none, 0, chosen)
                row[jump] = np.where(none, 0, self.heads[chosen] + np.where(down, 0, self.sizes[chosen] - 1))
                position[jump] = np.where(none, self.first[0], np.where(down, self.first[chosen], self.last[chosen]))
                matched[jump] = np.where(none, -1, np.where(down, still[0], still[1]))
                live = live[self.letters[run[live]] == letter]
            row[live] = self.leads[run[live]] + row[live] - self.heads[run[live]]
            run[live] = np.searchsorted(self.heads, row[live], side="right") - 1
            position[live] -= 1
            matched[live] += 1
            matched[going] = np.maximum(matched[going], 0)
            hit = live[matched[live] >= size]
            found_pattern.append(hit)
            found_place.append(lengths[hit] - 1 - step)
        return np.concatenate(found_pattern), np.concatenate(found_place)


def repeats_of_earlier(strings: list[bytes], groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, place) of every run of `size` letters that an earlier string of the same group holds.

    Strings of a group stand together, earliest first, and share such runs with their own group only.
    Each group's first half is indexed and its second half streamed, then both halves in turn.
    """
    found = []
    todo = [np.arange(len(strings))]
    while todo:
        members = todo.pop()
        own = groups[members]
        start = np.flatnonzero(np.diff(own, prepend=own[:1] - 1) != 0)
        sizes = np.diff(np.append(start, len(own)))
        rank, whole = np.arange(len(own)) - np.repeat(start, sizes), np.repeat(sizes, sizes)
        early, late = members[(whole > 1) & (rank < (whole + 1) // 2)], members[(whole > 1) & (rank >= (whole + 1) // 2)]
        if len(late):
            pattern, place = RunLengthIndex([strings[i] for i in early]).matches([strings[i] for i in late], size)
            found.append((late[pattern], place))
            todo += [early, late]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))
