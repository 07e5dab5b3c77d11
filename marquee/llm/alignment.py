"""Banded alignment of many pairs of word sequences at once."""

from __future__ import annotations

import numpy as np

#: Cells of the dynamic program computed per numpy call.
CELLS = 1 << 16

#: Cells in which the words of a text are counted.
PROFILE = 1024


def word_profile(words: np.ndarray) -> np.ndarray:
    """How many words fall into each cell, 255 at most."""
    counts = np.bincount((words % words.dtype.type(PROFILE)).astype(np.int64), minlength=PROFILE)
    return np.minimum(counts, 255).astype(np.uint8)


def fewest_edits(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A lower bound of the word edit distance from the text with profile ``one`` to each of the ``others``.

    An edit takes one word from a cell at most and adds one word to a cell at most.
    """
    more = others.astype(np.int16) - one
    gained = np.maximum(more, 0).sum(axis=1, dtype=np.int64)
    return np.maximum(gained, gained - more.sum(axis=1, dtype=np.int64))


def _trim(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sequences without their common beginning and end."""
    shorter = min(len(left), len(right))
    differ = np.flatnonzero(left[:shorter] != right[:shorter])
    begin = int(differ[0]) if len(differ) else shorter
    left, right, shorter = left[begin:], right[begin:], shorter - begin
    differ = np.flatnonzero(left[len(left) - shorter:][::-1] != right[len(right) - shorter:][::-1])
    end = int(differ[0]) if len(differ) else shorter
    return left[:len(left) - end], right[:len(right) - end]


def _banded(pairs: list[tuple[np.ndarray, np.ndarray]], width: int, limits: np.ndarray) -> np.ndarray:
    """Edit distance of each pair along paths at most ``width`` off the diagonal;
    over the limit, any number above it."""
    rows = np.array([len(a) for a, _ in pairs])
    columns = np.array([len(b) for _, b in pairs])
    height, band = int(rows.max()), 2 * width + 1
    left = np.zeros((len(pairs), height), np.uint64)
    right = np.zeros((len(pairs), height + band), np.uint64)
    for at, (a, b) in enumerate(pairs):
        left[at, :len(a)] = a
        right[at, width:width + len(b)] = b[:height + band - width]
    shift = np.arange(band, dtype=np.int32)
    outside = np.int32(1 << 29)
    current = np.where(shift >= width, shift - width, outside)[None, :].repeat(len(pairs), 0).astype(np.int32)
    found = np.full(len(pairs), outside)
    at_end = columns - rows + width
    done = rows == 0
    found[done] = columns[done]
    for row in range(height):
        step = current + (right[:, row:row + band] != left[:, row:row + 1])
        np.minimum(step[:, :-1], current[:, 1:] + 1, out=step[:, :-1])
        if row < width:
            step[:, :width - row - 1] = outside
            step[:, width - row - 1] = row + 1
        current = np.minimum.accumulate(step - shift, axis=1) + shift
        ended = rows == row + 1
        if ended.any():
            found[ended] = current[ended, at_end[ended]]
        if row % 64 == 63 and (current.min(axis=1) > limits)[rows > row].all():
            break
    return found


def edit_distances(pairs: list[tuple[np.ndarray, np.ndarray]], limits: np.ndarray) -> np.ndarray:
    """Word edit distance of each pair if it is at most the pair's limit, else -1.

    The band starts narrow and doubles until a path within the limit is found or
    the band is as wide as the limit, so close pairs cost little.  A path found
    in a narrow band can exceed the true distance, never the limit.
    """
    pairs = [_trim(a, b) for a, b in pairs]
    limits = np.asarray(limits)
    result = np.full(len(pairs), -1)
    longest = np.array([max(len(a), len(b)) for a, b in pairs] or [0])
    off = np.array([abs(len(a) - len(b)) for a, b in pairs] or [0])
    todo = [i for i, (a, b) in enumerate(pairs)
            if off[i] <= limits[i] and fewest_edits(word_profile(a), word_profile(b)[None])[0] <= limits[i]]
    width = 8
    while todo:
        ready = [i for i in todo if off[i] <= width]
        left = [i for i in todo if off[i] > width]
        ready.sort(key=lambda i: longest[i])
        batch = max(1, CELLS // (2 * width + 1))
        for begin in range(0, len(ready), batch):
            own = ready[begin:begin + batch]
            distance = _banded([pairs[i] for i in own], width, limits[own])
            for i, d in zip(own, distance):
                if d <= limits[i]:
                    result[i] = d
                elif width < limits[i]:
                    left.append(i)
        todo, width = left, 2 * width
    return result


def extend(pairs: list[tuple[np.ndarray, np.ndarray]], width: int, drop: float) -> list[np.ndarray]:
    """Where an alignment that starts at the beginning of both sequences can end.

    For each pair, one row for each end, beginning with (0, 0, 0): the words it takes of the
    first and of the second sequence, and its edits.  An end is better than all before it,
    where a word gains half a point and an edit costs one; so it is an equal word, and no tail
    of the alignment is less than half equal.  The search stops ``drop`` points below the best end.
    """
    found = []
    order = sorted(range(len(pairs)), key=lambda i: len(pairs[i][0]))
    lanes = max(1, CELLS // (2 * width + 1))
    for begin in range(0, len(order), lanes):
        found += _extended([pairs[i] for i in order[begin:begin + lanes]], width, drop)
    return [rows for _, rows in sorted(zip(order, found), key=lambda both: both[0])]


def _extended(pairs: list[tuple[np.ndarray, np.ndarray]], width: int, drop: float) -> list[np.ndarray]:
    rows = np.array([len(a) for a, _ in pairs])
    height, band = int(rows.max()), 2 * width + 1
    left = np.full((len(pairs), height), 1 << 33, np.uint64)  # no word has the numbers that fill up
    right = np.full((len(pairs), height + band), 1 << 34, np.uint64)
    for at, (a, b) in enumerate(pairs):
        left[at, :len(a)] = a
        right[at, width:width + len(b)] = b[:height + band - width]
    shift = np.arange(band, dtype=np.int32)
    outside = np.int32(1 << 29)
    current = np.where(shift >= width, shift - width, outside)[None, :].repeat(len(pairs), 0).astype(np.int32)
    lane, best = np.arange(len(pairs)), np.zeros(len(pairs))
    ends = [np.stack([lane, *np.zeros((3, len(pairs)), np.int64)])]
    for row in range(height):
        step = current + (right[lane, row:row + band] != left[lane, row:row + 1])
        np.minimum(step[:, :-1], current[:, 1:] + 1, out=step[:, :-1])
        if row < width:
            step[:, :width - row - 1] = outside
            step[:, width - row - 1] = row + 1
        current = np.minimum.accumulate(step - shift, axis=1) + shift
        at = current.argmin(axis=1)
        edits = current[np.arange(len(lane)), at]
        points = (row + 1) / 2 - edits
        better = points > best
        ends.append(np.stack([lane[better], np.full(better.sum(), row + 1), row + 1 + at[better] - width, edits[better]]))
        best = np.maximum(best, points)
        going = (points > best - drop) & (rows[lane] > row + 1)
        if not going.all():
            lane, best, current = lane[going], best[going], current[going]
            if not len(lane):
                break
    own, *numbers = np.concatenate(ends, axis=1)
    order = np.argsort(own, kind="stable")
    return np.split(np.stack(numbers, axis=1)[order], np.cumsum(np.bincount(own, minlength=len(pairs)))[:-1])
