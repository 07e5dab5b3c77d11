"""Group spelling variants: words that are one letter apart from a far more common word.

The words are compared in sorted order.  One row of the edit matrix, cut to the band of one
edit, belongs to a whole range of words with the same beginning; the next longer beginning
continues it, and how far neighbours agree (their common prefix) says where ranges part.
A range whose beginning already needs two edits is skipped with all its words.

No task sees all words.  One edit leaves either the first or the second half of a word
as it is, so words meet in groups that share that half.  A group too large for a task is
parted further: the half that may hold the edit is halved again, which leaves groups
that share more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import ranges
from marquee.plans.workspace import cut_lineage

#: Words of one group that a task compares; larger groups are parted first.
GROUP_WORDS = 20_000

#: Words compared in one go, and matrix rows followed at once.
CHUNK_WORDS = 50_000
QUERY_WORDS = 10_000

LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FOUND = "word string, n_near long, top_n long, top string, size int, first int, last int"


def count_words(docs: DataFrame, *, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters with at least ``min_length`` letters; A to Z are folded."""
    runs = F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(f"({LETTERS}{{{min_length},}})"))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def near_rows(words: list[str], group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words exactly one edit apart within a group, as index arrays (one, other, common):
    ``common`` letters at their beginnings are equal.  Words are distinct and sorted in each group."""
    lengths = np.array([len(word) for word in words], np.int64)
    begin = np.cumsum(lengths) - lengths
    # Two zeros at each end let every place be read; no letter is zero.
    letters = np.concatenate([[0, 0], np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), [0, 0]])
    letters, begin = letters.astype(np.int64), begin + 2

    def letter(word: np.ndarray, place: int) -> np.ndarray:
        inside = (place < lengths[word]) & (place >= 0)
        return np.where(inside, letters[np.where(inside, begin[word] + place, 0)], 0)

    new = np.append(True, group[1:] != group[:-1])
    common = np.where(new, -1, 0)  # letters shared with the word before
    open_, depth = np.flatnonzero(~new), 0
    while len(open_):
        own = letter(open_, depth)
        open_ = open_[(own != 0) & (own == letter(open_ - 1, depth))]
        depth += 1
        common[open_] = depth
    first = np.flatnonzero(new)
    stop = np.repeat(np.append(first[1:], len(words)), np.diff(np.append(first, len(words))))
    first = np.repeat(first, np.diff(np.append(first, len(words))))

    for at in range(0, len(words), QUERY_WORDS):
        word = np.arange(at, min(at + QUERY_WORDS, len(words)))
        low, high, same = first[word], stop[word], np.zeros(len(word), np.int64)
        # Edits between the beginning of a range and the word's first depth - 1, depth and depth + 1 letters.
        before, here, after = np.full(len(word), 2), np.zeros(len(word), np.int64), np.ones(len(word), np.int64)
        depth = 0
        while len(word):
            ended = lengths[low] == depth
            edits = np.select([lengths[word] == depth - 1, lengths[word] == depth, lengths[word] == depth + 1],
                              [before, here, after], 2)
            hit = ended & (edits == 1)
            if hit.any():
                yield word[hit], low[hit], same[hit]
            starts = np.append(np.flatnonzero(common <= depth), len(words))
            one, end = np.searchsorted(starts, low) + ended, np.searchsorted(starts, high)
            many = end - one
            state = np.repeat(np.arange(len(word)), many)
            child = np.repeat(one, many) + ranges(many)
            low, high = starts[child], np.minimum(starts[child + 1], high[state])
            word, same, before, here, after = (x[state] for x in (word, same, before, here, after))
            next_ = letter(low, depth)
            match = letter(word, depth) == next_
            before = np.minimum(before + (letter(word, depth - 1) != next_), here + 1)
            here = np.minimum(np.minimum(here + ~match, after + 1), before + 1)
            after = np.minimum(after + (letter(word, depth + 1) != next_), here + 1)
            same = same + (match & (same == depth))
            kept = np.minimum(np.minimum(before, here), after) <= 1
            word, low, high, same, before, here, after = (x[kept] for x in (word, low, high, same, before, here, after))
            depth += 1


def _compare(rows: pa.RecordBatch) -> pa.RecordBatch:
    """For each word of whole groups, how many are near and the most common of them."""
    key = np.stack([rows.column(i).to_numpy() for i in (0, 1)])
    group = np.append(0, np.cumsum((key[:, 1:] != key[:, :-1]).any(axis=0)))
    size, first, last, n = (rows.column(name).to_numpy() for name in ("size", "first", "last", "n"))
    length = pc.utf8_length(rows.column("word")).to_numpy()
    found = [np.zeros((2, 0), np.int64)]
    for one, other, common in near_rows(rows.column("word").to_pylist(), group):
        # A pair may meet in several groups; the place of its edit says which one reports it.
        own = (common >= first[one]) & (common < last[one]) & (np.minimum(length[one], length[other]) == size[one])
        found.append(np.stack([one[own], other[own]]))
    one, other = np.concatenate(found, axis=1)
    order = np.lexsort((other, -n[other], one))
    one, other = one[order], other[order]
    top = np.flatnonzero(np.diff(one, prepend=-1))
    words, others = (rows.column("word").take(pa.array(x[top])) for x in (one, other))
    none = pa.nulls(len(top), pa.int32())
    return pa.RecordBatch.from_arrays(
        [words, pa.array(np.diff(np.append(top, len(one)))), pa.array(n[other[top]]), others, none, none, none],
        ["word", "n_near", "top_n", "top", "size", "first", "last"])


def _too_large(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Words of a group to part further: ``top_n`` carries their count."""
    return pa.RecordBatch.from_arrays(
        [rows.column("word"), pa.nulls(len(rows), pa.int64()), rows.column("n"), pa.nulls(len(rows), pa.string()),
         *(rows.column(name) for name in ("size", "first", "last"))],
        ["word", "n_near", "top_n", "top", "size", "first", "last"])


def _near_words(group_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = None, None  # rows of groups not yet handled; key of a large group going by
        for batch in batches:
            if passing is not None and len(batch):
                own = np.flatnonzero((batch.column(0).to_numpy() != passing[0]) | (batch.column(1).to_numpy() != passing[1]))
                upto = int(own[0]) if len(own) else len(batch)
                yield _too_large(batch.slice(0, upto))
                batch = batch.slice(upto)
            if not len(batch):
                continue
            passing = None
            held = pa.concat_batches([held, batch]) if held else batch
            keys = np.stack([held.column(i).to_numpy() for i in (0, 1)])
            starts = np.append(0, 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            ends = np.append(starts[1:], len(held))
            large = (ends - starts > group_words) & ~(held.column("last").to_numpy() - held.column("first").to_numpy() == 1)[starts]
            last = int(starts[-1])
            if large[-1]:
                passing = keys[:, last]
            elif len(held) < CHUNK_WORDS and not large.any():
                continue
            for at in np.flatnonzero(large):
                yield _too_large(held.slice(int(starts[at]), int(ends[at] - starts[at])))
            small = np.repeat(~large, ends - starts)
            small[last:] = False
            yield _compare(held.filter(pa.array(small)))
            held = None if large[-1] else held.slice(last)
        if held:
            yield _compare(held)
    return run


def _meeting(words: DataFrame, windows: Column) -> DataFrame:
    """One row for each word and window of ``size``, ``first`` and ``last``: words with the same
    key agree outside of the window in which the edit may begin; ``size`` is the shorter length."""
    rows = words.select("word", "n", F.explode(windows).alias("w")).select("word", "n", "w.*").where("size > 0 AND first < last")
    outside = [F.col("size"), F.col("first"), F.expr("left(word, first)"), F.expr("right(word, greatest(size - last, 0))")]
    return rows.select(F.xxhash64(*outside).alias("k1"), F.xxhash64(F.lit(1), *outside).alias("k2"),
                       "size", "first", "last", "word", "n")


def _window(size: str, first: str, last: str) -> Column:
    return F.expr(f"named_struct('size', int({size}), 'first', int({first}), 'last', int({last}))")


def near_words(words: DataFrame, *, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``top_n`` and ``top`` for each of the distinct ``words`` (word, n) that has others
    one edit away: how many, and the most common of them (of equals, the first in code-point order)."""
    size = "length(word)"
    rows = _meeting(words, F.array(*[_window(f"{size} - {less}", first, last) for less in (0, 1) for first, last in
                                     (("0", f"({size} - {less}) div 2"), (f"({size} - {less}) div 2", f"{size} - {less} + 1"))]))
    parts = []
    while True:
        ordered = rows.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "word")
        found = cut_lineage(ordered.mapInArrow(_near_words(group_words), _FOUND))
        parts.append(found.where("size IS NULL").select("word", "n_near", "top_n", "top"))
        large = found.where("size IS NOT NULL")
        if large.isEmpty():
            break
        half = "(first + last) div 2"
        rows = _meeting(large.withColumnRenamed("top_n", "n").select("word", "n", F.array(
            _window("size", "first", half), _window("size", half, "last")).alias("windows")), F.col("windows"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    top = F.min(F.struct((-F.col("top_n")).alias("less"), F.col("top").alias("word")))
    return (every.groupBy("word").agg(F.sum("n_near").alias("n_near"), top.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("top_n"), F.col("best.word").alias("top")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at the word."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, *, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                      times: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """The words of all texts with their more common spelling.

    Words have at least ``min_length`` letters and ``min_count`` occurrences (``n``).  ``n_near``
    counts the words one inserted, deleted or replaced letter away.  ``form`` is the most common
    of them if it occurs at least ``times`` as often (``form_n``), else null; ``root`` is
    the last word reached by going from form to form, the word itself if it has none.
    Null and empty texts have no words; rows count as often as they occur.
    """
    words = cut_lineage(count_words(docs, text_col=text_col, min_length=min_length, min_count=min_count))
    near = near_words(words, group_words=group_words)
    common = F.col("top_n") >= times * F.col("n")
    known = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("top")).alias("form"), F.when(common, F.col("top_n")).alias("form_n")))
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
