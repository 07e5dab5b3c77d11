"""Phrase collocations by stripes: each prefix keys a counter of the words that follow it.

The stripe of the empty prefix counts words, that of a word its pairs, and so on up to
three words.  Tasks count their own texts; stripes merge element by element.  One counter is
one row (``prefix``, ``next``, ``n``), so the stripe of a very common word spreads over many tasks.
From the merged stripes come the counts of phrases and of their parts, and the most
common longer phrase around each phrase: the maximum of its own stripe for words after it,
and of the stripes that continue to its end for words before it.

A phrase is never more common than the pairs within it.  So words and pairs are counted
first, and longer phrases only where all their pairs are common.  Tasks know common
pairs by a bit table of fixed size; a pair that shares its bit with a common one is counted in
vain, never the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import hash_runs, mix, ranges
from marquee.plans.workspace import cut_lineage

#: Text bytes counted at a time.  Longer texts are cut between pieces.
CHUNK_BYTES = 2 << 20

#: Counters handed to Spark in one batch.
BATCH_ROWS = 1 << 16

#: Size of the table of common pairs: 2 to this power bits (8 MB).
TABLE_BITS = 26

_WORD, _BLANK, _END = 0, 1, 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t")] = _BLANK
_CLASS[list(b".,;:!?\n\v\f\r")] = _END

_STRIPES = "lang string, prefix string, next string, n long"


class _Phrases:
    """Phrases of one length that begin at places of a text, as numbers and as text."""

    def __init__(self, at: np.ndarray, number: np.ndarray, text: pa.Array):
        self.at, self.number, self.text = at, number, text


def _words(data: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of each word in a vocabulary, the vocabulary, and the piece each word is in."""
    text = _FOLD[np.frombuffer(data, np.uint8)]
    kind = _CLASS[text]
    inside = kind == _WORD
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.cumsum(kind == _END, dtype=np.int32)[start]
    offsets = np.append(0, np.cumsum(end - start)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, piece


def _pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(first * np.uint64(3) + second) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _count(prefix: _Phrases, word: np.ndarray, vocabulary: pa.Array, after: np.ndarray) -> tuple[list[pa.Array], _Phrases]:
    """The stripes of phrases continued by the word ``after`` each of their places, and the longer phrases."""
    key = prefix.number * len(vocabulary) + word[after]
    cells, number, n = np.unique(key, return_inverse=True, return_counts=True)
    heads, tails = (part.take(pa.array(x)) for part, x in
                    ((prefix.text, cells // len(vocabulary)), (vocabulary, cells % len(vocabulary))))
    return [heads, tails, pa.array(n)], _Phrases(prefix.at, number, pc.binary_join_element_wise(heads, tails, " "))


def count_stripes(data: bytes, table: np.ndarray | None) -> Iterator[list[pa.Array]]:
    """Stripes (prefix, next, n) of a text: for prefixes of no or one word without a ``table`` of
    common pairs, else for prefixes of two and three words whose pairs are all in it."""
    word, vocabulary, piece = _words(data)
    if not len(word):
        return
    at = np.flatnonzero(piece[1:] == piece[:-1])
    if table is None:
        n = np.bincount(word, minlength=len(vocabulary))
        yield [pa.array([""] * len(n)), vocabulary, pa.array(n)]
        yield [pa.array([""]), pa.nulls(1, pa.string()), pa.array([len(word)])]  # the total of the empty prefix
        yield _count(_Phrases(at, word[at], vocabulary), word, vocabulary, at + 1)[0]
        return
    lengths = pc.binary_length(vocabulary).to_numpy().astype(np.int64)
    text = np.frombuffer(vocabulary.buffers()[2], np.uint8, int(lengths.sum()))
    hashes = hash_runs(text, np.cumsum(lengths) - lengths)[word]
    bit = _pair_bits(hashes[at], hashes[at + 1])
    at = at[(table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
    common = np.zeros(len(word) + 2, bool)
    common[at] = True
    at = at[common[at + 1]]
    phrases = _count(_Phrases(at, word[at], vocabulary), word, vocabulary, at + 1)[1]
    stripes, phrases = _count(phrases, word, vocabulary, at + 2)
    yield stripes
    longer = common[at + 2]
    yield _count(_Phrases(at[longer], phrases.number[longer], phrases.text), word, vocabulary, at[longer] + 3)[0]


def _chunks(texts: Iterable[str]) -> Iterator[bytes]:
    """Texts joined to chunks of about ``CHUNK_BYTES``; longer texts are cut where a piece ends."""
    held, size = [], 0
    for text in texts:
        data = text.encode()
        while len(data) > CHUNK_BYTES:
            ends = np.flatnonzero(_CLASS[np.frombuffer(data, np.uint8, CHUNK_BYTES)] == _END)
            if not len(ends):  # one piece longer than a chunk: find where it ends
                ends = np.flatnonzero(_CLASS[np.frombuffer(data, np.uint8)] == _END)[:1]
                if not len(ends):
                    break
            yield data[:ends[-1]]
            data = data[ends[-1] + 1:]
        held.append(data)
        size += len(data)
        if size >= CHUNK_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _stripes(table: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for data in _chunks(text.as_py() for text in texts):
                    for cells in count_stripes(data, table):
                        rows = pa.RecordBatch.from_arrays([pa.repeat(lang, len(cells[0])), *cells],
                                                          ["lang", "prefix", "next", "n"])
                        for at in range(0, len(rows), BATCH_ROWS):
                            yield rows.slice(at, BATCH_ROWS)
    return run


def _table_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of pairs of words in the table, as 64-bit words of it."""
    for batch in batches:
        hashes = []
        for column in batch.columns:
            words = column.cast(pa.large_string()).to_pylist()
            data = [word.encode() for word in words]
            lengths = np.array([len(word) for word in data], np.int64)
            hashes.append(hash_runs(np.frombuffer(b"".join(data), np.uint8), np.cumsum(lengths) - lengths))
        bit = _pair_bits(*hashes)
        yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.left_shift(np.int64(1), bit & 63))], ["place", "bits"])


def _common_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit table of ``pairs`` (prefix, next): at most 2**TABLE_BITS bits, whatever their number."""
    words = (pairs.select("prefix", "next").mapInArrow(_table_words, "place long, bits long")
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words["place"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def merged_stripes(docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text", min_count: int = 30) -> DataFrame:
    """Counters (lang, prefix, next, n) of at least ``min_count`` for all phrases of up to four words.  The
    counter of the empty prefix without a next word holds all words of the language."""
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(text_col, F.lit("")).alias("text"))

    def merge(table: np.ndarray | None) -> DataFrame:
        # Tasks have counted their chunks already.  Most counters are rare, so combining them once more
        # before the shuffle would only fill memory.
        counter = ["lang", "prefix", "next"]
        return cut_lineage(source.mapInArrow(_stripes(table), _STRIPES).repartition(*counter).groupBy(*counter)
                           .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))

    short = merge(None)
    pairs = short.where("prefix != ''")
    return short.unionByName(merge(_common_pairs(pairs)))


def top_collocations(docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text", min_count: int = 30,
                     top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The phrases of two to four words whose parts most rarely occur apart, for each language.

    Words end at blanks, phrases at punctuation and line ends; A to Z are folded.  A phrase that
    occurs ``a`` times, cut into parts with ``l`` and ``r`` occurrences, scores 2,000,000 a / (l + r),
    rounded down; its lowest-scoring cut counts (of equals, the first).  Phrases of fewer than
    ``min_count`` occurrences do not take part, nor those of which ``covered_percent``
    lie within one longer phrase.  Returns ``lang``, ``rank`` (up to ``top``; equal scores
    by count, then by phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language) and ``score``.
    A null language is ``und``; null texts have no words.
    """
    stripes = merged_stripes(docs, lang_col=lang_col, text_col=text_col, min_count=min_count)
    totals = stripes.where("next IS NULL").select("lang", F.col("n").alias("words"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    known = stripes.where("next IS NOT NULL").select("lang", "prefix", phrase.alias("phrase"), F.col("n").alias("a"))
    longer = known.where("prefix != ''")
    around = (longer.select("lang", F.col("prefix").alias("phrase"), "a")
              .unionByName(longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    kept = (longer.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (wide("around") * 100 < wide("a") * covered_percent)))

    words = F.split("phrase", " ")
    cut = kept.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                     F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # Decimals keep the product exact where it passes 64 bits.
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0))) div (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    scored = (cut.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("words").alias("n"), "score")
