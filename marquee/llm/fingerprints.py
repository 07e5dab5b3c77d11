"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts.  Each word falls into one of
the fingerprint's cells by its hash, and in each cell consistent weighted sampling
picks one word.  The draw depends on two gamma variates and one uniform variate for
each word, all taken from hashes, so equal words with like weights are drawn alike
in all texts.  The share of cells in which two fingerprints agree estimates the
generalised Jaccard similarity of their texts: the sum of the smaller counts over
the sum of the larger ones.

Everything is a built-in column function.  All rows of a text are in one partition
before its words are listed, so words are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage

#: Number of cells of a fingerprint, and of codes for the sample in a cell.  Two
#: different samples look equal once in ``CODES`` times.
CELLS = 64
CODES = 1024

#: Heavier words are split into parts of at most this weight, each with a cell of its own,
#: so that common words count in as many cells as their weight deserves.
PART = 4


def _uniform(word: Column, seed: int) -> Column:
    """A number in (0, 1) fixed by the word and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(seed)), 12).cast("double") + 0.5) / float(1 << 52)


def fingerprint_rows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint``, the filled cells and their codes as an array of numbers
    ``cell * CODES + code``, for each row of ``texts`` that has words.

    ``keys`` must identify the row; partition ``texts`` by one of them first.
    """
    words = (texts.select(*keys, F.explode(F.split(F.lower("text"), r"[\s\p{Punct}]+")).alias("word"))
             .where("word != ''").select(*keys, F.xxhash64("word").alias("word")))
    counted = words.groupBy(*keys, "word").agg(F.count("*").cast("int").alias("weight"))
    parts = (counted.select(*keys, "word", "weight", F.explode(F.sequence(F.lit(0), F.expr(f"(weight - 1) div {PART}"))).alias("part"))
             .select(*keys, F.xxhash64("word", "part").alias("word"),
                     F.least(F.col("weight") - F.col("part") * PART, F.lit(PART)).alias("weight")))
    word, level = F.col("word"), F.col("level")
    drawn = (parts
             .select(*keys, "word", "weight", _uniform(word, 3).alias("shift"),
                     (-F.ln(_uniform(word, 1) * _uniform(word, 2))).alias("scale"))
             .select(*keys, "word", "shift", "scale",
                     F.floor(F.ln("weight") / F.col("scale") + F.col("shift")).alias("level"))
             .select(*keys, F.pmod(word, F.lit(CELLS)).cast("int").alias("cell"),
                     (F.ln(-F.ln(_uniform(word, 4) * _uniform(word, 5)))
                      - F.col("scale") * (level - F.col("shift") + 1)).alias("draw"),
                     F.pmod(F.xxhash64(word, level), F.lit(CODES)).alias("code")))
    # One integer holds the draw and, below it, the sample's code: its minimum is the sample.
    packed = F.floor(F.col("draw") * (1 << 32)) * CODES + F.col("code")
    sampled = drawn.groupBy(*keys, "cell").agg(F.min(packed).alias("least"))
    number = F.col("cell") * CODES + F.pmod("least", F.lit(CODES)).cast("int")
    return sampled.groupBy(*keys).agg(F.sort_array(F.collect_list(number)).alias("fingerprint"))


def likeness(one: Column, two: Column) -> Column:
    """Estimated similarity (0 to 1) of two texts from their fingerprints: the share of
    agreeing cells among those that are filled in either.  Two texts without words are alike."""
    cells = [F.transform(side, lambda number: F.shiftright(number, CODES.bit_length() - 1)) for side in (one, two)]
    used = F.size(F.array_union(*cells))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / used)


def following_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``id``, ...) with ``next_row``: the row that follows in
    descending order of id.  The first row follows the last one; rows without id
    come last.  Rows are ordered by range over all tasks."""
    order = [F.desc_nulls_last("id"), F.asc("row")]
    placed = cut_lineage(rows.repartitionByRange(*order).withColumn("task", F.spark_partition_id()))
    # One row for each task: its first row, handed to the task before.
    firsts = placed.groupBy("task").agg(F.min_by("row", F.struct(F.col("id").isNull(), -F.col("id"), "row")).alias("head"))
    heads = Window.orderBy("task")
    first = F.min_by("head", "task").over(heads.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("task", F.coalesce(F.lead("head").over(heads), first).alias("head"))
    following = F.lead("row").over(Window.partitionBy("task").orderBy(*order))
    return (placed.withColumn("next_row", following).join(firsts, "task")
            .withColumn("next_row", F.coalesce("next_row", "head")).drop("task", "head"))


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and the text that an edit makes of it, to show how
    fingerprints follow edits.

    The edit replaces the last half of a text (rounded down) by as much of the
    beginning of the next document, in descending order of id.  Returns one row for
    each input row: ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the
    edited text and to the next document.  A null text is empty; texts without words have
    a fingerprint of empty cells.  Repeated ids follow each other; rows without id come last.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = cut_lineage(following_rows(texts.select("row", "id", F.length("text").alias("n_chars"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    gifts = (order.select(F.col("next_row").alias("row"), F.col("row").alias("to"), half.alias("half"))
             .hint("merge").join(texts.select("row", "text"), "row")
             .select(F.col("to").alias("row"), F.substring("text", F.lit(1), F.col("half")).alias("gift")))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.col("gift"))
    both = (texts.select("row", "text").join(order.hint("merge"), "row").join(gifts.hint("merge"), "row")
            .select("row", "next_row", "id", "n_chars", "text", edited.alias("edited")))
    versions = both.select("row", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v"))
    marks = (fingerprint_rows(versions.select("row", "v.version", "v.text"), ["row", "version"]).groupBy("row")
             .agg(*[F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(f"f{v}") for v in (0, 1)]))
    empty = F.array().cast("array<int>")
    marked = cut_lineage(both.select("row", "next_row", "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
                         .join(marks.hint("merge"), "row", "left")
                         .withColumns({name: F.coalesce(name, empty) for name in ("f0", "f1")}))
    after = marked.select(F.col("row").alias("next_row"), F.col("f0").alias("next"))
    return (marked.join(after.hint("merge"), "next_row")
            .select(F.col("id").alias(id_col), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                    F.array_join("f0", " ").alias("fingerprint"), F.array_join("f1", " ").alias("edited_fingerprint"),
                    likeness(F.col("f0"), F.col("f1")).alias("near_edited"),
                    likeness(F.col("f0"), F.col("next")).alias("near_next")))
