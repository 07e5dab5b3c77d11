"""Secrets in text: known forms, and any token that looks random.

Known forms are assignments to names like ``password``, access key ids and long
hexadecimal numbers.  All other long tokens go through a battery of randomness
tests for the encoding their characters suggest (hexadecimal, base 32, 36, 62 or 64):

* chi-squared: are characters spread evenly over the alphabet, unlike in words?
* runs: do letters, capitals and digits alternate as often as chance has it?
* serial correlation: does a character predict the next, as in counted sequences?

The first two give the chance that ordinary words look as random as the token.
A false-discovery threshold for each length class, computed over all tokens of the
corpus, decides which tokens to report: short tokens must look more random where
many words of their length exist.

Everything is a built-in column function, and texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage

#: Secret forms by kind, in the order in which spans that start together are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 6

#: Tokens tested for randomness, and what any of them has.
TOKEN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
LONG_RUN = r"[A-Za-z0-9+/_-]{20}"

#: Chance that two letters of a European text are equal, and that the next
#: character of an identifier is of another class.
WORD_REPEAT = 0.065
WORD_CHANGE = 0.15


def matches(text: Column, pattern: str, kind: int, surprise: Callable[[Column], Column]) -> Column:
    """All non-overlapping matches in text order as an array of (at, kind, gap, length, surprise).
    ``gap`` counts the code points since the match before, so running sums give positions.
    ``surprise`` gets the matched text; matches for which it is null do not count."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), F.length(g).alias("gap")))
    return F.transform(pairs, lambda pair, at: F.struct(
        at.alias("at"), F.lit(kind).alias("kind"), pair["gap"].alias("gap"), F.length(pair["value"]).alias("length"),
        surprise(pair["value"]).cast("int").alias("surprise")))


def _tail(z: Column) -> Column:
    """-log10 of the chance that a standard normal number is above ``z`` (0 for negative z)."""
    z = F.greatest(z, F.lit(0.0))
    scale = 0.661 * z + 0.339 * F.sqrt(z * z + 5.51)
    return (z * z / 2 + F.ln(scale * math.sqrt(2 * math.pi))) / math.log(10)


def randomness(token: Column) -> Column:
    """How surprising the token would be as a word: -log10 of the chance; 0 if its
    characters predict each other."""
    n = F.length(token)
    symbols = (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+=*$"), 32)
               .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).when(token.rlike("^[0-9A-Za-z]+$"), 62).otherwise(64))
    letters = F.split(token, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + F.pow(
        n - F.length(F.replace(token, letter, F.lit(""))), F.lit(2)))
    chi = symbols * squares / n - n
    expected = symbols - 1 + (n - 1) * (symbols * WORD_REPEAT - 1)
    even = (expected - chi) / (symbols * F.sqrt(2 * WORD_REPEAT * (n - 1) / n))
    changes = F.regexp_count(token, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    mixed = (changes - (n - 1) * WORD_CHANGE) / F.sqrt((n - 1) * WORD_CHANGE * (1 - WORD_CHANGE))
    codes = F.transform(letters, lambda letter: F.ascii(letter).cast("double"))
    total = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x)
    square = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x * x)
    product = F.aggregate(F.zip_with(codes, F.slice(codes, F.lit(2), n), lambda x, y: x * y), F.lit(0.0),
                          lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    variance = square - total * total / n
    serial = F.abs(product - total * total / n) / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)
    return F.when((serial > 4) | ~token.rlike("[0-9]") | ~token.rlike("[A-Za-z]"), 0.0).otherwise(
        _tail((even + mixed) / math.sqrt(2)))


def discovery_thresholds(tokens: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class (``size``) the least ``surprise``, in tenths, at which at most
    ``false_share`` of the reported tokens are expected to be words (Benjamini-Hochberg).
    The counts collected are at most 400 for each of about twenty classes."""
    counts: dict[int, dict[int, int]] = {}
    for size, surprise, n in tokens.groupBy("size", "surprise").agg(F.count("*")).collect():
        counts.setdefault(size, {})[surprise] = n
    found = {}
    for size, own in counts.items():
        total, above = sum(own.values()), 0
        for surprise in sorted(own, reverse=True):
            above += own[surprise]
            if total * 10 ** (-surprise / 10) <= false_share * above:
                found[size] = surprise
    return found


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = 0.001) -> DataFrame:
    """``id_col`` and ``spans`` for every row: an array of (start, kind, end), ordered by
    start and then by kind, an index into ``KINDS``.  Positions count code points; ends are exclusive.

    Kinds overlap as they occur, except that a random token is only reported where no
    other kind is.  A null or empty text has no spans.  Rows are not combined, whatever their ids.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<at:int,kind:int,gap:int,length:int,surprise:int>>")
    has_run = text.rlike(LONG_RUN)
    assigned = lambda value: F.when(F.length(F.regexp_extract(value, ASSIGN, 1)) >= MIN_ASSIGNED, 0)
    always = lambda value: F.lit(0)
    tested = lambda value: F.least(F.floor(randomness(value) * 10), F.lit(400))
    hits = F.concat(F.when(text.rlike(ASSIGN), matches(text, ASSIGN, 0, assigned)).otherwise(none),
                    F.when(text.contains("AKIA"), matches(text, ACCESS, 1, always)).otherwise(none),
                    F.when(has_run, matches(text, HEX, 2, always)).otherwise(none),
                    F.when(has_run, matches(text, TOKEN, 3, tested)).otherwise(none))
    found = cut_lineage(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), hits.alias("hits")))
    size = F.floor(F.log2("length")).cast("int")
    least = discovery_thresholds(found.select(F.inline("hits")).where("kind = 3").select(size.alias("size"), "surprise"), false_share)
    bars = F.create_map(*[F.lit(x) for pair in ({-1: 0} | least).items() for x in pair])

    # One row for each hit; rows without any keep one, so that every document stays.
    each = found.select("id", "row", F.explode_outer("hits").alias("hit")).select("id", "row", "hit.*").repartition("row")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("at")).cast("int")
    each = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    known = (F.col("kind") < 3) & F.col("surprise").isNotNull()
    # A token overlaps a known span that starts before it and ends within or after it, or that starts within it.
    reached = F.max(F.when(known, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    following = F.min(F.when(known, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    free = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True))
    fresh = (F.col("kind") == 3) & (F.col("surprise") >= bars[size])
    each = each.withColumn("free", free)
    span = F.when(known | (fresh & F.col("free")), F.struct("start", "kind", "end"))
    return each.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select(F.col("id").alias(id_col), "spans")
