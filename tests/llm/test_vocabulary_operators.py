"""Spelling variants, collocations and token files against plain Python on texts made up for these tests."""

import collections
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import collocations
from marquee.llm.collocations import top_collocations
from marquee.llm.spelling import near_words


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j] + (x != y), old[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("group_words", [3, 20_000])
def test_near_words_equal_every_pair(spark, group_words):
    rng = random.Random(7)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 7))) for _ in range(250)} | {"a" * 300, "a" * 301, "🙂b"}
    n = {word: rng.randint(1, 5) for word in words}
    want = {}
    for word in words:
        near = [other for other in words if edits(word, other) == 1]
        if near:
            best = min(near, key=lambda other: (-n[other], other))
            want[word] = (len(near), n[best], best)
    got = near_words(spark.createDataFrame(list(n.items()), "word string, n long"), group_words=group_words).collect()
    assert {r.word: (r.n_near, r.top_n, r.top) for r in got} == want and len(got) == len(want)


def brute_collocations(rows, least, top):
    found, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        common, ranked = {phrase: a for phrase, a in f.items() if a >= least and len(phrase) > 1}, []
        for phrase, a in common.items():
            text = f" {' '.join(phrase)} "
            if any(len(other) > len(phrase) and 100 * b >= 80 * a and text in f" {' '.join(other)} " for other, b in common.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, text[1:-1].encode(), left, right))
        out += [(lang, at + 1, phrase.decode(), -a, left, right, n[lang], -score)
                for at, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    huge = 3 * 10**15 + 1
    stripes = [("en", "", None, 10**17), ("en", "", "a", huge), ("en", "", "b", huge + 1), ("en", "a", "b", huge - 1)]
    monkeypatch.setattr(collocations, "merged_stripes", lambda *_, **__: spark.createDataFrame(
        stripes, "lang string, prefix string, next string, n long"))
    row = top_collocations(spark.range(1)).first()
    assert (row.a, row.l, row.r, row.score) == (huge - 1, huge, huge + 1, 2_000_000 * (huge - 1) // (2 * huge + 1))
