"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics are grown on labelled documents.  Every path in
them is a rule: a conjunction of threshold tests.  A logistic regression with an L1
penalty gives most rules no weight, and the few others become one column expression
that scores any number of documents without Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage

#: A rule is a list of tests (statistic, is it at most the threshold?, threshold).
Rule = tuple[tuple[str, bool, float], ...]

CHARACTERS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "symbols": "#$%&*|<>{}[]\\^~=+_@/",
    "marks": "!?",
    "stops": ".,;:",
    "breaks": "\n",
}


def text_statistics(text: Column) -> Column:
    """Statistics of a whole text: an array of one struct of numbers.  Shares are per character or word.

    The passes over the text (its words, and the few characters that are counted) are the elements of an
    array, so each is made once however many statistics use it.
    """
    text = F.coalesce(text, F.lit(""))
    others = "[^" + re.escape("".join(CHARACTERS.values())) + "]+"
    passes = F.struct(F.length(text).alias("length"), F.split(text, r"\s+").alias("words"),
                      F.regexp_replace(text, others, "").alias("counted"))

    def statistics(seen: Column) -> Column:
        length, words, counted = seen["length"], seen["words"], seen["counted"]
        shares = [((F.length(counted) - F.length(F.translate(counted, characters, "")))
                   / F.greatest(length, F.lit(1))).alias(name) for name, characters in CHARACTERS.items()]
        return F.struct(*shares, F.log2(length + F.lit(1.0)).alias("length"),
                        (length / F.size(words)).alias("word_length"),
                        (F.size(F.array_distinct(words)) / F.size(words)).alias("distinct_words"))

    return F.transform(F.array(passes), statistics)


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The path to every node of the trees that a forest's ``toDebugString`` prints."""
    rules, path = [], []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.Ee]+)\)", line)
        if test:
            indent, feature, sign, threshold = test.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), (names[int(feature)], sign == "<=", float(threshold))))
            rules.append(tuple(sorted({step for _, step in path})))
        elif "Tree" in line:
            path = []
    return list(dict.fromkeys(rules))


def holds(rule: Rule, within: str = "") -> Column:
    """1.0 where every test of the rule holds, else 0.0.  Statistics are columns, or fields of the struct ``within``."""
    value = {name: F.col(f"{within}.{name}" if within else name) for name, _, _ in rule}
    tests = [value[name] <= threshold if below else value[name] > threshold for name, below, threshold in rule]
    condition = tests[0]
    for test in tests[1:]:
        condition &= test
    return F.when(condition, 1.0).otherwise(0.0)


def fit_rules(labelled: DataFrame, names: list[str], *, trees: int = 10, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that matter for ``label`` (0.0 or 1.0).

    Without rows of both labels there is no rule, and the intercept gives their share
    (one half without any row)."""
    found = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(found) < 2:
        return (0.0 if not found else 10.0 if 1.0 in found else -10.0), {}
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return 0.0, {}
    rows = labelled.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(rows)
    return model.intercept, {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w}


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """The columns of ``docs`` and ``score``, the chance (0 to 1) that a document is
    of good quality, for every row of ``docs``.

    ``labels`` (``id_col``, ``label_col`` 0 or 1) are the documents to learn from; at most
    about ``max_labelled`` of them are used, chosen by a hash of the id.  Statistics and
    scores cover the whole text of every document.  A null text counts as empty and is
    scored like any other.  Labels that are null or have no document are ignored.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    share = max_labelled / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(marks, "id")
                           .select("label", F.inline(text_statistics(F.col("text")))))
    intercept, weights = fit_rules(labelled, labelled.columns[1:])
    # Statistics are in a struct that no column of docs can clash with.  As the rows of a generator,
    # they are computed once, not again for every rule or filter that uses them.
    score = F.lit(float(intercept))
    measured = "__statistics"
    for rule, weight in weights.items():
        score += holds(rule, measured) * weight
    others = [docs[name] for name in docs.columns if name != "score"]
    return (docs.select(*others, F.explode(text_statistics(docs[text_col])).alias(measured))
            .withColumn("score", 1 / (1 + F.exp(-score))).drop(measured))
