"""Quality classifier: a sparse ensemble of readable rules.

Simple statistics of each text feed a small forest of shallow trees.  Every
path in a tree is a rule, a conjunction of comparisons; a logistic regression
with an L1 penalty keeps the few rules that matter.  The model is compiled to a
plain column expression over the statistics, so scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, id_remainder, stored
from tessera.session import read_table

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 20_000
STATISTICS = [
    "words", "word_bytes", "distinct_words", "repeated_words", "distinct_lines", "line_words", "upper", "digits",
    "stops", "marks", "bars", "blanks", "longest_word",
]
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,"
BARS = b"|"
BLANKS = b" \t\r\n"
#: ASCII characters that are neither letters, digits, blanks, full stops, commas nor bars.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,|")


def _measure(text: str | None) -> tuple[float, ...]:
    data = (text or "").encode("utf-8", "replace")
    size, words, lines = max(len(data), 1), data.lower().split(), data.splitlines()
    n = max(len(words), 1)
    share = [(len(data) - len(data.translate(None, chars))) / size for chars in (UPPER, DIGITS, STOPS, MARKS, BARS, BLANKS)]
    return (
        float(len(words)), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1), *share, float(max(map(len, words), default=0)),
    )


def statistics(text: Column) -> Column:
    """Struct of the statistics of a text: counts, mean lengths, and shares of words, lines and bytes.

    A null text counts as empty.
    """

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=STATISTICS)

    # Marked so that a filter on the score does not compute the statistics twice.
    return measure.asNondeterministic()(text)


Comparison = tuple[str, str, float]


@dataclass
class Rules:
    """Weighted rules; ``bias`` is the log-odds of a text that meets none."""

    bias: float
    weighted: list[tuple[tuple[Comparison, ...], float]]

    def probability(self, stats: str) -> Column:
        """Column expression over the statistics in struct column ``stats``."""
        total = F.lit(self.bias)
        for rule, weight in self.weighted:
            total = total + F.when(condition(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def condition(rule: tuple[Comparison, ...], stats: str) -> Column:
    """A rule as a boolean column."""
    out = F.lit(True)
    for name, sign, bound in rule:
        value = F.col(f"{stats}.{name}")
        out = out & (value <= bound if sign == "<=" else value > bound)
    return out


def tree_rules(description: str, names: list[str]) -> set[tuple[Comparison, ...]]:
    """All paths from a tree's root, inner nodes included, read from its printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def fit(
    labelled: DataFrame, *, sample_rows: int = SAMPLE_ROWS, trees: int = 8, depth: int = 3, penalty: float = 0.002
) -> Rules:
    """Learn from rows with ``text`` and ``quality`` (0 or 1), about ``sample_rows`` of them.

    Without rows of both labels there are no rules, and every text has the
    probability of the one label (1 without any).
    """
    rows = labelled.where("quality is not null").select("doc_id", "text", "quality")
    sample = bounded_sample(rows, "doc_id", sample_rows).select(
        F.col("quality").cast("double").alias("label"), statistics(F.col("text")).alias("stats")
    )
    sample = stored(sample.select("label", "stats.*").coalesce(8), "quality-sample").cache()
    seen = {r["label"] for r in sample.select("label").distinct().collect()}
    if seen != {0.0, 1.0}:
        return Rules(-30.0 if seen == {0.0} else 30.0, [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)))
    if not rules:
        share = min(max(sample.agg(F.avg("label")).first()[0], 1e-6), 1 - 1e-6)
        return Rules(math.log(share / (1 - share)), [])
    row = sample.select("label", F.struct(*STATISTICS).alias("stats"))
    met = row.select("label", *[condition(r, "stats").cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50)
    model = lasso.fit(met.select("label", "features"))
    sample.unpersist()
    weights = model.coefficients.toArray()
    return Rules(float(model.intercept), [(r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6])


def score_rows(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs`` as struct ``row`` with their ``score``, the probability of good quality."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, statistics(F.col("text")).alias("stats")).select("row", rules.probability("stats").alias("score"))


def _labelled(spark: SparkSession, docs: DataFrame, folder: str, labels_from: Column) -> DataFrame:
    """Texts to learn from, chosen in the narrow label table and found without moving the other texts."""
    labels = read_table(spark, folder, "labels").where(labels_from & F.col("quality").isNotNull())
    chosen = bounded_sample(labels.select("doc_id", "quality"), "doc_id", SAMPLE_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``threshold``, unchanged; learns from all labels in ``folder``."""
    rules = fit(_labelled(spark, docs, folder, F.lit(True)))
    return score_rows(docs, rules).where(F.col("score") >= threshold).select("row.*")


def score_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds.

    ``held_out`` marks the fold whose labels were not used.
    """
    held_out = id_remainder("doc_id", 5) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_rows(docs, fit(_labelled(spark, docs, folder, ~held_out))).select("row.doc_id", "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
