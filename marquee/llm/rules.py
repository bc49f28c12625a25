"""Quality classifier by a sparse ensemble of rules over text statistics.

Short trees are grown on labelled documents. Every path from a root becomes a
rule, a conjunction of bounds on statistics; a logistic model with an L1 penalty
keeps the few rules that matter. The kept rules are compiled into one column
expression, so scoring runs inside the engine and needs no model at hand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002
SEED = 7
# Words kept for counting repeats sit in one array per text; nothing is cut off.
STATISTICS = ("words", "word_length", "distinct_words", "upper", "symbols", "digits", "distinct_lines", "stops")


def parts(text: Column) -> list[Column]:
    """The text (null: empty), its words and its lines."""
    whole = F.coalesce(text, F.lit(""))
    # A single sign to split at spares the engine a regular expression.
    return [whole, F.split(F.translate(whole, "\n", " "), " "), F.split(whole, "\n")]


def statistics(whole: Column, words: Column, lines: Column) -> Column:
    """The statistics of the ``parts`` of one text, in the order of ``STATISTICS``:
    word count (logarithm), mean word length, share of distinct words, of upper-case
    letters, of symbols, of digits, of distinct lines, and sentence ends per word."""
    share = lambda part, all_: part / F.greatest(all_, F.lit(1))
    return F.array(
        F.log1p(F.size(words).cast("double")),
        share(F.length(whole), F.size(words)),
        share(F.size(F.array_distinct(words)), F.size(words)),
        share(F.regexp_count(whole, F.lit(r"\p{Lu}")), F.length(whole)),
        share(F.regexp_count(whole, F.lit(r"[^\p{L}\p{N}\s.,;:'\"?()-]")), F.length(whole)),
        share(F.regexp_count(whole, F.lit(r"[0-9]")), F.length(whole)),
        share(F.size(F.array_distinct(lines)), F.size(lines)),
        share(F.regexp_count(whole, F.lit(r"[.?!](?=\s|$)")), F.size(words)),
    )


@dataclass(frozen=True)
class Rule:
    """Bounds ``(statistic, is upper bound, value)`` that must all hold."""
    bounds: tuple[tuple[int, bool, float], ...]

    def column(self, stats: Column) -> Column:
        holds = F.lit(True)
        for index, upper, value in self.bounds:
            stat = stats[index]
            holds = holds & (stat <= value if upper else stat > value)
        return holds.cast("double")


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 as an expression over the array column ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + rule.column(stats) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def tree_rules(model) -> list[Rule]:
    """Every path of every tree, from the root to each node below it, once."""
    found: dict[Rule, None] = {}

    def walk(node, bounds: tuple) -> None:
        if bounds:
            found[Rule(tuple(sorted(bounds)))] = None
        if node.subtreeDepth():
            split = node.split()
            bound = (split.featureIndex(), split.threshold())
            walk(node.leftChild(), bounds + ((bound[0], True, bound[1]),))
            walk(node.rightChild(), bounds + ((bound[0], False, bound[1]),))

    for tree in model.trees:
        walk(tree._java_obj.rootNode() if hasattr(tree, "_java_obj") else tree._call_java("rootNode"), ())
    return list(found)


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> RuleModel:
    """Fit on at most ``limit`` rows of ``labels`` (``doc_id, label`` 0 or 1).
    Documents labelled more than once count by their mean label, rounded. Without
    labels of both kinds the model is the constant share of label 1 (1 if none)."""
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .groupBy("doc_id").agg(F.round(F.avg("label")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most `limit` ids and labels are sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held = rows.select("doc_id", "label", statistics(*parts(F.col("text"))).alias("stats")).orderBy("doc_id", "stats").toPandas()
    if held["label"].nunique() < 2:
        share = float(held["label"].mean()) if len(held) else 1.0
        return RuleModel(20.0 if share >= 0.5 else -20.0, ())
    spark = docs.sparkSession
    frame = spark.createDataFrame([(float(y), [float(v) for v in s]) for y, s in zip(held["label"], held["stats"])],
                                  "label double, stats array<double>").coalesce(1)
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5,
                                   featureSubsetStrategy="onethird")
    rules = tree_rules(trees.fit(frame.select("label", array_to_vector("stats").alias("features"))))
    if not rules:
        return RuleModel(20.0 if held["label"].mean() >= 0.5 else -20.0, ())
    marked = frame.select("label", array_to_vector(F.array(*[r.column(F.col("stats")) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    fitted = lasso.fit(marked)
    weights = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6]
    return RuleModel(float(fitted.intercept), tuple(weights))


def score(docs: DataFrame, model: RuleModel, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``score`` from 0 to 1 and ``predicted``
    for every document with an id; null and empty texts are scored as empty."""
    stats = docs.where(F.col("doc_id").isNotNull()).select("doc_id", *keep, statistics(*parts(F.col("text"))).alias("_stats"))
    scored = stats.select("doc_id", *keep, model.score(F.col("_stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def in_third(doc_id: Column) -> Column:
    """Whether a document belongs to the third of rows held out for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def accepted(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with all their columns, without those predicted to be of label 0.
    Null and empty texts are scored as empty; rows without an id are scored too."""
    # As arguments of a lambda, words and statistics are computed once, not for every use.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    named = F.struct(*[c.alias(n) for c, n in zip(parts(F.col("text")), ("whole", "words", "lines"))])
    stats = lambda text: once(statistics(text["whole"], text["words"], text["lines"]), model.score)
    return docs.where(once(named, stats) >= 0.5)
