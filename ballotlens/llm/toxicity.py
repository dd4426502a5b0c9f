"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each classifier sees the words
of the text and the probabilities of all categories before it. So that it learns
from probabilities as they will be in use, and not from those a classifier gives
texts it was fitted on, the training rows get theirs out of fold: from
classifiers fitted on the other folds.

Classifiers are fitted on a bounded sample of labelled rows; every document is
then scored on its whole text, inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.words import text_or_empty
from ballotlens.runtime import shared_root


#: The sample is small and read often, so it lies in few partitions.
SAMPLE_PARTITIONS = 6
#: One word in about ten thousand reaches this by chance.
LEAST_CHI = 15.0


@dataclass
class ToxicityChain:
    """A fitted chain. ``links`` holds, for each category, its model or, if the
    training rows had one class only, that class as a constant probability."""

    vocabulary: Model | None
    links: list[tuple[str, Model | float]] = field(default_factory=list)

    def annotate(self, docs: DataFrame) -> DataFrame:
        """(row, p_<category>, ...): every row of ``docs`` as a struct, with its
        probabilities. A null text counts as empty."""
        rows = with_words(docs.select(F.struct("*").alias("row"), text_or_empty())).drop("text")
        if self.vocabulary:
            rows = self.vocabulary.transform(rows).drop("words")
        before: list[str] = []
        for category, model in self.links:
            rows = predicted(rows, category, model, before)
            before.append(f"p_{category}")
        return rows.select("row", *before)

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, p_<category>, ...) for every row of ``docs``."""
        return self.annotate(docs).select(F.col("row.doc_id").cast("long").alias("doc_id"), *[f"p_{c}" for c, _ in self.links])


def with_words(rows: DataFrame) -> DataFrame:
    """Adds ``words``: the distinct lower-case words of ``text``."""
    return rows.withColumn("words", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))


def _features(rows: DataFrame, before: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["counts", *before], outputCol="features").transform(rows)


def predicted(rows: DataFrame, category: str, model: Model | float, before: list[str]) -> DataFrame:
    """Adds ``p_<category>``."""
    if isinstance(model, float):
        return rows.withColumn(f"p_{category}", F.lit(model))
    scored = model.transform(_features(rows, before))
    scored = scored.withColumn(f"p_{category}", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def telling_words(rows: DataFrame, categories: list[str], least_documents: int, max_words: int) -> list[str]:
    """The words whose documents differ most from the average in any category, by the
    chi-squared statistic, leaving out those that chance explains."""
    sums = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    held = rows.select(F.explode("words").alias("word"), *categories).groupBy("word")
    held = held.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where(F.col("n") >= least_documents)
    chis = []
    for category in categories:
        share = sums[category] / sums["n"]
        spread = share * (1 - share) * F.col("n") * (1 - F.col("n") / (sums["n"] + 1))
        chis.append(F.when(spread > 0, F.pow(F.col(category) - share * F.col("n"), 2) / spread).otherwise(0.0))
    chi = F.greatest(*chis, F.lit(0.0))
    top = held.select("word", chi.alias("chi")).where(F.col("chi") >= LEAST_CHI).orderBy(F.desc("chi"), "word").limit(max_words)
    return [row.word for row in top.collect()]


def _fit(rows: DataFrame, category: str, before: list[str], regularisation: float) -> Model | float:
    least, most = rows.agg(F.min(category), F.max(category)).first()
    if least is None or least == most:
        return float(most or 0)
    learner = LogisticRegression(labelCol=category, regParam=regularisation, maxIter=25)
    return learner.fit(_features(rows, before))


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 20_000, folds: int = 3,
    least_documents: int = 5, max_words: int = 2_000, regularisation: float = 1e-3,
) -> ToxicityChain:
    """Fit a chain over ``categories``, 0/1 columns of ``labels``, in that order.

    About ``max_rows`` labelled documents are used, chosen by a hash of their
    doc_id. The vocabulary holds the ``max_words`` words that tell most about the
    categories, among those in at least ``least_documents`` documents. Rows with a null doc_id, text or label are
    not used. Without usable rows every probability is 0.
    """
    shared_root(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    # The sample's size is bounded by max_rows, so it can go to every task.
    sample = F.broadcast(known.where(draw < int(share * 1_000_000)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    rows = with_words(texts.join(sample, "doc_id")).drop("text")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(folds)))
    rows = rows.repartition(SAMPLE_PARTITIONS).checkpoint()
    if rows.isEmpty():
        return ToxicityChain(None, [(category, 0.0) for category in categories])
    words = telling_words(rows, categories, least_documents, max_words)
    if not words:
        return ToxicityChain(None, [(category, rows.agg(F.avg(category)).first()[0]) for category in categories])
    vocabulary = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="counts")
    vocabulary.setBinary(True)
    rows = vocabulary.transform(rows).drop("words").checkpoint()
    chain, before = ToxicityChain(vocabulary), []
    for category in categories:
        chain.links.append((category, _fit(rows, category, before, regularisation)))
        if category != categories[-1]:
            held_out = [
                predicted(rows.where(F.col("fold") == k), category, _fit(rows.where(F.col("fold") != k), category, before, regularisation), before)
                for k in range(folds)
            ]
            rows = reduce(DataFrame.unionByName, held_out).checkpoint()
        before.append(f"p_{category}")
    return chain
