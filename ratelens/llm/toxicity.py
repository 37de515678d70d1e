"""Predict toxicity categories with a chain of linear classifiers.

The categories are predicted one after another. Each model is a logistic
regression over the words of a text and the probabilities of all earlier
categories, so that what was found before helps with what comes next. In
training, those earlier probabilities are out-of-fold: they come from models
that did not see the text, as will be the case for new texts.

Spark turns texts into hash values of their words. A model is fitted in one
task, which is enough for the bounded sample it learns from; the models of a
category and its folds are fitted side by side. Every text is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

#: Categories in the order of the chain: poor quality is told first and helps to tell toxic texts.
CATEGORIES = ("poor", "toxic")
FOLDS = 3
#: A text counts as toxic if it is more likely so than not.
TOXIC_FROM = 0.5
#: Texts that a learning step looks at, how often all are looked at, and the least number of steps.
STEP_TEXTS, PASSES, LEAST_STEPS = 256, 12, 600
#: Step size and the evidence that a word needs before it counts.
RATE, THRESHOLD = 1.0, 0.5


def word_hashes(text: Column, features: int) -> Column:
    """The different runs of letters of a text, in lower case, each as one of
    ``features`` numbers; none for a null text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(features)).cast("int")))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values, given where rows start and end."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def probabilities(weights: np.ndarray, words: np.ndarray, offsets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Of each row, given its words' hashes and earlier probabilities. The last
    weights are those of the earlier categories and of a constant."""
    rest = weights[len(weights) - earlier.shape[1] - 1:]
    margin = row_sums(weights[words], offsets) + earlier @ rest[:-1] + rest[-1]
    with np.errstate(over="ignore"):  # a very unlikely category has probability 0
        return 1 / (1 + np.exp(-margin))


def fitted_weights(words: np.ndarray, offsets: np.ndarray, earlier: np.ndarray, label: np.ndarray,
                   importance: np.ndarray, features: int) -> np.ndarray:
    """Logistic regression by follow-the-regularised-leader steps: every weight
    has a step size of its own, so rare words are learned as well as frequent
    ones, and stays 0 until there is enough evidence."""
    size = features + earlier.shape[1] + 1
    weights, leader, seen = np.zeros(size), np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)
    for _ in range(max(PASSES, -(-LEAST_STEPS * STEP_TEXTS // len(label)))):
        rows = order.permutation(len(label))
        for at in range(0, len(rows), STEP_TEXTS):
            some = rows[at:at + STEP_TEXTS]
            lengths = offsets[some + 1] - offsets[some]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            own = words[np.arange(ends[-1]) + np.repeat(offsets[some] - ends[:-1], lengths)]
            off = (probabilities(weights, own, ends, earlier[some]) - label[some]) * importance[some]
            gradient = np.bincount(own, np.repeat(off, lengths), size)
            gradient[features:] = [*(off @ earlier[some]), off.sum()]
            touched = np.flatnonzero(gradient)
            g, n = gradient[touched], seen[touched]
            seen[touched] = n + g * g
            leader[touched] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * weights[touched]
            z = leader[touched]
            needed = np.where(touched < features, THRESHOLD, 0)
            weights[touched] = -np.sign(z) * np.maximum(np.abs(z) - needed, 0) * RATE / (1 + np.sqrt(seen[touched]))
    return weights


def columns_of(table: pa.Table | pa.RecordBatch, earlier: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, row offsets and earlier probabilities of rows in Arrow form."""
    lists = table.column("_words")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    known = [table.column(name).to_numpy() if isinstance(table, pa.Table) else
             table.column(name).to_numpy(zero_copy_only=False) for name in earlier]
    return lists.flatten().to_numpy(), offsets, np.stack(known, 1) if known else np.zeros((len(lists), 0))


def fit_category(train: DataFrame, name: str, earlier: list[str], features: int, folds: list[int]) -> dict[int, np.ndarray]:
    """Weights for the 0/1 column ``_is_<name>``, one model per fold that was
    learned without it (-1 leaves out nothing)."""
    def fit(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_place")  # the same result whatever order the rows arrive in
        label, importance = rows.column(f"_is_{name}").to_numpy(), rows.column("_weight").to_numpy()
        weights = fitted_weights(*columns_of(rows, earlier), label, importance, features)
        return pa.table({"without": [key[0].as_py()], "weights": [weights.astype("<f4").tobytes()]})

    without = F.explode(F.array(*map(F.lit, folds)))
    found = (train.select("*", without.alias("_without")).where(F.col("_without") != F.col("_fold"))
             .groupBy("_without").applyInArrow(fit, "without bigint, weights binary").collect())
    return {row["without"]: np.frombuffer(row["weights"], "<f4").astype(float) for row in found}


def with_probability(df: DataFrame, name: str, models: dict[int, np.ndarray], earlier: list[str]) -> DataFrame:
    """Add the probability of one category, by the model learned without the
    row's ``_fold`` (-1 if there is no such column)."""
    shared = df.sparkSession.sparkContext.broadcast(models)
    df = df if "_fold" in df.columns else df.withColumn("_fold", F.lit(-1))
    columns = ["_words", "_fold", *earlier]

    @F.arrow_udf("double")
    def probability(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            batch = pa.RecordBatch.from_arrays(list(arrays), names=columns)
            own = columns_of(batch, earlier)
            folds, found = batch.column("_fold").to_numpy(), np.zeros(len(batch))
            for fold, weights in shared.value.items():
                found = np.where(folds == fold, probabilities(weights, *own), found)
            yield pa.array(found)

    return df.withColumn(name, probability(*columns))


class ToxicityChain:
    """One model per category, in chain order, over ``features`` hash values."""

    def __init__(self, models: dict[str, np.ndarray], features: int) -> None:
        self.models = models
        self.features = features

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the probability of each category to ``docs`` by its ``text``,
        as a column named after the category (one of that name is replaced).

        A null or empty text has none of the learned words and gets what they
        leave over. Repeated rows get the same result; an empty table stays
        empty.
        """
        own = [c for c in docs.columns if c not in self.models]
        # Columns of the models live beside the caller's, packed into one, so that no names clash.
        work = docs.select(F.struct(*own).alias("_row"), word_hashes(F.col("text"), self.features).alias("_words"))
        for i, (name, weights) in enumerate(self.models.items()):
            work = with_probability(work, name, {-1: weights}, list(self.models)[:i])
        return work.select("_row.*", *self.models)


def sampled_labels(labels: DataFrame, categories: tuple[str, ...], most_texts: int) -> DataFrame:
    """About ``most_texts`` rows of ``labels``, with the number of rows each
    stands for as ``_weight``. Every combination of labels gets an equal share
    of the rows; what rare ones leave goes to the others."""
    counts = labels.groupBy(*categories).count().orderBy("count", *categories).collect()
    share, weight, left = F.lit(0.0), F.lit(1.0), most_texts
    for i, row in enumerate(counts):
        own = min(row["count"], left // (len(counts) - i))
        left -= own
        same = F.lit(True)
        for name in categories:
            same = same & (F.col(name) == row[name])
        share = F.when(same, own / row["count"]).otherwise(share)
        weight = F.when(same, row["count"] / max(own, 1)).otherwise(weight)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labels.withColumn("_weight", weight).where(place < share)


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
                   most_texts: int = 20_000, features: int = 1 << 18) -> ToxicityChain:
    """Fit the chain on ``docs`` (doc_id, text) with ``labels`` (doc_id and one
    0/1 column per category).

    Of more than ``most_texts`` labelled documents about that many are used,
    chosen by a hash of their id; so the labels in use are few enough to be
    sent to every task, and texts need no shuffle. Rare labels are chosen more
    often and weigh less, so rare toxic texts are learned from and
    probabilities stay those of all texts. Every word counts, as one of
    ``features`` hash values, so no list of words has to be kept anywhere. Rows
    with a null id, text or label are left out. Without any row, every category
    has probability 0.
    """
    work = new_work_dir(docs.sparkSession, "toxicity")
    labels = labels.select("doc_id", *categories).dropna()
    labels = sampled_labels(labels, categories, most_texts)
    place = F.xxhash64(F.lit("fold"), "text")
    train = stage(docs.select("doc_id", "text").dropna().join(F.broadcast(labels), "doc_id").select(
        word_hashes(F.col("text"), features).alias("_words"), place.alias("_place"),
        F.pmod(place, F.lit(FOLDS)).cast("int").alias("_fold"), "_weight",
        *[F.col(name).cast("double").alias(f"_is_{name}") for name in categories]), f"{work}/words")
    never = np.zeros(features + len(categories) + 1)
    never[-1] = -np.inf

    models: dict[str, np.ndarray] = {}
    for name in categories:
        earlier = list(models)
        folds = list(range(FOLDS)) if name != categories[-1] else []
        found = fit_category(train, name, earlier, features, [-1, *folds])
        if not found:
            return ToxicityChain({category: never for category in categories}, features)
        models[name] = found.pop(-1)
        if folds:  # out-of-fold probabilities for the models to come
            # A fold that holds every text leaves none to learn from; its texts then get the model of all.
            unseen = {fold: found.get(fold, models[name]) for fold in folds}
            train = stage(with_probability(train, name, unseen, earlier), f"{work}/{name}")
    return ToxicityChain(models, features)


def category_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories from ``quality`` and ``toxic``: quality 0 is poor."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ``toxic`` flag and the probabilities it comes from."""
    docs = read_table(spark, data_dir, "documents")
    chain = learn_toxicity(docs, category_labels(read_table(spark, data_dir, "labels")))
    return chain.predict(docs.select("doc_id", "text")).select(
        "doc_id", (F.col("toxic") > TOXIC_FROM).alias("toxic"), F.col("toxic").alias("toxicity"),
        F.col("poor").alias("poor_quality"))
