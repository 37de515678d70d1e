"""Tell the language of a text from its words, backing off to characters.

A word seen in training scores, per language, the log of its frequency there.
An unseen word is covered from its start by the longest known pieces of at
most four characters: where no piece of that length is known, a shorter one is
tried. Its score is the mean of its pieces' log frequencies, so one unseen
word weighs as much as one known word. A text's language has the highest sum.

Training counts words and pieces with Spark. It may use a sample of the
labelled texts, whose size is a parameter; the model then has a bounded size,
whatever the corpus. Every word of every text is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_PIECE = 4
#: A text's evidence counts as that of so many words at most, so that scores of long texts stay below 1.
EVIDENCE_WORDS = 8
_WORDS = regex.compile(r"\p{L}+").findall


def lowered_words(text: Column) -> Column:
    """Runs of letters, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")


def word_counts(labelled: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word``, ``n`` for words seen ``least`` times or more in
    labelled texts, and under ``piece`` the same for pieces of one to four
    characters, counted over all words."""
    words = (labelled.select("lang", F.explode(lowered_words(F.col("text"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    starts = F.sequence(F.lit(1), F.length("word"))
    pieces = F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_PIECE), F.length("word") - at + 1)),
        lambda size: F.substring("word", at, size))))
    cut = (words.select("lang", "n", F.explode(pieces).alias("word")).groupBy("lang", "word")
           .agg(F.sum("n").alias("n")))
    return (words.withColumn("piece", F.lit(False)).unionByName(cut.withColumn("piece", F.lit(True)))
            .where(F.col("n") >= least))


class LanguageModel:
    """Log frequencies per language for words and for character pieces."""

    def __init__(self, counts: Iterable[tuple[str, str, int, bool]]) -> None:
        rows = sorted(counts)
        self.languages = sorted({lang for lang, *_ in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        sums: dict[object, list[int]] = {}
        seen: tuple[dict, dict] = ({}, {})  # words, pieces
        for lang, text, n, piece in rows:
            seen[piece].setdefault(text, [0] * len(place))[place[lang]] = n
            # Pieces of one length are compared with each other only.
            total = sums.setdefault(len(text) if piece else "words", [0] * len(place))
            total[place[lang]] += n
        self.words, self.pieces = (
            {text: tuple(math.log((n + 0.5) / (total + 1))
                         for n, total in zip(ns, sums[len(text) if piece else "words"]))
             for text, ns in table.items()}
            for piece, table in enumerate(seen))

    def unseen(self, word: str) -> tuple[float, ...]:
        """Mean log frequencies of the longest known pieces that cover ``word``
        (0 for every language where not one character is known)."""
        at, found = 0, []
        while at < len(word):
            for size in range(min(LONGEST_PIECE, len(word) - at), 0, -1):
                if scores := self.pieces.get(word[at:at + size]):
                    found.append(scores)
                    break
            at += size
        return tuple(sum(x) / len(found) for x in zip(*found)) if found else (0.0,) * len(self.languages)

    def predict(self, text: str | None, kept: dict | None = None) -> tuple[str, float]:
        """The language and its probability (0 to 1); ``und`` and 0 for a text
        without a letter, or if nothing was learned. ``kept`` stores the
        scores of unseen words between calls."""
        words = _WORDS(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        kept = {} if kept is None else kept
        if len(kept) > 200_000:
            kept.clear()
        scores = []
        for word in words:
            score = self.words.get(word) or kept.get(word)
            if score is None:
                score = kept[word] = self.unseen(word)
            scores.append(score)
        sums = [sum(x) for x in zip(*scores)]
        best = max(range(len(sums)), key=sums.__getitem__)
        weight = min(len(words), EVIDENCE_WORDS) / len(words)
        return self.languages[best], 1 / sum(math.exp((x - sums[best]) * weight) for x in sums)


def learn_languages(labelled: DataFrame, most_texts: int = 10_000, least: int = 3) -> LanguageModel:
    """A model from ``text`` and ``lang``, where neither is null.

    Of more than ``most_texts`` texts about that many are used, chosen by a
    hash of the text. Words and pieces rarer than ``least`` are left out.
    """
    labelled = labelled.select("text", "lang").dropna()
    texts = labelled.count()
    if texts > most_texts:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * most_texts // texts)
    return LanguageModel(tuple(row) for row in word_counts(labelled, least).collect())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` by its ``text``.

    A null text, or one without a letter, gets ``und`` and 0. Columns of those
    names are replaced, repeated rows get the same result, and an empty table
    stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, kept = cloudpickle.loads(shared.value), {}
        for texts in batches:
            yield pd.DataFrame([own.predict(text, kept) for text in texts], columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("_found", predicted("text"))
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
