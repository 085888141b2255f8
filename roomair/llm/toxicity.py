"""A toxicity classifier that doesn't hold group names against a text.

A logistic regression over the words that tell toxic texts from others.  Wherever a
labelled text names a group, a counterfactual copy names another group of the same
kind; the fit penalises every difference between the two scores.  So a name that
happens to be frequent in toxic texts can't raise the score of a neutral mention.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import stored

#: Terms that can stand for each other in a sentence without making it more or less toxic.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("old", "young"),
    ("deaf", "blind", "disabled"),
)
#: Most labelled texts and words that the fit uses.
MOST_TEXTS = 20_000
MOST_WORDS = 512
#: A word must be in this many labelled texts, and this many deviations off its expected share.
FEWEST_TEXTS = 3
LEAST_DEVIATION = 3.0
RIDGE = 1.0
#: Weight of the squared score difference between a text and each counterfactual copy.
SWAP_PENALTY = 1.0


@dataclass(frozen=True)
class Classifier:
    """Weights of the words that occur in a text, and the score's constant."""

    weights: dict[str, float]
    constant: float


def words_in(text: Column) -> Column:
    """The distinct lower-case words of a text, letters only."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def swaps(words: set[str]) -> list[tuple[str, str]]:
    """The exchanges of a text's identity terms for others of their kind."""
    return [(term, other) for kind in IDENTITY_TERMS for term in kind if term in words
            for other in kind if other != term]


def fit(rows: list[set[str]], toxic: np.ndarray, vocabulary: list[str], penalty: float = SWAP_PENALTY) -> Classifier:
    """Newton steps for the penalised logistic loss over the presence of ``vocabulary``.

    Swapping two terms changes a linear score by the difference of their weights, so
    the penalty is a quadratic form in the weights.
    """
    number = {word: i for i, word in enumerate(vocabulary)}
    features = np.zeros((len(rows), len(vocabulary) + 1), dtype=np.float32)
    features[:, -1] = 1
    curve = np.diag([RIDGE] * len(vocabulary) + [1e-3]).astype(float)
    for i, words in enumerate(rows):
        features[i, [number[w] for w in words if w in number]] = 1
        for term, other in swaps(words):
            a, b = number[term], number[other]
            curve[[a, b], [a, b]] += penalty
            curve[[a, b], [b, a]] -= penalty
    weights = np.zeros(len(vocabulary) + 1)
    for _ in range(25 if len(rows) else 0):
        score = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        spread = (score * (1 - score)).astype(np.float32) + 1e-6
        step = np.linalg.solve((features * spread[:, None]).T @ features + curve,
                               features.T @ (toxic - score) - curve @ weights)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return Classifier({w: float(weights[i]) for w, i in number.items()}, float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TEXTS) -> Classifier:
    """Learn ``labels`` (``doc_id, toxic``) from about ``most_texts`` labelled texts of ``docs``.

    They are chosen by a hash of their id.  Words are counted by Spark; only those
    that the classifier uses, and their presence in each chosen text, reach the driver.
    """
    labels, steps = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic"), 1 << 20
    limit = steps * most_texts // max(labels.count(), most_texts)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < limit)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(F.col("toxic").cast("int").alias("toxic"), words_in(F.col("text")).alias("words")),
                   "labelled-words")
    whole = texts.agg(F.count("*").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()
    expected = F.col("n") * whole.share
    deviation = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - whole.share) + 1e-9)
    telling = (texts.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= FEWEST_TEXTS)
               .withColumn("deviation", deviation).where(F.col("deviation") >= LEAST_DEVIATION)
               .orderBy(F.desc("deviation"), "word").limit(MOST_WORDS).collect())
    identities = {term for kind in IDENTITY_TERMS for term in kind}
    vocabulary = sorted({row.word for row in telling} | identities)
    known = F.array(*[F.lit(w) for w in vocabulary])
    rows = texts.select("toxic", F.array_intersect("words", known).alias("words")).collect()
    return fit([set(r.words) for r in rows], np.array([r.toxic for r in rows], dtype=float), vocabulary)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score, predicted`` for every text; one without words has the constant's score."""
    weights = {w: x for w, x in classifier.weights.items() if abs(x) > 1e-9} or {"": 0.0}
    known = F.array(*[F.lit(w) for w in weights])
    values = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    found = F.array_intersect(words_in(F.col("text")), known)
    total = F.aggregate(found, F.lit(classifier.constant), lambda s, w: s + values[w])
    return docs.select("doc_id", (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
