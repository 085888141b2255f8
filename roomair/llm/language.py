"""Language identification for whole texts that may mix languages.

Every word is scored against each language by the letter triples that it holds.
Its script rules out the languages that aren't written in it.  The Viterbi path
over the words, with a penalty for each switch, then labels spans: a foreign word
stays in its surroundings, a foreign sentence becomes a span of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most documents that each language is learned from.
MOST_DOCS = 20_000
SWITCH_PENALTY = 20.0
#: What a word in another script costs a language.
OTHER_SCRIPT = 50.0
#: Share of a language's letters from which a script counts as its own.
SCRIPT_SHARE = 0.01
TRIPLES = 1 << 16
UNDETERMINED = "und"

#: The last code point of each script's range, and the script's number; letters elsewhere are script 0.
SCRIPT_RANGES = (
    (0x024F, 1),  # Latin
    (0x036F, 0),
    (0x03FF, 2),  # Greek
    (0x052F, 3),  # Cyrillic
    (0x058F, 4),  # Armenian
    (0x05FF, 5),  # Hebrew
    (0x077F, 6),  # Arabic
    (0x08FF, 0),
    (0x0DFF, 7),  # Indic
    (0x0E7F, 8),  # Thai
    (0x10FF, 0),
    (0x11FF, 9),  # Hangul
    (0x1DFF, 0),
    (0x1EFF, 1),  # Latin
    (0x1FFF, 2),  # Greek
    (0x303F, 0),
    (0x30FF, 10),  # Kana
    (0x33FF, 0),
    (0x9FFF, 11),  # Han
    (0xABFF, 0),
    (0xD7FF, 9),  # Hangul
    (0x1FFFF, 0),
    (0x3FFFF, 11),  # Han
    (0x10FFFF, 0),
)
SCRIPTS = 12


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: the lower-case letter (0: no letter), and its script.

    Above 65535 a styled form, such as a mathematical bold letter, counts as the plain letter.
    """
    lower = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for c, letter in enumerate(map(chr, range(len(lower)))):
        if letter.isalpha():
            lower[c] = ord((letter if c < 1 << 16 else normalize("NFKC", letter)).lower()[0])
    plain = np.arange(len(lower))
    plain[1 << 16:] = lower[1 << 16:]
    ends = np.array([end for end, _ in SCRIPT_RANGES])
    scripts = np.array([script for _, script in SCRIPT_RANGES], dtype=np.uint8)
    return lower, scripts[np.searchsorted(ends, plain)]


def _triples(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter its triple's bucket and script, and where words start among the letters."""
    lower, scripts = _letters()
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    padded = np.zeros(len(points) + 2, dtype=np.uint32)
    padded[1:-1] = lower[points]
    at = np.flatnonzero(padded[1:-1])
    before, here, after = padded[at], padded[at + 1], padded[at + 2]
    mixed = (before * np.uint32(0x9E3779B1)) ^ (here * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), scripts[points[at]], np.flatnonzero(before == 0)


@dataclass(frozen=True)
class Languages:
    """What was learned: names, the triples' log shares per language, and the scripts of each."""

    names: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A row of scores for each word, and the words' numbers of letters."""
        triples, scripts, starts = _triples(text)
        if not len(starts) or not self.names:
            return np.zeros((0, len(self.names))), np.zeros(0, dtype=int)
        scores = np.add.reduceat(self.weights[triples], starts, axis=0).astype(np.float64)
        # A script that no language uses rules none out.
        other = ~self.scripts[scripts[starts]]
        other &= ~other.all(axis=1, keepdims=True)
        return scores - OTHER_SCRIPT * other, np.diff(starts, append=len(triples))

    def spans(self, text: str | None, penalty: float = SWITCH_PENALTY) -> list[tuple[int, int, str, int]]:
        """The labelled spans: first word, end, language and letters."""
        scores, letters = self.word_scores(text)
        if not len(scores):
            return []
        path = best_path(scores, penalty)
        first = np.flatnonzero(np.diff(path, prepend=-1))
        sizes = np.add.reduceat(letters, first)
        return [(int(a), int(b), self.names[path[a]], int(n))
                for a, b, n in zip(first, [*first[1:], len(path)], sizes)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most letters in its spans, and its share of them."""
        total: dict[str, int] = {}
        for _, _, name, letters in self.spans(text):
            total[name] = total.get(name, 0) + letters
        if not total:
            return UNDETERMINED, 0.0
        name = max(total, key=lambda n: (total[n], n))
        return name, total[name] / sum(total.values())


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of the words with the highest summed score less ``penalty`` per switch."""
    whole = scores.sum(axis=0)
    main = int(whole.argmax())
    gain = np.cumsum(scores - scores[:, [main]], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    if (gain - low).max() <= penalty / 2:
        # No stretch gains enough in another language to pay for its switches.
        return np.full(len(scores), main)
    count = scores.shape[1]
    best, come = [0.0] * count, []
    for row in scores.tolist():
        top = max(range(count), key=best.__getitem__)
        switch = best[top] - penalty
        come.append([top if switch > b else k for k, b in enumerate(best)])
        best = [s + (switch if switch > b else b) for s, b in zip(row, best)]
    label, path = max(range(count), key=best.__getitem__), np.empty(len(scores), dtype=np.int64)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = label
        label = come[i][label]
    return path


def learn_languages(docs: DataFrame, most_docs: int = MOST_DOCS) -> Languages:
    """Learn every ``lang`` of ``docs`` (``doc_id, text, lang``) from about ``most_docs`` documents of each.

    Documents are chosen by a hash of their id.  Rows without a ``lang`` or a text
    teach nothing.  Only summed counts, at most one per language and triple, reach
    the driver.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    names = tuple(sorted(sizes))
    if not names:
        return Languages((), np.zeros((TRIPLES, 0), np.float32), np.zeros((SCRIPTS, 0), bool))
    number = {name: i for i, name in enumerate(names)}
    steps = 1 << 20
    limits = F.create_map(*[F.lit(x) for name in names for x in (name, min(steps, steps * most_docs // sizes[name]))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < limits[F.col("lang")]).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), TRIPLES + SCRIPTS), dtype=np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                triples, scripts, _ = _triples(text.as_py())
                own = counts[number[lang.as_py()]]
                own[:TRIPLES] += np.bincount(triples, minlength=TRIPLES)
                own[TRIPLES:] += np.bincount(scripts, minlength=SCRIPTS)
        lang, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(feature, pa.int32()),
                                          pa.array(counts[lang, feature], pa.int64())], ["lang", "feature", "n"])

    summed = (chosen.mapInArrow(count, "lang int, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((TRIPLES + SCRIPTS, len(names)))
    counts[summed["feature"].to_numpy(), summed["lang"].to_numpy()] = summed["n"].to_numpy()
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    return Languages(names, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                     scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def label_languages(docs: DataFrame, languages: Languages, keep: list[str],
                    into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` of ``docs``, and two more, named ``into``: every text's language and its share of the letters.

    A text that is null or has no letter is ``und`` with score 0.  Columns of ``docs`` that
    have one of the new names are left out.
    """
    kept = [name for name in docs.columns if name in keep and name not in into]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [languages.predict(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], [*kept, *into])

    schema = docs.select(*kept).withColumns(dict(zip(into, (F.lit(""), F.lit(0.0))))).schema
    return docs.select(F.col("text").alias("_text"), *kept).mapInArrow(label, schema)
