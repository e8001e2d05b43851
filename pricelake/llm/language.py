"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pricelake.llm.workers import releasing_memory

FEATURE_BITS = 15
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """1 for every code point that is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), np.uint8)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed 1- to 3-grams of the lower-cased text and how often each occurs; None without letters.

    Everything that is not a letter counts as a blank.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letters = _letters()[points]
    if not letters.any():
        return None
    points = np.pad(points * letters, 1)
    counts, gram = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(len(points), np.uint32)
    for size in range(3):
        gram = (gram[: len(points) - size] * np.uint32(0x01000193)) ^ points[size:]
        hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
        counts += np.bincount(hashed, minlength=len(counts))
        gram = gram[:-1]
    features = np.flatnonzero(counts)
    return features, counts[features]


class LanguageModel(NamedTuple):
    """Languages, inverse document frequency per feature, weights per feature and language, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[features]
        return values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 without letters or without a learned language."""
        found = ngram_counts(text)
        if found is None or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.vector(*found) @ self.weights[found[0]] / self.temperature)
        return self.languages[chances.argmax()], float(chances.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.001, epochs: int = 4) -> np.ndarray:
    """Follow the regularised leader, per coordinate, with elastic-net penalties.

    ``rows``: features, their values and the language's number, in training
    order.  Weights whose gradients stay within ``l1`` are exactly zero.
    """
    pull, squares = np.zeros((2, 1 << FEATURE_BITS, languages))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)

    for features, values, language in rows * epochs:
        z, n = pull[features], squares[features]
        weights = leader(z, n)
        error = _softmax(values @ weights)
        error[language] -= 1
        gradient = np.outer(values, error)
        grown = n + gradient**2
        pull[features] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
        squares[features] = grown
    return leader(pull, squares)


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are most likely, were one more row wrong."""
    if not len(truth):
        return 1.0

    def loss(temperature: float) -> float:
        right = _softmax(scores / temperature)[np.arange(len(truth)), truth].clip(1e-12, 1 - 1e-12)
        return -np.log(right).sum() - np.log(1 - right).mean()

    return float(min(np.geomspace(0.02, 20, 150), key=loss))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    having, total = np.zeros(1 << FEATURE_BITS, np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            if found := ngram_counts(text.as_py()):
                having[found[0]] += 1
                total += 1
    seen = np.flatnonzero(having)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(having[seen], total))], names=["feature", "n"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(*row, ngram_counts(text)) for *row, text in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "lang", "text")), strict=True)]
        found = [(*row, *x) for *row, x in found if x]
        columns = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array([x[i].astype("<i4").tobytes() for x in found], pa.binary()) for i in (2, 3))], names=["doc_id", "lang", "features", "counts"])


def fit_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``).

    Document frequencies come from every row with letters.  Weights are fitted
    on a sample of about ``per_language`` rows of each language, chosen by a
    hash of ``doc_id``, and the temperature on the fifth of it that was left
    out of the fit.  Rows with a null ``doc_id`` or ``lang`` are not sampled.
    """
    usable = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL")
    totals = sorted(tuple(row) for row in usable.groupBy("lang").count().collect())
    languages = [lang for lang, _ in totals]
    having = np.zeros(1 << FEATURE_BITS)
    frequencies = labelled.select("text").mapInArrow(releasing_memory(_count_documents), "feature long, n long").groupBy("feature").agg(F.sum("n"))
    documents = 0
    for feature, n in frequencies.collect():  # one row per hashed feature
        if feature < 0:
            documents = n
        else:
            having[feature] = n
    idf = np.log((1 + documents) / (1 + having)) + 1
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages))), 1.0)
    if not languages:
        return model
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in totals for x in (lang, min(1.0, per_language / n))))
    sample = usable.where(place < share[F.col("lang")]).select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(_sparse_rows, "doc_id long, lang string, features binary, counts binary")
    rows = []
    # In the order of ids, so that the model does not depend on how the rows are partitioned.
    for _, lang, features, counts in sorted(map(tuple, sample.limit(2 * per_language * len(languages)).collect())):
        features = np.frombuffer(features, "<i4")
        rows.append((features, model.vector(features, np.frombuffer(counts, "<i4")), languages.index(lang)))
    rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
    fitted, left_out = [row for i, row in enumerate(rows) if i % 5], rows[::5]
    weights = fit_weights(fitted, len(languages))
    scores = np.array([values @ weights[features] for features, values, _ in left_out]).reshape(-1, len(languages))
    return model._replace(weights=weights, temperature=fit_temperature(scores, np.array([row[2] for row in left_out], int)))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct(lang_pred string, score double)`` of every whole text (see ``LanguageModel.predict``)."""

    @pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def with_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` whose ``text`` has a language that ``model`` can tell, all columns kept.

    Texts that are null or have no letter go.  Rows pass through in small
    batches, so that only a few whole rows wait for their verdict.
    """
    schema = documents.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                yield batch.filter(pa.array([model.predict(text.as_py())[0] != UNDETERMINED for text in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(releasing_memory(keep), schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, per_language: int = 1000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``documents`` (``doc_id, text, lang``).

    The model learns from rows outside the held-out quarter.  A text that is
    null or has no letter is ``und`` with score 0, as is every text when no row
    has a language to learn.  Repeated rows get a row each.
    """
    model = fit_language_model(documents.where(~is_held_out(F.col("doc_id"))), per_language)
    found = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
