"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counting the n-grams of labelled texts is one pass in which each task keeps one
array of counts for each language. The resulting matrix of log probabilities has
a fixed number of rows, so it is broadcast, and a batch of texts is scored by
looking up its n-grams and adding the rows that belong to one text.

The probability only compares the learned languages with each other. Whether a text
is in any of them shows in the mean log probability of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import free_name, map_batches, summed_arrays, table, with_new_columns

BUCKETS = 1 << 15
LONGEST_GRAM = 3
UNKNOWN = "und"
BATCH_GRAMS = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTER = regex.compile(r"\p{L}")


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of the text's runs of one to three characters, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for n in range(1, LONGEST_GRAM + 1):
        size = len(codes) - n + 1
        if size > 0:
            hashes = np.full(size, n, np.uint32)
            for k in range(n):
                hashes = (hashes ^ codes[k:k + size]) * _FACTORS[k]
                hashes ^= hashes >> np.uint32(15)
            found.append(hashes & np.uint32(BUCKETS - 1))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probabilities, a row for each bucket and a column for each language
    priors: np.ndarray
    spreads: np.ndarray  # deviation of the log probability of an n-gram in each language

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """The likeliest language of each text, its probability and fit; ``und`` and 0 for a text without a letter.

        The fit is the mean log probability of an n-gram, plus three deviations that chance allows a text of its length.
        """
        names, scores, fits = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        for places, grams in self._batches(texts):
            sizes = np.array([len(g) for g in grams])
            likely = self._sums(np.concatenate(grams), sizes)
            total = likely + self.priors
            best = total.argmax(1)
            rows = np.arange(len(best))
            chances = 1 / np.exp(total - total[rows, best][:, None]).sum(1)
            # The n-grams that start at one character count as one draw.
            close = likely[rows, best] / sizes + 3 * self.spreads[best] * np.sqrt(LONGEST_GRAM / sizes)
            for i, lang, chance, fit in zip(places, best.tolist(), chances.tolist(), close.tolist(), strict=True):
                names[i], scores[i], fits[i] = self.languages[lang], chance, fit
        return names, scores, fits

    def _batches(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        """Places and n-grams of the texts with a letter, a batch ending once it has ``BATCH_GRAMS`` n-grams."""
        places, grams, size = [], [], 0
        for i, text in enumerate(texts if self.languages else []):
            if text and _LETTER.search(text):
                places.append(i)
                grams.append(gram_buckets(text))
                size += len(grams[-1])
                if size >= BATCH_GRAMS:
                    yield places, grams
                    places, grams, size = [], [], 0
        if places:
            yield places, grams

    def _sums(self, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log probabilities of each text's n-grams added up, from the n-grams of all texts one after another."""
        sums = np.zeros((len(sizes), len(self.languages)))
        ends = np.cumsum(sizes)
        for start in range(0, len(grams), BATCH_GRAMS):
            rows = self.weights[grams[start:start + BATCH_GRAMS]]
            first = np.searchsorted(ends, start, "right")
            last = np.searchsorted(ends, start + len(rows), "left")
            edges = np.maximum(ends[first:last + 1] - sizes[first:last + 1] - start, 0)
            sums[first:last + 1] += np.add.reduceat(rows, edges, axis=0, dtype=np.float64)
        return sums


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every row with a text and a language; counts start at one half."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1))
                total[:-1] += np.bincount(gram_buckets(text), minlength=BUCKETS)
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array(list(counts.values()), pa.list_(pa.float64()))], ["lang", "values"])

    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = summed_arrays(map_batches(rows, count, "lang string, values array<double>"), "lang").orderBy("lang").collect()
    counts = np.array([r["values"] for r in sums]).reshape(len(sums), BUCKETS + 1)
    smooth = counts[:, :-1] + 0.5
    chances = smooth / smooth.sum(1, keepdims=True)
    logs = np.log(chances)
    spreads = np.sqrt(np.maximum((chances * logs**2).sum(1) - (chances * logs).sum(1)**2, 0))
    weights = logs.T.astype(np.float32)
    return LanguageModel([r["lang"] for r in sums], np.ascontiguousarray(weights),
                         np.log(np.maximum(counts[:, -1], 1) / max(counts[:, -1].sum(), 1)), spreads)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred",
                     score_out: str = "score", fit_out: str | None = None) -> DataFrame:
    """``docs`` with the predicted language, its probability and, if ``fit_out`` names it, its fit in new columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes | None]) -> list[pa.Array]:
        names, *numbers = shared.value.predict([None if t is None else t.decode("utf-8", "replace") for t in texts])
        return [pa.array(names, pa.string()), *(pa.array(n, pa.float64()) for n in numbers)][:len(fields)]

    fields = {lang_out: "string", score_out: "double"} | ({fit_out: "double"} if fit_out else {})
    return with_new_columns(docs, text_col, fields, predict)


def least_fits(labelled: DataFrame, model: LanguageModel, text_col: str = "text",
               lang_col: str = "lang") -> dict[str, float]:
    """The fit that a text needs to be in each language, from those of the labelled texts.

    It is as far below the fit that 99 of 100 texts reach as that is below the median, so
    that odd but clean texts pass, and a few wrong labels do not move it.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = predict_language(texts, model, fit_out="fit").filter("lang = lang_pred")
    rows = found.groupBy("lang").agg(F.percentile_approx("fit", [0.01, 0.5], 10_000).alias("fits")).collect()
    return {r["lang"]: 2 * r["fits"][0] - r["fits"][1] for r in rows}


def keep_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        least_score: float = 0.5) -> DataFrame:
    """``docs`` without the texts that have no letter, no language of at least ``least_score`` or a poor fit to it.

    The model is learned from the rows of ``docs`` that name their language. Where none does, all rows stay.
    """
    model = fit_language_model(docs, text_col, lang_col)
    if not model.languages:
        return docs
    lang, score, fit = (free_name(docs, name) for name in ("lang_pred", "lang_score", "lang_fit"))
    found = predict_language(docs, model, text_col, lang, score, fit)
    poor = F.lit(False)
    for name, least in least_fits(docs, model, text_col, lang_col).items():
        poor |= (F.col(lang) == name) & (F.col(fit) < least)
    return found.filter((F.col(lang) != UNKNOWN) & (F.col(score) >= least_score) & ~poor).select(docs.columns)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name it; the rest is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
