"""Languages of a document as a mixture of character n-gram models.

A model per language gives the likelihood of each n-gram. Expectation-maximisation finds the
shares of the languages that explain a whole text best. Languages are then taken away one by
one while the likelihood, less a penalty for each language kept, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N = 3
SLOTS = 1 << 16
SMOOTHING = 0.1
SAMPLE_PER_LANGUAGE = 2_000
ROUNDS = 30
CHUNK = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str | None, n: int = N, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of the n-grams of letters in a text, and how often each stands there.

    Runs of anything but letters count as one space, so digits and marks tell nothing. A text
    without letters has no n-grams.
    """
    total = np.zeros(slots, np.int64)
    for start in range(0, len(text or ""), CHUNK):
        part = text[max(0, start - n) : start + CHUNK].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
        kept = letter | np.concatenate([[True], letter[:-1]])
        codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
        if letter.any():
            grams = np.zeros(max(0, len(codes) - n + 1), np.uint64)
            for i in range(n):
                grams = (grams ^ codes[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
            total += np.bincount((grams >> np.uint64(40)) % np.uint64(slots), minlength=slots)
    found = np.flatnonzero(total)
    return found, total[found]


def _letters() -> np.ndarray:
    """Which code points are letters; the last entry stands for all above it."""
    return np.array([chr(c).isalpha() for c in range(0x323B0)] + [False])


LETTERS = _letters()


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Log-likelihood per n-gram slot of each language in `labelled` (doc_id, text, lang).

    Learns from about `per_language` texts of each language, or all if there are fewer. They are
    chosen by a hash of doc_id where they lie, so the choice is the same on every run and no text
    is shuffled. Rows with a null text, language or doc_id teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null and doc_id is not null")
    shares = {lang: min(1.0, per_language / n) for lang, n in rows.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.where(draw < share).select("lang", "text")

    def count(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in groups:
            for lang, text in zip(rows["lang"], rows["text"]):
                slots, counts = ngram_counts(text)
                totals.setdefault(lang, np.zeros(SLOTS, np.int64))[slots] += counts
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})

    counted = chosen.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    model = {}
    for lang, rows in counted.toPandas().groupby("lang"):
        weights = np.full(SLOTS, SMOOTHING)
        weights[rows["slot"]] += rows["n"]
        model[str(lang)] = np.log(weights / weights.sum())
    return dict(sorted(model.items()))


def _shares(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        joint = shares[:, None] * likelihood
        now = (joint / joint.sum(axis=0)) @ counts / counts.sum()
        done, shares = np.abs(now - shares).max() < 1e-3, now
        if done:
            break
    return shares, float(np.log(shares @ likelihood) @ counts)


def mixture(text: str | None, names: list[str], model: np.ndarray) -> dict[str, float]:
    """Languages of a text with their shares, largest first; empty if it has no letters.

    `model` has a row per name. A language stays only if it raises the log-likelihood by more
    than half the logarithm of the number of n-grams.
    """
    slots, counts = ngram_counts(text)
    if not len(slots) or not names:
        return {}
    logs = model[:, slots]
    likelihood = np.exp(logs - logs.max(axis=0))
    kept, penalty = np.arange(len(names)), 0.5 * np.log(counts.sum())
    shares, reached = _shares(likelihood, counts)
    while len(kept) > 1:
        fewer = np.delete(kept, shares.argmin())
        less, now = _shares(likelihood[fewer], counts)
        if now + penalty < reached:
            break
        kept, shares, reached = fewer, less, now
    return {names[kept[i]]: float(shares[i]) for i in np.argsort(-shares, kind="stable")}


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """`docs` (text, ...) with a column `languages`: array of (lang, share), the largest share first.

    It is empty for null texts and texts without letters. Nothing but the text is looked at. A
    column of that name in `docs` is replaced. An empty table gives an empty result.
    """
    names = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([model[n] for n in names]).reshape(len(names), SLOTS))

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def languages(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"lang": k, "share": v} for k, v in mixture(t, names, shared.value).items()])

    return docs.withColumn("languages", languages("text"))


def held_out(doc_id: str = "doc_id"):
    """Rows that never teach: a quarter of all, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, lang, ...) that have a language, with all their columns.

    Models are learned from the labelled rows that are not held out. Texts that are null or have
    no letter are rejected; if no row has a label, all texts with letters stay. An empty table gives an
    empty result.
    """
    model = fit(docs.where(~held_out())) or {UNKNOWN: np.zeros(SLOTS)}
    return identify(docs, model).where(F.size("languages") > 0).select(*(f"`{c}`" for c in docs.columns))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every row of `documents`, and its share of the text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs.drop("lang"), fit(docs.where(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)).alias("score"),
    )
