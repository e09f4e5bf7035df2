"""Passages that repeat over and over within a text: all maximal runs of a period of words.

A run of period q holds two neighbouring points of the grid 0, q, 2q, ... of its text, so for each
period only such pairs are extended. How far two places agree is answered from an index: a
difference cover picks some places of every 31 such that any two places reach picked ones after the
same few words. Only picked suffixes are sorted, and the least common prefix between two of them is
a range minimum over their order.

Texts are dealt with where they lie, many small ones at a time, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 12
# The differences of these numbers modulo 31 give every number below 31.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
CHUNK_WORDS = 1 << 17
GRID_BLOCK = 1 << 21

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _shifts() -> np.ndarray:
    """For two places modulo 31, after how many words both are in the cover."""
    picked = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    both = [[np.argmax(picked[a : a + MODULUS] & picked[b : b + MODULUS]) for b in range(MODULUS)] for a in range(MODULUS)]
    return np.array(both)


SHIFTS = _shifts()


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers for pairs, equal and ordered as the pairs are."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


def _ahead(names: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([names[by:], np.zeros(min(by, len(names)), names.dtype)])


class AgreementIndex:
    """Tells how many words agree from two places of `words` on; the last word must occur only once."""

    def __init__(self, words: np.ndarray):
        self.words, names, width = words, words, 1
        while width < MODULUS:
            step = min(width, MODULUS - width)
            names, width = _names(names, _ahead(names, step)), width + step
        places = np.flatnonzero(np.isin(np.arange(len(words)) % MODULUS, COVER))
        self.number = np.full(len(words) + MODULUS, len(places))
        self.number[places] = np.arange(len(places))

        # Names of 31, 62, 124, ... words from each picked place, until all differ.
        levels = [np.unique(np.append(names[places] + 1, 0), return_inverse=True)[1]]
        following = [np.append(self.number[places + MODULUS], len(places))]
        while len(places) > 1 and levels[-1].max() < len(places):
            levels.append(_names(levels[-1], levels[-1][following[-1]]))
            following.append(following[-1][following[-1]])
        self.rank = levels[-1] - 1
        order = np.argsort(self.rank[:-1])

        one, other, agree = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (levels[level][one] == levels[level][other]) & (one < len(places))
            agree += same * (MODULUS << level)
            one, other = (np.where(same, following[level][side], side) for side in (one, other))
        ends = np.append(places, len(words))
        agree += self._compare(ends[one], ends[other], np.full(len(one), MODULUS))
        self.least = [agree.astype(np.int32)]
        while len(self.least[-1]) > (span := 1 << len(self.least) - 1):
            self.least.append(np.minimum(self.least[-1][:-span], self.least[-1][span:]))

    def _compare(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Agreeing words up to a limit of each pair, word by word."""
        agree, open_ = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(MODULUS):
            open_ = open_[(step < limit[open_]) & (np.maximum(one, other)[open_] + step < len(self.words))]
            open_ = open_[self.words[one[open_] + step] == self.words[other[open_] + step]]
            if not len(open_):
                break
            agree[open_] += 1
        return agree

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of equal words from each two different places on."""
        shift = SHIFTS[one % MODULUS, other % MODULUS]
        agree = self._compare(one, other, shift)
        reached = np.flatnonzero(agree == shift)
        ranks = [self.rank[self.number[side[reached] + shift[reached]]] for side in (one, other)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            mine = level == k
            agree[reached[mine]] += np.minimum(self.least[k][low[mine]], self.least[k][high[mine] - (1 << int(k))])
        return agree


def _grid(starts: np.ndarray, lengths: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text start, place, period) of all grid points of all periods up to half a text, in blocks."""
    periods = lengths // 2 * (lengths >= min_words)
    text = np.repeat(np.arange(len(starts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (lengths[text] - 1) // period
    block = np.cumsum(points) // GRID_BLOCK
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
        count = points[part]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start, q = np.repeat(starts[text[part]], count), np.repeat(period[part], count)
        yield start, start + nth * q, q


def runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of every run, by start and period, of texts that lie in one array of words.

    Each text is followed by a word that occurs nowhere else.
    """
    index, found = None, [np.empty((0, 3), np.int64)]
    for start, place, q in _grid(starts, lengths, min_words):
        same = words[place] == words[place + q]
        start, place, q = start[same], place[same], q[same]
        if not len(place):
            continue
        index = index or AgreementIndex(words)
        after = index.agreement(place, place + q)
        missing = np.maximum(np.maximum(min_words - q, q) - after, 0)

        def reaches_back(by: np.ndarray) -> np.ndarray:
            """Whether the `by` words before each place also agree with those a period later."""
            inside = place - by >= start
            begin = np.where(inside, place - by, place)
            return inside & ((by == 0) | (index.agreement(begin, begin + q) >= by))

        # A run belongs to its first grid point, so one that reaches back a whole period is known already.
        kept = reaches_back(missing)
        start, place, q, after, missing = (a[kept] for a in (start, place, q, after, missing))
        kept = ~reaches_back(q)
        start, place, q, after, before = (a[kept] for a in (start, place, q, after, missing))
        beyond = q.copy()
        while (beyond - before > 1).any():
            middle = (before + beyond) // 2
            back = reaches_back(middle)
            before, beyond = np.where(back, middle, before), np.where(back, beyond, middle)
        found.append(np.stack([place - before, before + q + after, q], axis=1))
    found = np.concatenate(found)
    # A stretch is also found at multiples of its smallest period.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: list[bytes], min_words: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and its words without repeats of a run's first period."""
    split = [text.split() for text in texts]
    flat = [word for words in split for word in (*words, b"")]
    lengths = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    words = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    words[ends - 1] = words.max(initial=0) + 1 + np.arange(len(texts))
    found = runs(words, starts, lengths, min_words)
    marks = np.zeros(len(flat) + 1, np.int64)
    np.add.at(marks, found[:, 0] + found[:, 2], 1)
    np.add.at(marks, found[:, 0] + found[:, 1], -1)
    repeated = np.cumsum(marks) > 0
    cuts = np.searchsorted(found[:, 0], np.append(starts, len(flat)))
    own, kept = [], []
    for i, text in enumerate(split):
        own.append(found[cuts[i] : cuts[i + 1]] - np.array([starts[i], 0, 0]))
        gone = repeated[starts[i] : ends[i] - 1]
        kept.append(b" ".join(w for w, g in zip(text, gone.tolist()) if not g) if len(own[-1]) else b" ".join(text))
    return own, kept


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about CHUNK_WORDS words together; a longer text is alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK_WORDS * 6:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All runs of `docs` (doc_id, text, ...), and each text without what they repeat.

    Words are what ASCII white space separates. A run is a stretch of at least `min_words` words and two
    periods in which words one period apart are equal, and that no word before or after it continues;
    its period is the smallest such. Returns struct `doc` (all columns of the row but text), `runs`
    (start, length, period; in words from 0, by start and period) and `collapsed`, the words joined by
    spaces without those that a run has after its first period.

    Null texts have no words, and repeated rows are rows like any other. A text is dealt with as a whole,
    so a task must hold its longest text about a hundred times. An empty table gives an empty result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.col("text").cast("string"), F.struct(*others).alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _chunks([t.as_py() or b"" for t in batch["text"].cast(pa.binary())]):
                own, kept = _collapse(texts, min_words)
                rows = np.concatenate(own)
                struct = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], RUN.names)
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in own])]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(offsets, struct), pa.array(kept, pa.binary()).cast(pa.string())]
                doc = batch["doc"].slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([doc, *columns], ["doc", "runs", "collapsed"])
                done += len(texts)

    schema = T.StructType([rows.schema["doc"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(run, schema)


def runs_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs` its doc_id, number of runs and longest run, and digests of all runs and of the rest.

    The longest run is the one with the most words, then the smallest start and period; without runs its
    columns are null. exponent_milli is its length in thousandths of its period.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = find_runs(docs).withColumn("longest", F.array_max(order))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
