"""Document quality by a regularised quadratic discriminant.

Every text becomes a few statistics of its characters and words, transformed so
that a clean text of any length looks alike. Each class is a Gaussian over
them, whose covariance is shrunk towards its own diagonal. A score is the
posterior from the difference of the two log densities, each a Mahalanobis
distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_bytes import PUNCTUATION, WHITE_SPACE, buffer_of, piece_hashes, text_slices

# Share of a text's bytes, or of its words, that prose has, and the weight of
# that belief in bytes or words: short texts lean towards it.
BYTE_SHARES = {"upper": 0.015, "digit": 0.002, "mark": 0.025, "line_break": 0.003, "space": 0.16}
WORD_SHARES = {"repeats_previous": 0.01, "ends_in_mark": 0.12, "mark_only": 0.002, "long": 0.02}
BELIEF = 40.0
FEATURES = [*BYTE_SHARES, *WORD_SHARES, "distinct"]

_KIND = np.zeros(256, np.uint8)
for _k, _chars in enumerate((bytes(range(65, 91)), bytes(range(48, 58)), PUNCTUATION, b"\n\r", b" \t\x0b\x0c"), 1):
    _KIND[np.frombuffer(_chars, np.uint8)] = _k


def _share(count: np.ndarray, of: np.ndarray, usual: float) -> np.ndarray:
    """Log odds of a share, pulled towards its usual value in short texts."""
    p = (count + BELIEF * usual) / (of + BELIEF)
    return np.log(p) - np.log1p(-np.minimum(p, 1 - 1e-6))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text, in the order of ``FEATURES``."""
    data, offsets = buffer_of(column)
    size, kind = np.diff(offsets), _KIND[data]

    def in_rows(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    out = [_share(in_rows(kind == k, offsets), size, p) for k, p in enumerate(BYTE_SHARES.values(), 1)]
    words, bounds = piece_hashes(data, offsets, WHITE_SPACE)
    count = np.diff(bounds)
    text = kind < 4
    begins = text.copy()
    begins[1:] &= ~text[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = text[rows]
    starts = np.flatnonzero(begins)
    owner = np.repeat(np.arange(len(size)), count)
    marks = np.concatenate([[0], np.cumsum(kind == 3, dtype=np.int64)])
    inside = np.concatenate([[0], np.cumsum(text, dtype=np.int64)])
    following = np.append(starts[1:], len(data)) if len(starts) else starts
    length = inside[following] - inside[starts]
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    flags = (repeats, kind[starts + length - 1] == 3 if len(starts) else repeats,
             marks[following] - marks[starts] == length, length > 14)
    out += [_share(in_rows(f, bounds), count, p) for f, p in zip(flags, WORD_SHARES.values())]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], float)
    # Distinct words grow about as a power of the length; the ratio to it is steady.
    out.append(np.log((distinct + BELIEF) / (count + BELIEF) ** 0.92))
    return np.column_stack(out)


def add_statistics(docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``row`` (all columns as a struct) and ``stats`` of every text.

    The struct leaves the text out unless ``keep_text`` is set. A null text
    counts as empty, and an empty one gets the statistics of usual prose. Tasks
    hold the work arrays of one slice of texts, or of one longer text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows, names = whole.column(0), [f.name for f in whole.column(0).type]
            text = rows.field(names.index(text_col)).cast(pa.string())
            if not keep_text:
                rest = [k for k, name in enumerate(names) if name != text_col]
                rows = pa.StructArray.from_arrays([rows.field(k) for k in rest], [names[k] for k in rest])
            whole = pa.RecordBatch.from_arrays([rows, text], ["row", "text"])
            for batch in text_slices(whole, "text"):
                flat = statistics(batch.column("text"))
                ends = pa.array(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))], ["row", "stats"])

    packed = docs.select(F.struct("*").alias("row"))
    kept = docs.select(F.struct(*[c for c in docs.columns if keep_text or c != text_col]).alias("row"))
    return packed.mapInArrow(run, f"row {kept.schema['row'].dataType.simpleString()}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (low, high quality): prior, mean and inverse Cholesky factor."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the high-quality class for rows of statistics."""
        density = []
        for prior, mean, white in zip(self.log_priors, self.means, self.whiteners):
            distance = ((stats - mean) @ white.T) ** 2
            density.append(prior + np.log(np.diag(white)).sum() - 0.5 * distance.sum(axis=1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 0.2) -> QualityModel:
    """Fit on all rows of ``stats, label`` (0 or 1; others are ignored).

    Counts, sums and products of the statistics are aggregated by Spark, so
    only two small matrices reach the driver whatever the number of rows.
    ``floor`` is added to every variance, so that clean texts with a rare trait
    (contact details, say) stay within reach of their class. Both
    labels must occur.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (labelled.where(F.col("label").isin(0, 1)).groupBy("label")
            .agg(F.count("*").alias("n"), *[F.sum(F.col("stats")[i]) for i in range(d)],
                 *[F.sum(F.col("stats")[i] * F.col("stats")[j]) for i, j in pairs]).collect())
    by_label = {r["label"]: r for r in rows}
    if set(by_label) != {0, 1}:
        raise ValueError("quality labels must hold both 0 and 1")
    total = sum(r["n"] for r in rows)
    priors, means, whiteners = [], [], []
    for label in (0, 1):
        n, sums, products = by_label[label]["n"], np.array(by_label[label][2:2 + d]), by_label[label][2 + d:]
        mean, cov = sums / n, np.zeros((d, d))
        for (i, j), v in zip(pairs, products):
            cov[i, j] = cov[j, i] = v / n - mean[i] * mean[j]
        variances = np.maximum(np.diag(cov), 0)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(variances) + floor * np.eye(d)
        priors.append(np.log(n / total))
        means.append(mean)
        whiteners.append(np.linalg.inv(np.linalg.cholesky(cov)))
    return QualityModel(np.array(priors), np.array(means), np.array(whiteners))


def score(with_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``stats`` by ``score``, the probability of high quality."""
    @F.pandas_udf("double")
    def scored(column):
        import pandas as pd
        return pd.Series(model.score(np.vstack(column)) if len(column) else [], dtype=float)

    return with_stats.withColumn("score", scored("stats")).drop("stats")
