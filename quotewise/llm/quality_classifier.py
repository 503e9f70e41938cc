"""Score documents by a quality classifier co-trained on two views.

One classifier sees the text, by its byte trigrams; the other sees the page's
metadata: source, language, length and lines. Both start from the same labelled
documents. In each round, either labels the unlabelled documents it is surest of
for both to learn from next. The two margins are then calibrated on labelled
documents kept apart, and combined for every document of the corpus.

The training set is a bounded sample and is fitted in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import in_small_batches, unused_name

# Labelled and unlabelled documents that are learnt from, about.
LABELLED_ROWS = 4000
POOL_ROWS = 4000
ROUNDS = 3
# Share of the pool that a view labels each round, in the labels' own proportion.
SHARE_PER_ROUND = 0.1
LOG_FEATURES = 11
NAME_BUCKETS = 64
STEPS = 300
KEPT_SCORE = 0.5


def text_features(texts: list[str]) -> np.ndarray:
    """Square roots of the frequencies of hashed byte trigrams."""
    size = 1 << LOG_FEATURES
    out = np.zeros((len(texts), size), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        code = np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
        if len(code) > 2:
            mixed = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
            row += np.sqrt(np.bincount(mixed >> np.uint32(32 - LOG_FEATURES), minlength=size) / len(mixed))
    return out


def metadata_features(rows: pd.DataFrame) -> np.ndarray:
    """Source and language by hashed name, and the sizes of the text and its lines."""
    out = np.zeros((len(rows), 2 * NAME_BUCKETS + 4), dtype=np.float32)
    for k, column in enumerate(("source", "lang")):
        bucket = [crc32(str(v).encode("utf-8", "replace")) % NAME_BUCKETS for v in rows[column]]
        out[np.arange(len(rows)), np.array(bucket, dtype=int) + k * NAME_BUCKETS] = 0.3
    chars = np.array([len(t or "") for t in rows["text"]])
    lines = np.array([(t or "").count("\n") + 1 for t in rows["text"]])
    distinct = np.array([len(set((t or "").split("\n"))) for t in rows["text"]])
    out[:, -4:] = np.c_[np.log1p(chars) / 10, np.log1p(lines) / 10, np.log1p(chars / lines) / 10, distinct / lines]
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights and, last, the offset of a logistic regression; both classes weigh the same."""
    x = np.c_[x, np.ones(len(x))].astype(np.float32)
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
    step = 4 / (float(share @ np.square(x).sum(axis=1)) + 4 * penalty)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for t in range(STEPS):
        wrong = share * (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - y)
        new = ahead - step * (wrong @ x + penalty * ahead)
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w


def margins(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def co_train(views: list[np.ndarray], label: np.ndarray) -> list[np.ndarray]:
    """Weights for each view; `label` is 1, 0, or NaN for documents of the pool."""
    label = label.copy()
    good = np.nanmean(label) if np.isfinite(label).any() else 0.5
    batch = int(SHARE_PER_ROUND * np.isnan(label).sum())
    for left in range(ROUNDS, -1, -1):
        known = np.isfinite(label)
        weights = [fit_logistic(x[known], label[known] == 1) for x in views]
        for x, w in zip(views, weights, strict=True) if left else ():
            pool = np.flatnonzero(np.isnan(label))
            order = pool[np.argsort(margins(x[pool], w), kind="stable")]
            n_good, n_bad = round(good * batch), round((1 - good) * batch)
            label[order[:n_bad]] = 0
            label[order[max(n_bad, len(order) - n_good) :]] = 1
    return weights


@dataclass
class TwoViews:
    """Both views' weights and calibration, and the log odds of a good document."""

    weights: list[np.ndarray]
    calibration: list[np.ndarray]
    prior: float

    def score(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Calibrated probability of good quality by each view and by both."""
        views = text_features([t or "" for t in rows["text"]]), metadata_features(rows)
        odds = [
            np.clip(a * margins(x, w) + b, -20, 20)
            for x, w, (a, b) in zip(views, self.weights, self.calibration, strict=True)
        ]
        both = odds[0] + odds[1] - self.prior  # the views are taken as independent given the quality
        return pd.DataFrame({n: 1 / (1 + np.exp(-v)) for n, v in (("score", both), ("text_score", odds[0]), ("metadata_score", odds[1]))})


def fit_two_views(rows: pd.DataFrame) -> TwoViews:
    """Co-train on `rows` (text, source, lang, label), and calibrate on the labelled rows marked `calibrate`."""
    views = [text_features([t or "" for t in rows["text"]]), metadata_features(rows)]
    label, apart = rows["label"].to_numpy(float), rows["calibrate"].to_numpy(bool)
    weights = co_train([x[~apart] for x in views], label[~apart])
    good = label[apart] == 1
    share = np.clip(np.nanmean(label) if np.isfinite(label).any() else 0.5, 0.01, 0.99)
    prior = float(np.log(share / (1 - share)))
    calibration = []
    for x, w in zip(views, weights, strict=True):
        if good.any() and not good.all():
            a, b = fit_logistic(margins(x[apart], w)[:, None], good)
            calibration.append(np.array([a, b + prior]))  # fitted with both classes alike
        else:
            calibration.append(np.array([1.0, prior]))
    return TwoViews(weights, calibration, prior)


def learn_quality(docs: DataFrame, labels: DataFrame) -> TwoViews | None:
    """Fit on about LABELLED_ROWS labelled documents and POOL_ROWS others; None without labels.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). Repeated labels of a
    document are averaged; NULL ones are ignored.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    n_known, n_docs = known.count(), docs.count()
    if not n_known or not n_docs:
        return None
    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    columns = ["doc_id", "text", "source", "lang"]
    chosen = F.broadcast(known.where(draw < LABELLED_ROWS / n_known))  # about LABELLED_ROWS rows
    labelled = docs.select(columns).join(chosen, "doc_id").withColumn("label", (F.col("quality") >= 0.5).cast("double"))
    pool = docs.select(columns).where(draw < POOL_ROWS / n_docs).join(known, "doc_id", "left_anti")
    apart = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    rows = labelled.drop("quality").union(pool.withColumn("label", F.lit(None).cast("double"))).withColumn("calibrate", apart)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit_two_views(rows.sort_values(["doc_id", "text"]))
        parts = [*model.weights, *model.calibration, np.array([model.prior])]
        return pd.DataFrame({"part": range(len(parts)), "value": [p.astype(float).tolist() for p in parts]})

    fitted = rows.groupBy().applyInPandas(fit, "part int, value array<double>").orderBy("part").collect()
    if not fitted:
        return None
    text, metadata, *calibration, prior = (np.array(r["value"]) for r in fitted)
    return TwoViews([text, metadata], calibration, float(prior[0]))


def score_documents(docs: DataFrame, model: TwoViews | None) -> DataFrame:
    """Add `score`, `text_score` and `metadata_score` (0 to 1) to `docs`.

    Texts that are NULL or empty score 0; so does every document if there was no
    label to learn from. Repeated rows score alike; columns named like the added
    ones are replaced; an empty table gives an empty result.
    """
    added = ["score", "text_score", "metadata_score"]
    kept = in_small_batches(docs).drop(*added)
    if model is None:
        return kept.withColumns({c: F.lit(0.0) for c in added})

    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, source, lang in batches:
            rows = pd.DataFrame({"text": text, "source": source, "lang": lang})
            yield pd.concat([model.score(rows.iloc[at : at + 500]) for at in range(0, len(rows), 500)] or [model.score(rows)])

    scores = unused_name(docs, "scores")
    found = F.pandas_udf(score, ", ".join(f"{c} double" for c in added))("text", "source", "lang")
    empty = F.coalesce(F.length("text"), F.lit(0)) == 0
    filled = [F.when(empty, 0.0).otherwise(F.col(scores).getField(c)).alias(c) for c in added]
    return kept.withColumn(scores, found).select(*kept.columns, *filled)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = score_documents(docs.select("doc_id", "text", "source", "lang"), model)
    return scored.select("doc_id", "score", "text_score", "metadata_score", (F.col("score") >= KEPT_SCORE).alias("kept"))
