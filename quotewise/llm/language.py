"""Language identification in two steps: the language family, then the language within it.

Families, and then the languages of the chosen family, are told apart by one
linear support vector machine for each pair, which vote. The features are the
frequencies of hashed letter trigrams over the whole text. So a text's margin is
the mean weight of its trigrams, and no feature vector is built to predict.

Spark draws a bounded sample of labelled documents for each language and fits
each pair's machine in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import in_small_batches, unused_name

# Families of related languages by ISO 639-1 code; a language of no family here is one by itself.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
    "turkic": "tr az uz kk ky tt tk",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "iranian": "fa ps ku tg",
    "semitic": "ar he am mt",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms jv tl mg",
}
# Documents that each side of a pair is learnt from, about.
SAMPLE_PER_CLASS = 1000
# Languages without a family above are grouped by this many, so that the pairs stay few.
GROUP_SIZE = 16
LOG_FEATURES = 13
STEPS = 200
PENALTY = 1e-3
HELD_OUT_PART = 5
UNKNOWN = "und"

LETTERS = np.array([chr(c).isalpha() for c in range(0x3000)])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of some texts, and how many each text has.

    Characters other than letters count as spaces, and trigrams of spaces alone
    are left out, so a text with a letter has at least three.
    """
    padded = ["  " + t.lower() + "  " for t in texts]
    code = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    code = np.where(LETTERS[np.minimum(code, len(LETTERS) - 1)] | (code >= len(LETTERS)), code, np.uint32(0))
    mixed = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
    own = mixed != 0
    ends = np.cumsum([len(p) for p in padded])
    counts = np.diff(np.r_[0, np.r_[0, np.cumsum(own)][np.minimum(ends, len(own))]])
    hashed = (mixed[own] * np.uint32(0x27D4EB2F)) >> np.uint32(32 - LOG_FEATURES)
    return hashed, counts


def fit_pair(texts: list[str], first: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine; margins are positive where `first` is true.

    Minimises the squared hinge loss by accelerated gradient steps. Features are
    scaled by the deviation that counts of their frequency have, and both classes
    weigh the same.
    """
    hashed, counts = trigrams(texts)
    rows, size = np.repeat(np.arange(len(texts)), counts), 1 << LOG_FEATURES
    x = np.bincount(rows * size + hashed, minlength=len(texts) * size).reshape(len(texts), size).astype(np.float32)
    x /= np.maximum(counts, 1)[:, None]
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x = np.c_[x * scale, np.ones(len(x), dtype=np.float32)]
    y = np.where(first, 1.0, -1.0).astype(np.float32)
    share = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1)).astype(np.float32)
    step = 1 / (2 * float((share * np.square(x).sum(axis=1)).sum()) + PENALTY)
    w = ahead = np.zeros(size + 1, dtype=np.float32)
    for t in range(STEPS):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - step * (PENALTY * ahead - 2 * (share * y * short) @ x)
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w[:-1] * scale, float(w[-1])


class PairVotes:
    """The machines of a set of classes, and their votes."""

    def __init__(self, classes: list[str], machines: Mapping[tuple[str, str], tuple[np.ndarray, float]]):
        self.classes = classes
        self.pairs = list(combinations(classes, 2))
        self.weights = [machines[p][0].astype(np.float32) for p in self.pairs]
        self.offsets = [machines[p][1] for p in self.pairs]

    def predict(self, hashed: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class each text gets, by number, and its share of the soft votes (0 to 1)."""
        votes = np.zeros((len(counts), len(self.classes)))
        soft = np.full_like(votes, 1.0 if len(self.classes) == 1 else 0.0)
        start = np.r_[0, np.cumsum(counts)[:-1]]
        for (a, b), weights, offset in zip(combinations(range(len(self.classes)), 2), self.weights, self.offsets, strict=True):
            margin = np.add.reduceat(weights[hashed], start) / counts + offset
            sure = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            votes[:, a] += margin > 0
            votes[:, b] += margin <= 0
            soft[:, a] += sure / (len(self.classes) - 1)
            soft[:, b] += (1 - sure) / (len(self.classes) - 1)
        best = np.argmax(votes + soft / 2, axis=1)
        return best, soft[np.arange(len(best)), best]


class LanguageModel:
    """Predicts the language of texts: votes between families, then within the family chosen."""

    def __init__(self, families: Mapping[str, list[str]], machines: Mapping[tuple[str, str], tuple[np.ndarray, float]]):
        self.families = PairVotes(sorted(families), machines)
        self.languages = [PairVotes(families[f], machines) for f in sorted(families)]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if lettered and self.languages:
            hashed, counts = trigrams([texts[i] for i in lettered])
            family, sure = self.families.predict(hashed, counts)
            of_row = np.repeat(family, counts)
            for f in np.unique(family):
                own = family == f
                language, within = self.languages[f].predict(hashed[of_row == f], counts[own])
                for i, name, score in zip(np.flatnonzero(own), language, sure[own] * within, strict=True):
                    names[lettered[i]], scores[lettered[i]] = self.languages[f].classes[name], score
        return names, scores


def language_families(langs: Iterable[str]) -> dict[str, list[str]]:
    """Every language in its family; those of no known family in groups, by code."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    others = 0
    for lang in sorted(langs):
        if lang in family_of:
            name = family_of[lang]
        else:
            name, others = f"group {others // GROUP_SIZE}", others + 1
        families.setdefault(f"family {name}", []).append(lang)
    return families


def learn_languages(labelled: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> LanguageModel:
    """Fit a model on `text` and `lang` of `labelled`, with every language that it has.

    Each machine learns from about `sample_per_class` documents a side, shared
    among the languages of a family. Rows without a text or language teach
    nothing. The sample depends on `doc_id` alone.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    families = language_families(sizes)
    pairs = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    pairs += [(a, b, [a], [b]) for langs in families.values() for a, b in combinations(langs, 2)]
    if not pairs:
        return LanguageModel(families, {})
    parts = [
        (lang, i, sample_per_class / len(side) / sizes[lang]) for i, p in enumerate(pairs) for side in p[2:] for lang in side
    ]
    spark = labelled.sparkSession
    shares = F.broadcast(spark.createDataFrame(parts, "lang string, pair int, share double"))  # a row a language and pair
    drawn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000

    def fit(key: tuple[int], docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["doc_id", "text"])  # the same rows give the same weights
        weights, offset = fit_pair(docs["text"].tolist(), docs["lang"].isin(pairs[key[0]][2]).to_numpy())
        return pd.DataFrame([(key[0], weights.astype("<f4").tobytes(), offset)], columns=["pair", "weights", "offset"])

    sample = usable.select("doc_id", "text", "lang").join(shares, "lang").where(drawn)
    fitted = sample.groupBy("pair").applyInPandas(fit, "pair int, weights binary, offset double").collect()
    machines = {pairs[r["pair"]][:2]: (np.frombuffer(r["weights"], "<f4"), r["offset"]) for r in fitted}
    blank = np.zeros(1 << LOG_FEATURES, dtype=np.float32), 0.0  # where the draw left a pair without documents
    return LanguageModel(families, {p[:2]: machines.get(p[:2], blank) for p in pairs})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1), from the text alone.

    A NULL text, or one without a letter, is `und` with score 0, and so is every
    text if no language was learnt. Repeated rows get equal predictions; columns
    named like the two added ones are replaced; an empty table gives an empty
    result.
    """
    kept = in_small_batches(docs).drop("lang_pred", "score")

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [model.predict(texts[at : at + 200]) for at in range(0, len(texts), 200)]
            yield pd.DataFrame({"name": [n for p in parts for n in p[0]], "score": [s for p in parts for s in p[1]]})

    found = F.pandas_udf(predict, "name string, score double")("text")
    named = unused_name(docs, "named")
    return kept.withColumn(named, found).select(
        *kept.columns, F.col(named)["name"].alias("lang_pred"), F.col(named)["score"].alias("score")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of the corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_PART == 0
    model = learn_languages(docs.where(~held_out))
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return identify_languages(marked, model).drop("text")
