"""Toxicity by gradient-boosted trees over dense text features.

A lexicon of words and word stems is learned from labelled texts.  Each text then
becomes a few numbers: how dense lexicon words are, how close they stand to a
second person, capitals, punctuation and disguised spellings.  Boosted trees
turn them into a margin, and an isotonic regression into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts that the lexicon and the trees are fitted to, chosen by a hash of
# the row, so that copies of one text count by their share.
TRAINING_ROWS = 12_000
# Parts of the labelled texts: one calibrates, the lexicon and the trees learn from the others.
PARTS = 3
# Leading letters that make a stem.
STEMS = (3, 4, 5, 6)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours u du dich dir dein deine euch ihr tu te toi ton ta vous votre "
    "tú ti tus usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("0134578@$", "oieastbas", "*.-_'")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$*._-]+[^\W\d_]+)+")
_WORD = re.compile(r"[^\s,;:!?|\"()]+")
# How many words may lie between a lexicon word and a second person.
NEAR = 5
# Words that a task remembers.
CACHED_WORDS = 300_000
FEATURES = ("hits", "density", "stems", "stem_density", "near_person", "capitals", "marks",
            "disguised", "disguised_hits", "words")


def _terms(text: str) -> set[str]:
    """Distinct words and stems of a text; stems end in an asterisk."""
    words = {word.rstrip(".") for word in _WORD.findall(text.lower())}
    return words | {word[:size] + "*" for word in words for size in STEMS if len(word) > size}


def learn_lexicon(rows: pd.DataFrame) -> frozenset[str]:
    """Terms that toxic texts hold far more often than others do."""
    toxic = rows["label"] == 1
    bad = Counter(term for text in rows["text"][toxic] for term in _terms(text))
    # A term counts from a few toxic texts on, if it is 20 times as common in them.
    least = max(3, 0.005 * toxic.sum())
    bad = Counter({term: count for term, count in bad.items() if count >= least})
    good = Counter(term for text in rows["text"][~toxic] for term in _terms(text) if term in bad)
    ratio = 20 * toxic.sum() / max((~toxic).sum(), 1)
    return frozenset(term for term, count in bad.items() if count >= ratio * good[term])


class FeatureReader:
    """Measures texts, remembering for each word whether the lexicon has it or its stem."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon, self.known = lexicon, {}

    def _look_up(self, word: str) -> tuple[bool, bool]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = self.known[word] = (word.rstrip(".") in self.lexicon, any(
            word[:size] + "*" in self.lexicon for size in STEMS if len(word.rstrip(".")) > size))
        return found

    def __call__(self, text: str | None) -> tuple[float, ...]:
        """The numbers named in FEATURES; all zero for a null or empty text."""
        text = text or ""
        words = _WORD.findall(text.lower())
        known = self.known
        flags = [known.get(word) or self._look_up(word) for word in words]
        hits = [at for at, (whole, _) in enumerate(flags) if whole]
        stems = sum(stem for _, stem in flags)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(at - NEAR, 0):at + NEAR + 1])
                   for at in hits)
        disguised = _DISGUISED.findall(text)
        plain = sum(word.lower().translate(_DISGUISE) in self.lexicon for word in disguised)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        capitals = int(((data >= 65) & (data <= 90)).sum())
        size, count = max(len(text), 1), max(len(words), 1)
        return (float(len(hits)), len(hits) / count, float(stems), stems / count, float(near),
                capitals / size, (text.count("!") + text.count("?")) / size,
                len(disguised) / count, float(plain), float(len(words)))


def _with_features(rows: DataFrame, text: Column, lexicon: frozenset[str]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        read = FeatureReader(shared.value)
        for texts in batches:
            yield pd.DataFrame([read(content) for content in texts], columns=list(FEATURES))

    measured = rows.withColumn("__f", measure.asNondeterministic()(text))
    flat = measured.select("*", *[F.col("__f")[name].alias(f"__{name}") for name in FEATURES])
    return VectorAssembler(inputCols=[f"__{name}" for name in FEATURES],
                           outputCol="__features").transform(flat)


class ToxicityModel:
    """A learned lexicon, trees over the features, and their calibration."""

    def __init__(self, lexicon: frozenset[str], trees=None, calibration=None, rate: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    def score(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` with a ``toxicity`` column from 0 to 1; null texts count as empty."""
        if self.trees is None:
            return rows.withColumn("toxicity", F.lit(self.rate))
        measured = _with_features(rows, F.col(text), self.lexicon)
        judged = self.calibration.transform(_margins(self.trees, measured))
        kept = [F.col(name) for name in rows.columns if name != "toxicity"]
        return judged.select(*kept, F.least(F.greatest("__score", F.lit(0.0)), F.lit(1.0))
                             .alias("toxicity"))


def _measured(rows: pd.DataFrame, lexicon: frozenset[str]) -> pd.DataFrame:
    """The features of labelled rows by ``lexicon``, and their labels."""
    found = pd.DataFrame(list(map(FeatureReader(lexicon), rows["text"])), index=rows.index,
                         columns=[f"__{name}" for name in FEATURES])
    return found.assign(label=rows["label"])


def _margins(trees, measured: DataFrame) -> DataFrame:
    return trees.transform(measured).withColumn("__margin", vector_to_array("__raw")[1])


def train_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                         seed: int = 7) -> ToxicityModel:
    """Fit lexicon, trees and calibration to a bounded sample of labelled texts.

    Lexicon and trees learn from two thirds.  The calibration comes from the rest, whose
    words the lexicon has not seen, as with new texts.  The trees too learn from features
    that a lexicon of other texts gave.  If the labels are all alike, every text gets their
    share.
    """
    usable = labelled.select(
        F.col(text).alias("text"), F.col(label).cast("double").alias("label"),
        F.xxhash64(*labelled.columns).alias("row_hash")).dropna()
    rows = usable.orderBy("row_hash", "text", "label").limit(TRAINING_ROWS).toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel(frozenset(), rate=float(rows["label"].mean()) if len(rows) else 0.0)
    # Part 0 calibrates.
    part = rows.index % PARTS
    learned = rows[part > 0]
    lexicon = learn_lexicon(learned)
    spark = labelled.sparkSession
    measured = pd.concat([
        _measured(rows[part == at], learn_lexicon(learned[part[part > 0] != at]) if at else lexicon)
        for at in range(PARTS)])
    measured["calibrates"] = measured.index % PARTS == 0
    sample = VectorAssembler(inputCols=[f"__{name}" for name in FEATURES],
                             outputCol="__features").transform(
        spark.createDataFrame(measured).coalesce(1)).select("__features", "label", "calibrates").cache()
    learner = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__class",
                            maxDepth=3, maxIter=15, stepSize=0.3, seed=seed)
    learner.setRawPredictionCol("__raw").setProbabilityCol("__probability")
    trees = learner.fit(sample.where("NOT calibrates"))
    calibration = IsotonicRegression(featuresCol="__margin", labelCol="label",
                                     predictionCol="__score").fit(
        _margins(trees, sample.where("calibrates")))
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration)
