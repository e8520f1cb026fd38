"""Language identification with Kneser-Ney character models.

Every language gets an interpolated Kneser-Ney model of four-character
sequences, counted by Spark over all labelled documents.  A text goes to the
language under which it has the lowest cross-entropy per character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Characters are folded to 64 symbols: 0 for anything but letters, 1-26 for a-z in
# either case, the rest for other letters by code point.  A sequence of four is a
# 24-bit number, so a language's table has at most 2 ** 24 entries.
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
# Characters of one text, and sequences of one language, that are handled at once.
CHARACTER_BLOCK = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (SYMBOLS - 27)
    return table


def sequences(text: str | None) -> Iterator[np.ndarray]:
    """Blocks of a text's four-symbol sequences, one for each letter and each word's end."""
    tail = np.zeros(ORDER - 1, np.uint8)
    for at in range(0, len(text or ""), CHARACTER_BLOCK):
        codes = text[at:at + CHARACTER_BLOCK].encode("utf-32-le", "surrogatepass")
        symbols = _symbol_table()[np.frombuffer(codes, np.uint32)]
        before = np.concatenate([tail[-1:], symbols[:-1]])
        symbols = symbols[(symbols > 0) | (before > 0)]
        if len(symbols):
            padded = np.concatenate([tail, symbols]).astype(np.uint32)
            tail = padded[1 - ORDER:].astype(np.uint8)
            yield (padded[:-3] << 18) | (padded[1:-2] << 12) | (padded[2:-1] << 6) | padded[3:]


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, in sorted arrays."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[np.ndarray, ...]] = []
        levels = [(grams, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            shorter = levels[0][0] & np.uint32((1 << SYMBOL_BITS * order) - 1)
            keys, kinds = np.unique(shorter, return_counts=True)
            levels.insert(0, (keys, kinds.astype(np.float64)))
        for order, (keys, seen) in enumerate(levels, 1):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at, followers = np.unique(
                keys >> SYMBOL_BITS, return_inverse=True, return_counts=True)
            totals = np.bincount(at, seen)
            backoff = discount * followers / totals
            lower = np.exp(self.log_prob(keys & np.uint32((1 << SYMBOL_BITS * (order - 1)) - 1),
                                         order - 1))
            probability = (seen - discount) / totals[at] + backoff[at] * lower
            self.levels.append((keys, np.log(probability), contexts, np.log(backoff)))

    def log_prob(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each sequence's last symbol after the ones before it."""
        if order == 0:
            return np.full(len(grams), -math.log(SYMBOLS))
        keys, known, contexts, backoff = self.levels[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        result = known[at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            result[missing] = self.log_prob(
                rest & np.uint32((1 << SYMBOL_BITS * (order - 1)) - 1), order - 1)
            context = rest >> SYMBOL_BITS
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            result[missing] += np.where(contexts[at] == context, backoff[at], 0.0)
        return result


class LanguageModels:
    """The models of all languages, with limits for texts that are in none of them."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.models = [KneserNey(*counts[name]) for name in self.languages]
        every = [grams for grams, _ in counts.values()]
        self.keys = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint32)
        self.table = np.stack([model.log_prob(self.keys) for model in self.models], axis=1) \
            if every else np.zeros((0, 0))
        self.limit, self.spread = self._calibrate(counts)

    def _calibrate(self, counts: dict) -> tuple[np.ndarray, np.ndarray]:
        """Per language, the entropy half-way from its own texts to the nearest other ones."""
        size = len(self.languages)
        entropy, spread = np.zeros((size, size)), np.zeros(size)
        for column, name in enumerate(self.languages):
            grams, seen = counts[name]
            losses = -self.table[np.searchsorted(self.keys, grams)]
            entropy[column] = seen @ losses / seen.sum()
            spread[column] = math.sqrt(
                seen @ (losses[:, column] - entropy[column, column]) ** 2 / seen.sum())
        own = np.diag(entropy).copy()
        np.fill_diagonal(entropy, math.log(SYMBOLS))
        return (own + entropy.min(axis=0, initial=math.log(SYMBOLS))) / 2, spread

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is close enough to it."""
        size, sums = 0, np.zeros(len(self.languages))
        letters = False
        for grams in sequences(text) if self.languages else ():
            at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            known = self.keys[at] == grams
            sums += self.table[at[known]].sum(axis=0)
            if not known.all():
                sums += [model.log_prob(grams[~known]).sum() for model in self.models]
            size += len(grams)
            letters = letters or bool((grams & (SYMBOLS - 1)).any())
        if not letters:
            return UNKNOWN, 0.0, False
        losses = -sums / size
        best = int(losses.argmin())
        # Neighbouring sequences share characters, so a text counts as size / ORDER draws.
        score = 1 / np.exp((losses[best] - losses) * size / ORDER).sum()
        margin = 3 * self.spread[best] / math.sqrt(size / ORDER)
        return self.languages[best], float(score), bool(losses[best] <= self.limit[best] + margin)


def count_sequences(documents: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each language has each four-symbol sequence: lang, gram, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                waiting, size = [], 0
                for grams in (part for content in texts for part in sequences(content)):
                    waiting.append(grams)
                    size += len(grams)
                    if size >= CHARACTER_BLOCK:
                        yield _tally(name, waiting)
                        waiting, size = [], 0
                if waiting:
                    yield _tally(name, waiting)

    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return labelled.mapInPandas(count, "lang string, gram int, n bigint").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))


def _tally(name: str, parts: list[np.ndarray]) -> pd.DataFrame:
    grams, seen = np.unique(np.concatenate(parts), return_counts=True)
    return pd.DataFrame({"lang": name, "gram": grams.astype(np.int32), "n": seen})


def train_language_models(documents: DataFrame, lang: str = "lang",
                          text: str = "text") -> LanguageModels:
    """Models of every language in ``lang``, from all rows with a language and a text.

    The counts cover the whole input; what comes to the driver is at most
    2 ** 24 numbers per language, whatever the size of the corpus.
    """
    counts = count_sequences(documents, lang, text).toPandas().sort_values("gram")
    return LanguageModels({name: (rows["gram"].to_numpy().astype(np.uint32), rows["n"].to_numpy())
                           for name, rows in counts.groupby("lang")})


def identify_language(text: Column, models: LanguageModels, spark) -> Column:
    """Struct of lang_pred, score (0 to 1) and accepted for a text column.

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted; so is every text if no language was learned.  A text whose
    cross-entropy is nearer to that of foreign text than to that of its
    language keeps the nearest language but is not accepted.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.predict(content) for content in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return predict.asNondeterministic()(text)


def keep_identified(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages of ``labelled``."""
    models = train_language_models(labelled)
    found = identify_language(documents["text"], models, documents.sparkSession)
    judged = documents.select(F.struct(*documents.columns).alias("row"), found.alias("found"))
    return judged.where("found.accepted").select("row.*")
