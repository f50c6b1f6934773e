"""Language identification by word frequencies with a back-off to character n-grams.

A word seen in training is scored by its log frequency in each language. A word never
seen falls back to the longest of its character n-grams that are known, then to shorter
ones. The language with the largest sum over all words of a text wins.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import small_text_batches

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
# Scores of unseen words are remembered up to this many words per Python worker.
_REMEMBERED_WORDS = 200_000


def words_of(text: str | None) -> list[str]:
    """The letter runs of a text in lower case."""
    return _WORD.findall(text.lower()) if text else []


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word, its edges marked by a space."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies of words and character n-grams per language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages, self.words, self.grams = languages, words, grams

    def backed_off(self, word: str) -> np.ndarray:
        for size in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in grams_of(word, size) if g in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))


class _WordRows(dict):
    """Maps words to rows of a score matrix; unseen words are scored on first use."""

    def __init__(self, model: LanguageModel):
        self.model, self.fixed = model, len(model.words)
        self.scores = np.zeros((self.fixed + _REMEMBERED_WORDS, len(model.languages)), dtype=np.float32)
        if model.words:
            self.scores[: self.fixed] = np.stack(list(model.words.values()))
        super().__init__({w: i for i, w in enumerate(model.words)})

    def __missing__(self, word: str) -> int:
        row = len(self)
        self[word] = row
        self.scores[row] = self.model.backed_off(word)
        return row

    def forget_when_full(self, coming: int) -> None:
        if len(self) + coming > len(self.scores):
            kept = list(self.model.words)
            self.clear()
            self.update(zip(kept, range(len(kept))))
        if len(self) + coming > len(self.scores):  # one text with more distinct words than fit
            more = np.zeros((len(self) + coming, self.scores.shape[1]), dtype=np.float32)
            more[: len(self.scores)] = self.scores
            self.scores = more


def _log_frequencies(rows: list, term: str, languages: list[str]) -> dict[str, np.ndarray]:
    at = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        counts.setdefault(r[term], np.zeros(len(languages)))[at[r["lang"]]] = r["n"]
    if not counts:
        return {}
    table = np.stack(list(counts.values())) + 0.5
    return dict(zip(counts, np.log(table / table.sum(axis=0)).astype(np.float32)))


def fit_language_model(
    labelled: DataFrame, documents_per_language: int = 2000, max_words: int = 60_000, max_grams: int = 60_000
) -> LanguageModel:
    """Learn from a labelled frame (key, text, lang).

    The model is fitted on about ``documents_per_language`` documents of each language,
    picked by a hash of their key, and keeps the ``max_words`` and ``max_grams`` most
    frequent entries: both bounds hold however large the corpus is. Rows without a
    language are not learned from.
    """
    labelled = small_text_batches(labelled).where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents_per_language / sizes[lang])])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((lang, w) for lang, text in zip(batch["lang"], batch["text"]) for w in words_of(text))
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in counts.items()], columns=["lang", "word", "n"])

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams_of(word, size):
                        counts[lang, gram] += n
            yield pd.DataFrame([(lang, g, n) for (lang, g), n in counts.items()], columns=["lang", "gram", "n"])

    words = (
        sample.mapInPandas(count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .persist()
    )
    grams = (
        words.mapInPandas(count_grams, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    top_words = words.where("n > 1").orderBy(F.desc("n"), "word", "lang").limit(max_words).collect()
    top_grams = grams.orderBy(F.desc("n"), "gram", "lang").limit(max_grams).collect()
    words.unpersist()
    return LanguageModel(
        languages, _log_frequencies(top_words, "word", languages), _log_frequencies(top_grams, "gram", languages)
    )


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """The language of a whole text as a struct (lang, score); score is the posterior.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    when the model has learned no language. Equal scores go to the first language by name.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _WordRows(model)
        for batch in batches:
            out = []
            for text in batch:
                words = words_of(text)
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    out.append((UNDETERMINED, 0.0))
                    continue
                rows.forget_when_full(len(words))
                at = np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))
                total = rows.scores[at].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    # Otherwise a filter on the result would run the model once more.
    return predict.asNondeterministic()(text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents with a ``text`` column; other columns
    pass through, and columns already named so are replaced."""
    found = small_text_batches(documents).withColumn("_found", predicted_language(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
