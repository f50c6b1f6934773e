"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every character n-gram has a vector. A text is the average of the vectors of all its
n-grams, and a linear softmax turns that average into the probability of the toxic
class. Vectors and classifier are trained together, so a misspelling never seen shares
most of its n-gram vectors with the word it stands for.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
# Texts are cut into blocks of this many characters, which share their edges, to bound memory.
BLOCK = 1 << 18
# Every text counts so many n-grams without a vector more, which keeps a few odd words from
# deciding about a short text.
BLANK_GRAMS = 150
_SEPARATORS = re.compile(r"[\W_]+")


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams that lie within a word and its two edges."""
    plain = f" {_SEPARATORS.sub(' ', (text or '').lower()).strip()} "
    longest = max(GRAM_SIZES)
    for start in range(0, len(plain), BLOCK):
        code = np.frombuffer(plain[start : start + BLOCK + longest - 1].encode("utf-32-le"), dtype=np.uint32)
        space = code == 32
        value, crosses = code, np.zeros(len(code), dtype=bool)
        for size in range(2, longest + 1):
            if len(code) < size:
                break
            value = value[:-1] * np.uint32(0x01000193) ^ code[size - 1 :]
            crosses = crosses[:-1] | space[size - 2 : -1] if size > 2 else crosses[:-1]
            if size in GRAM_SIZES:
                mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield mixed[:BLOCK][~crosses[:BLOCK]] >> np.uint32(14)


def gram_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of a text and the share of each among all its n-grams."""
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *gram_buckets(text)]), return_counts=True)
    return found.astype(np.int32), (counts / (BLANK_GRAMS + counts.sum())).astype(np.float32)


class ToxicityModel:
    """The contribution of each n-gram bucket to the log odds of the toxic class."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def probability(self, text: str | None) -> float:
        total, n = 0.0, 0
        for buckets in gram_buckets(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / (BLANK_GRAMS + n), -30, 30))))


def _batches(bags: list, known: np.ndarray, order: np.ndarray, size: int) -> list[tuple]:
    """Batches of texts, their n-grams listed by text for the averages and by n-gram for the gradient."""
    out = []
    for at in range(0, len(order), size):
        picked = order[at : at + size]
        parts = [(grams[k], share[k], np.full(k.sum(), row)) for row, i in enumerate(picked)
                 for grams, share in [bags[i]] for k in [known[grams]]]
        grams, share, rows = (np.concatenate(x) for x in zip(*parts))
        by_gram = np.argsort(grams, kind="stable")
        touched, starts = np.unique(grams[by_gram], return_index=True)
        out.append((picked, grams, share[:, None], rows, by_gram, touched, starts))
    return out


def train(
    texts: list[str | None], toxic: np.ndarray, size: int = 4, epochs: int = 6, least_texts: int = 8, seed: int = 7
) -> ToxicityModel:
    """Fit n-gram vectors and the softmax together, by Adam on batches of texts.

    In the loss all harmless texts together weigh twice as much as all toxic ones, however
    rare one class is, so a doubtful text counts as harmless. N-grams found in fewer
    than ``least_texts`` texts keep no weight, so single texts aren't learned by heart.
    With only one class, or no text at all, every answer is the share of that class.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), 30.0 if toxic.any() else -30.0)
    rng = np.random.default_rng(seed)
    bags = [gram_shares(t) for t in texts]
    known = np.bincount(np.concatenate([grams for grams, _ in bags]), minlength=BUCKETS) >= least_texts
    weight = np.where(toxic == 1, 1 / toxic.mean(), 2 / (1 - toxic.mean())) / 3
    params = [rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32) * known[:, None],
              rng.normal(0, 1, (size, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    batches, steps = _batches(bags, known, rng.permutation(len(texts)), 64), 0
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            picked, grams, share, rows, by_gram, touched, starts = batches[b]
            vectors, softmax, bias = params
            means = np.zeros((len(picked), size), dtype=np.float32)
            filled, at = np.unique(rows, return_index=True)
            if len(filled):
                means[filled] = np.add.reduceat(vectors[grams] * share, at)
            logits = means @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(picked)), toxic[picked]] -= 1
            p = (p * (weight[picked] / len(picked))[:, None]).astype(np.float32)
            grads = [(slice(None), means.T @ p), (slice(None), p.sum(axis=0))]
            if len(touched):
                grads.insert(0, (touched, np.add.reduceat(((p @ softmax.T)[rows] * share)[by_gram], starts)))
            steps += 1
            rate = 0.05 * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            for k, (part, g) in enumerate(grads, start=3 - len(grads)):
                first[k][part] = m = 0.9 * first[k][part] + 0.1 * g
                second[k][part] = v = 0.999 * second[k][part] + 0.001 * g * g
                params[k][part] -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    vectors, softmax, bias = params
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, toxic_texts: int = 1500, harmless_texts: int = 3000, key: str = "doc_id"
) -> ToxicityModel:
    """Train on the texts (key, text) of labelled documents (key, toxic).

    About ``toxic_texts`` and ``harmless_texts`` texts at most, picked by a hash of their
    key, go to the trainer, however large the corpus is. Labels are picked before they
    meet their texts, so no other text is moved. Rows without a label are ignored.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, toxic_texts / sizes.get(1, 1)).otherwise(
        harmless_texts / sizes.get(0, 1)
    )
    picked = labels.where(draw < share).distinct()
    sample = documents.select(key, "text").join(F.broadcast(picked), key).toPandas()
    sample = sample.sort_values(key, kind="stable")
    return train(list(sample["text"]), sample["toxic"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic. Null and empty texts have
    no n-grams and get the probability that the softmax gives to an empty average."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.probability(t) for t in batch], dtype="float64")

    return score(text)
