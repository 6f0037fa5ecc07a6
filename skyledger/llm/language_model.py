"""Scoring texts with a log-bilinear language model.

Tokens are lower-cased words and one end per text. The model predicts a token's class from the two tokens
before it: each of the most frequent words is a class of its own, and the others form classes of words
about as frequent, whose number grows with the vocabulary. Inside a class a word has its smoothed share of
the class's tokens, so every word has a probability that follows the context, and all add up to one. The
score of a class is the product of the summed context vectors and the class vector, plus a bias.

Training is noise-contrastive estimation in numpy. Every Spark task learns from its own texts, starting
from common parameters, and the results are averaged by the number of tokens; so all training texts count
and no task sees more than its share. Scoring normalises: batches of matrix products give the sum over
all classes for every context that occurs.

Word counts cover the whole corpus and stay in a table. Tasks hold a bounded number of frequent words;
the other words of each text meet the table in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workers import share_code, stored, text_blocks, word_hashes

#: Classes before those of less frequent words, vector size, noise tokens per step, tokens per step.
CLASSES, SIZE, NOISE, STEP = 1024, 24, 64, 1024
#: Classes of less frequent words for each doubling of the rank.
BANDS = 8
#: Frequent words that every task holds, 24 bytes each. The rest share the class ``OTHER``.
HELD_WORDS = 1 << 18
END = np.uint64(0x5851F42D4C957F2D)
OTHER, END_CLASS = 0, 1


@dataclass
class Vocabulary:
    """Frequent words by hash, with their training counts and classes, and the corpus's totals."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int

    @property
    def size(self) -> int:
        """The number of classes."""
        return max(CLASSES, int(self.classes.max()) + 1)

    def inner(self) -> np.ndarray:
        """The log10 of each word's smoothed share of its class; 0 for a word that is a class of its own."""
        smoothed = self.counts + 0.5
        return np.log10(smoothed / np.bincount(self.classes, smoothed)[self.classes])

    @property
    def others(self) -> tuple[int, int]:
        """Training tokens and distinct words of the shared class."""
        own = self.counts[self.classes != OTHER]
        return self.tokens - int(own.sum()), self.distinct - int((own > 0).sum())


@dataclass
class Model:
    """Context vectors for both places, class vectors, biases, and log sums by context as they are met."""

    first: np.ndarray
    second: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    sums: np.ndarray | None = field(default=None, repr=False)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.first, self.second, self.target, self.bias)])

    @staticmethod
    def unflat(values: np.ndarray) -> Model:
        n = len(values) // (3 * SIZE + 1)
        first, second, target, bias = np.split(values.astype(np.float32), np.arange(1, 4) * n * SIZE)
        return Model(*(x.reshape(n, SIZE).copy() for x in (first, second, target)), bias.copy())

    def log_probability(self, context: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Natural log-probability of classes after contexts, each ``first * classes + second``."""
        n = len(self.bias)
        if self.sums is None:
            self.sums = np.full(n * n, np.nan, np.float32)
        new = np.unique(context[np.isnan(self.sums[context])])
        for i in range(0, len(new), 2048):
            part = new[i : i + 2048]
            scores = (self.first[part // n] + self.second[part % n]) @ self.target.T + self.bias
            top = scores.max(1, keepdims=True)
            self.sums[part] = np.log(np.exp(scores - top).sum(1)) + top[:, 0]
        mixed = self.first[context // n] + self.second[context % n]
        return np.einsum("ij,ij->i", mixed, self.target[now]) + self.bias[now] - self.sums[context]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of a block of texts, an end after each text, and the offsets of each text's."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, training count, count) of a stretch of texts; column 1 tells training texts."""
    held: list[np.ndarray] = []

    def merge(parts: list[np.ndarray]) -> np.ndarray:
        words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        sums = [np.bincount(place, np.concatenate([p[i] for p in parts]).astype(np.float64), len(words)).astype(np.uint64) for i in (1, 2)]
        return np.stack([words, *sums])

    def out(part: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in part], ["word", "train", "n"])

    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_blocks(batch.column(0)):
            found, bounds = tokens(data, offsets)
            training = np.repeat(learn[first:end], np.diff(bounds))
            held.append(merge([np.stack([found, training.astype(np.uint64), np.ones(len(found), np.uint64)])]))
            if len(held) > 8:
                held = [merge(held)]
                if held[0].shape[1] > 1 << 20:
                    yield out(held.pop())
    if held:
        yield out(merge(held))


def _classes(found: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's class, its place among the frequent words, and whether it is one."""
    place = np.minimum(np.searchsorted(vocabulary.words, found), len(vocabulary.words) - 1)
    held = vocabulary.words[place] == found
    return np.where(held, vocabulary.classes[place], OTHER), place, held


def _contexts(classes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """The classes (of ``n``) of the two tokens before each, as one number; ends stand before a text."""
    one, two = np.roll(classes, 2), np.roll(classes, 1)
    starts = bounds[:-1]
    two[starts] = one[starts] = END_CLASS
    later = starts[np.diff(bounds) > 1] + 1
    one[later] = END_CLASS
    return one * n + two


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(model: Model, context: np.ndarray, now: np.ndarray, share: np.ndarray, rng: np.random.Generator, squares: list[np.ndarray], rate: float) -> None:
    """One pass of noise-contrastive estimation over tokens, with steps scaled by past gradients. All
    tokens of a step share its noise, drawn from the classes' shares of the corpus."""
    bounds, n = np.cumsum(share), len(share)
    log_noise = np.log(np.maximum(share, 1e-12) * NOISE).astype(np.float32)
    tables = [model.first, model.second, model.target, model.bias[:, None]]
    spread = np.arange(SIZE)

    def summed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount((rows[:, None] * SIZE + spread).ravel(), values.ravel(), n * SIZE).reshape(n, SIZE)

    for i in range(0, len(now), STEP):
        one, two, word = context[i : i + STEP] // n, context[i : i + STEP] % n, now[i : i + STEP]
        noise = np.minimum(np.searchsorted(bounds, (np.arange(NOISE) + rng.random()) / NOISE * bounds[-1]), n - 1)
        mixed = model.first[one] + model.second[two]
        real = _sigmoid(np.einsum("ij,ij->i", mixed, model.target[word]) + model.bias[word] - log_noise[word]) - 1
        false = _sigmoid(mixed @ model.target[noise].T + (model.bias - log_noise)[noise])
        pull = real[:, None] * model.target[word] + false @ model.target[noise]
        target = summed(word, real[:, None] * mixed) + summed(noise, false.T @ mixed)
        bias = np.bincount(word, real, n) + np.bincount(noise, false.sum(0), n)
        for table, square, change in zip(tables, squares, (summed(one, pull), summed(two, pull), target, bias[:, None]), strict=True):
            square += change * change
            table -= (rate * change / np.sqrt(square + 1e-6)).astype(np.float32)


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, start: np.ndarray, share: np.ndarray, rate: float, seed: int) -> Iterator[pa.RecordBatch]:
    model, seen = Model.unflat(start), 0
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    squares = [np.zeros((len(share), n)) for n in (SIZE, SIZE, SIZE, 1)]
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            found, bounds = tokens(data, offsets)
            classes, _, _ = _classes(found, vocabulary)
            order = rng.permutation(len(found))
            learn(model, _contexts(classes, bounds, len(share))[order], classes[order], share, rng, squares, rate)
            seen += len(found)
    if seen:
        yield _weighted(seen, model.flat().astype(np.float64) * seen)


def _weighted(weight: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weight], pa.int64()), pa.array([values.tobytes()], pa.binary())], ["weight", "model"])


def _sum_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight, total = 0, None
    for batch in batches:
        for w, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            values = np.frombuffer(values, np.float64)
            weight, total = weight + w, values if total is None else total + values
    if total is not None:
        yield _weighted(weight, total)


def build_vocabulary(docs: DataFrame, learns: Column, text: str = "text") -> tuple[DataFrame, Vocabulary]:
    """The table of all words (hash, training count, count) and its bounded frequent part."""
    rows = docs.select(F.col(text).alias("text"), learns.alias("learns"))
    counts = rows.mapInArrow(_count, "word long, train long, n long").groupBy("word").agg(F.sum("train").alias("train"), F.sum("n").alias("n"))
    table = stored(counts, "words")
    totals = table.agg(F.sum("train"), F.count_if(F.col("train") > 0)).first()
    top = table.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words, train = (top.column(i).to_numpy() for i in (0, 1))
    words = words.view(np.uint64)
    if END not in words:
        words, train = np.append(words, END), np.append(train, 0)
    rank = np.argsort(-train, kind="stable")
    rank = rank[words[rank] != END]
    classes = np.zeros(len(words), np.int64)
    classes[words == END] = END_CLASS
    own = CLASSES - 2
    classes[rank[:own]] = np.arange(2, 2 + len(rank[:own]))
    # Words that training has not seen go with the rarest that it has: a class needs tokens to learn from.
    place = np.clip(np.arange(own, len(rank)), own, max(own, np.count_nonzero(train[rank]) - 1))
    classes[rank[own:]] = CLASSES + (BANDS * np.log2(place / own)).astype(np.int64)
    order = np.argsort(words)
    return table, Vocabulary(words[order], train[order], classes[order], int(totals[0] or 0), int(totals[1]))


def train_model(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", passes: int = 2) -> Model:
    """Learn from all rows of ``docs``, in ``passes`` rounds of local learning and averaging."""
    context = docs.sparkSession.sparkContext
    size = vocabulary.size
    counts = np.bincount(vocabulary.classes, vocabulary.counts, size)
    counts[OTHER] = vocabulary.others[0]
    share = (counts + 0.5) / (counts + 0.5).sum()
    rng = np.random.default_rng(3)
    start = Model(*(rng.normal(0, 0.05, (size, SIZE)) for _ in range(3)), np.log(share)).flat()
    texts = docs.select(F.col(text).alias("text"))
    for number in range(passes):
        shared = context.broadcast((vocabulary, start))
        rate = 0.05 / (1 + number)
        models = texts.mapInArrow(lambda b, s=shared, r=rate, n=number: _train(b, *s.value, share, r, n), "weight long, model binary")
        models = stored(models, "models")
        # Sum in groups of 32, so neither a task nor the driver gets the models of all tasks.
        while (many := models.count()) > 32:
            models = stored(models.repartition(-(-many // 32)).mapInArrow(_sum_models, models.schema), "models")
        found = models.collect()
        if found:
            start = sum(np.frombuffer(r["model"], np.float64) for r in found) / sum(r["weight"] for r in found)
    return Model.unflat(start)


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, model: Model) -> Iterator[pa.RecordBatch]:
    """Sums over each text's tokens, but for its words that are not held: those are listed."""
    row = TaskContext.get().partitionId() << 40
    within = vocabulary.inner()
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(0)):
            found, bounds = tokens(data, offsets)
            classes, place, held = _classes(found, vocabulary)
            chance = model.log_probability(_contexts(classes, bounds, vocabulary.size), classes) / math.log(10)
            counts = vocabulary.counts[place]
            share = np.where(held, np.log10(counts + 0.5), 0)
            sums = [np.add.reduceat(x.astype(np.float64), bounds[:-1]) for x in (chance, share, np.where(held, within[place], 0), held & (counts > 0), classes == OTHER)]
            rare = np.flatnonzero(~held)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(found[rare].view(np.int64)))
            rows = np.arange(row, row + end - first)
            row += end - first
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(first, end - first) for c in batch.columns[1:]), pa.array(rows), pa.array(np.diff(bounds)), *map(pa.array, sums), lists],
                [*batch.schema.names[1:], "row", "n", "chance", "share", "inner", "known", "other", "rare"],
            )


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all whole texts; null texts are empty.

    Returns ``key``, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (by smoothed word counts alone) and score (by the model), both log10 probabilities of the text."""
    share_code(docs.sparkSession)
    table, vocabulary = build_vocabulary(docs, ~held_out, text)
    model = train_model(docs.where(~held_out), vocabulary, text)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"), held_out.alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = stored(rows.mapInArrow(
        lambda b: _score(b, *shared.value),
        f"key {kind}, held_out boolean, row long, n long, chance double, share double, inner double, known double, other double, rare array<long>",
    ), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(table.select("word", "train"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("train") + 0.5)).alias("rare_share"), F.count_if(F.col("train") > 0).alias("rare_known"))
    others, kinds = vocabulary.others
    whole = math.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    inside = math.log10(others + 0.5 * (kinds + 1))
    more = F.coalesce("rare_share", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", F.col("n").alias("n_tokens"),
        (F.col("known").cast("long") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("share") + more - F.col("n") * whole).alias("base_score"),
        (F.col("chance") + F.col("inner") + more - F.col("other") * inside).alias("score"),
    )
