"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords: all runs of two to four UTF-8 bytes inside
its lower-cased words, hashed into a fixed table. A linear softmax on that average gives the language.
The model is trained by stochastic gradient descent on fragments of a bounded sample of labelled
texts; then a temperature and a rejection limit are fitted on fragments that training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workers import _LOWER, _SPACE, share_code, text_blocks

BUCKETS = 1 << 17
SIZES = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding times the softmax weights, which is all that averaging
    needs. A text is rejected if its calibrated probability is not above ``limit``, or if too few of its
    subwords are ``known`` from the texts of the predicted language: a language that was not learned can be
    closer to one of the learned ones than to the others, but it is not made of the same subwords."""

    languages: list[str]
    table: np.ndarray
    temperature: float
    limit: float
    #: Whether the learned texts of each language hold each bucket.
    known: np.ndarray | None = None
    #: The share of known subwords to expect in each language, and how far below it a text may be, in
    #: units of one over the square root of its subwords: short texts vary more. Beyond ``span`` subwords,
    #: as many as the calibration texts have, longer texts are not judged more strictly.
    expected: np.ndarray | None = None
    novelty: float = np.inf
    span: float = 1.0

    def strange(self, bucket: np.ndarray, owner: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How far each text's share of known subwords is below what its language lets expect."""
        counts = np.bincount(owner, minlength=len(language))
        share = np.bincount(owner, self.known[bucket, language[owner]], len(language)) / np.maximum(counts, 1)
        return (self.expected[language] - share) * np.sqrt(np.minimum(counts, self.span))


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of a block of texts and the index of the text each belongs to.
    A word's surrounding space counts as part of it."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    low = np.where(_SPACE[data], np.uint8(32), _LOWER[data]).astype(np.uint32)
    space = low == 32
    buckets, owners = [], []
    for size in SIZES:
        n = len(low) - size + 1
        if n <= 0:
            continue
        code = np.zeros(n, np.uint32)
        for i in range(size):
            code = code * np.uint32(0x01000193) ^ low[i : i + n]
        keep = owner[:n] == owner[size - 1 :]
        for i in range(1, size - 1):
            keep &= ~space[i : i + n]
        keep &= ~(space[:n] & space[size - 1 :])
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        buckets.append((code[keep] >> np.uint32(15)).astype(np.int64))
        owners.append(owner[:n][keep])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


def _logits(model: LanguageModel, bucket: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    counts = np.maximum(np.bincount(owner, minlength=n), 1)
    sums = [np.bincount(owner, model.table[bucket, k], n) for k in range(len(model.languages))]
    return np.stack(sums, 1) / counts[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fragments(batches: Iterator[pa.RecordBatch], per_text: int, length: int) -> Iterator[pa.RecordBatch]:
    """Up to ``per_text`` pieces of ``length`` characters, spread evenly over each text."""
    for batch in batches:
        out: list[tuple[str, str]] = []
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            step = max(length, len(text) // per_text)
            out += [(text[i : i + length], label) for i in range(0, len(text), step)][:per_text]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.string()) for k in (0, 1)], ["text", "label"])


def train_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
    sample_texts: int = 700, per_text: int = 4, length: int = 300, epochs: int = 5, size: int = 16,
    reject_share: float = 0.001,
) -> LanguageModel:
    """Fit a model on labelled texts.

    The sample is bounded: about ``sample_texts`` texts of each label, chosen by a hash of ``key``, and
    ``per_text`` fragments of ``length`` characters from each. A fifth of the texts' fragments serve
    for calibration only. All but ``reject_share`` of the calibration fragments reach the rejection limit, which
    is at most halfway between pure chance and one half, and all but as many have enough known subwords. Without labelled texts the model has no
    languages and leaves every text undetermined."""
    share_code(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(F.col(key)).alias("h"))
    rows = rows.where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    chosen = F.lit(False)
    for name, n in sizes.items():
        # The share is exact to 2^-53, so that a label with billions of texts has its sample too.
        share = int(min(1.0, sample_texts / n) * (1 << 53))
        chosen = chosen | ((F.col("label") == name) & (F.shiftrightunsigned("h", 11) < share))
    pieces = rows.where(chosen).select("text", "label").mapInArrow(
        lambda b: fragments(b, per_text, length), "text string, label string"
    ).toPandas()
    pieces = pieces.sort_values(["text", "label"], ignore_index=True)
    rng = np.random.default_rng(7)
    pieces = pieces.iloc[rng.permutation(len(pieces))]
    target = np.searchsorted(languages, pieces["label"])
    held = np.arange(len(pieces)) % 5 == 4
    features: list[np.ndarray] = []
    for first, end, data, offsets in text_blocks(pa.array(pieces["text"], pa.string()), 1 << 18):
        bucket, owner = subwords(data, offsets)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=end - first)
        features += np.split(bucket[order].astype(np.int32), np.cumsum(counts)[:-1])
    embed = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    # No bias: a text without familiar subwords fits all languages alike, and is rejected.
    weight = np.zeros((size, len(languages)), np.float32)
    train = np.flatnonzero(~held)
    step, total = 0, epochs * (len(train) // 32 + 1)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(train), len(train) // 32 + 1):
            parts = [features[i] for i in batch]
            counts = np.array([len(p) for p in parts])
            batch, parts, counts = batch[counts > 0], [p for p in parts if len(p)], counts[counts > 0]
            step += 1
            if not len(batch):
                continue
            flat = np.concatenate(parts)
            mean = np.add.reduceat(embed[flat], np.r_[0, np.cumsum(counts)[:-1]]) / counts[:, None]
            error = _softmax(mean @ weight)
            error[np.arange(len(batch)), target[batch]] -= 1
            rate = 1.0 * (1 - step / (total + 1))
            # Steps no longer than the curvature allows, however short a fragment and large the weights.
            far = rate * np.minimum(20 / counts, 4 / (len(batch) * (weight**2).sum() + 1e-9))
            pull = far[:, None] * (error @ weight.T)
            weight -= rate / max(1.0, float((mean**2).sum())) * (mean.T @ error).astype(np.float32)
            np.subtract.at(embed, flat, np.repeat(pull, counts, 0).astype(np.float32))
    # Buckets that no fragment has used say nothing about the language.
    used = np.zeros(BUCKETS, bool)
    for part in features:
        used[part] = True
    table = embed @ weight
    table[~used] = 0
    model = LanguageModel(languages, table.astype(np.float32), 1.0, 0.0)
    if held.any():
        logits = np.stack([table[features[i]].sum(0) / max(1, len(features[i])) for i in np.flatnonzero(held)])
        truth = target[held]
        likelihood = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=likelihood))
        best = _softmax(logits / model.temperature).max(1)
        model.limit = float(min((0.5 + 1 / len(languages)) / 2, np.quantile(best, reject_share)))
        model.known = np.zeros((BUCKETS, len(languages)), bool)
        for i in train:
            model.known[features[i], target[i]] = True
        tests = np.flatnonzero(held)
        bucket = np.concatenate([features[i] for i in tests])
        owner = np.repeat(np.arange(len(tests)), [len(features[i]) for i in tests])
        familiar = np.bincount(owner, model.known[bucket, truth[owner]], len(tests))
        counts = np.bincount(owner, minlength=len(tests))
        model.expected = np.bincount(truth, familiar, len(languages)) / np.maximum(np.bincount(truth, counts, len(languages)), 1)
        model.span = float(np.median(counts))
        model.novelty = float(np.quantile(model.strange(bucket, owner, truth), 1 - reject_share))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
        strange = np.zeros(len(batch), bool)
        texts = batch.column(column)
        for first, end, data, offsets in text_blocks(texts):
            ascii_letters = np.r_[0, np.cumsum((data | 32) - np.uint8(97) < 26)]
            letters = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[i] = any(map(str.isalpha, texts[first + int(i)].as_py()))
            if model.languages and letters.any():
                bucket, owner = subwords(data, offsets)
                chances = _softmax(_logits(model, bucket, owner, end - first) / model.temperature)
                if model.known is not None:
                    strange[first:end] = model.strange(bucket, owner, chances.argmax(1)) > model.novelty
                names[first:end] = np.where(letters, np.array(model.languages, object)[chances.argmax(1)], UNDETERMINED)
                scores[first:end] = np.where(letters, chances.max(1), 0)
        rejected = (names == UNDETERMINED) | (scores <= model.limit) | strange
        added = [pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
        kept = [batch.column(i) for i in range(batch.num_columns) if i != column]
        yield pa.RecordBatch.from_arrays([*kept, *added], [str(i) for i in range(len(kept) + 3)])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` (calibrated probability) and ``rejected`` for
    every row. A text that is null, empty or without a letter gets ``und``, score 0, and is rejected.
    Columns other than these are left out, so their names cannot clash."""
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)])
    return rows.mapInArrow(
        lambda b: _predict(b, shared.value, len(keep)), f"{fields}, lang_pred string, score double, rejected boolean"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language the model accepts."""
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = next(_predict(iter([batch]), shared.value, column))
            yield batch.filter(pa.array(~judged.column(judged.num_columns - 1).to_numpy(zero_copy_only=False)))

    return docs.mapInArrow(accepted, docs.schema)
