"""Tell the language of a text from averaged embeddings of its hashed letter groups.

Every run of two to four bytes of the lower-cased text is hashed to one of a
fixed number of buckets, each with a small embedding. The mean embedding of a
text goes through one linear layer and a softmax. Embeddings and layer are
trained together by stochastic gradient descent on whole texts and short
excerpts. Because everything before the softmax is linear, the trained model
folds into one table of scores per bucket, and a text is scored by averaging
table rows.

A temperature fitted on texts kept out of training makes the probabilities
honest. Texts whose best probability is below ``rejection`` (a quantile of
those texts' probabilities) are left undetermined.

Null texts and texts without a letter are ``und`` with score 0, and so is every
text if there is nothing to learn from. Repeated texts get equal answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.operators.relational import top_per_group

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 12
#: Different texts of each language to learn from, at most.
TEXTS_PER_LANGUAGE = 1500
EXCERPT_BYTES = 240
EPOCHS = 4

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    threshold: float = 0.0


def _buckets(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the two-, three- and four-byte group at each position; groups past the end of a text use zeros."""
    padded = np.zeros(len(data) + 3, dtype=np.uint32)
    padded[:len(data)] = wd._LOWER[data]

    def following(step: int) -> np.ndarray:
        found = padded[step:len(data) + step] << np.uint32(8 * step)
        for back in range(1, step + 1):
            found[ends[ends >= back] - back] = 0
        return found

    two = padded[:-3] | following(1)
    three = two | following(2)
    four = three | following(3)
    hashed = [(group * np.uint32(factor)) >> np.uint32(16)
              for group, factor in ((two, 0x9E3779B1), (three ^ np.uint32(0x5BD1E995), 0x85EBCA6B), (four, 0xC2B2AE35))]
    return np.stack(hashed)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_language_model(texts: list[str], languages: list[str], rejection: float = 0.0, seed: int = 0) -> LanguageModel:
    """Fit the model on texts of known language."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))
    rng = np.random.default_rng(seed)
    target = np.array([names.index(one) for one in languages])
    examples = []
    for text, label in zip(texts, target):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        if len(data):
            start = int(rng.integers(0, max(1, len(data) - EXCERPT_BYTES)))
            for part in (data, data[start:start + EXCERPT_BYTES]):
                bucket, count = np.unique(_buckets(part, np.array([len(part)])), return_counts=True)
                examples.append((bucket, (count / count.sum()).astype(np.float32), label))
    rng.shuffle(examples)
    held_out = max(1, len(examples) // 10)
    held, learned = examples[:held_out], examples[held_out:] or examples
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for at in rng.permutation(len(learned)):
            bucket, weight, label = learned[at]
            mean = weight @ embedding[bucket]
            error = _softmax(mean @ layer)
            error[label] -= 1
            pulled = layer @ error
            layer -= 0.2 * rate * np.outer(mean, error)
            # Scaled so that texts of many groups move each embedding as much as short ones do.
            embedding[bucket] -= 20 * rate * np.outer(weight, pulled)
    table = embedding @ layer
    scores = np.array([weight @ table[bucket] for bucket, weight, _ in held])
    labels = np.array([label for *_, label in held])
    fit = lambda scale: -np.log(_softmax(scores * scale)[np.arange(len(labels)), labels] + 1e-12).mean()
    scale = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=fit)
    threshold = float(np.quantile(_softmax(scores * scale).max(axis=1), rejection)) if rejection else 0.0
    return LanguageModel(names, (table * scale).astype(np.float32), threshold)


def _scoring(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in wd.text_slices(batches, size=wd.SLICE_BYTES // 4):
            count = rows.num_rows
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            total = np.zeros((count, len(model.languages)), dtype=np.float64)
            lettered = np.zeros(count, dtype=bool)
            if len(filled):
                lettered[filled] = np.add.reduceat(_LETTERS[data], offsets[filled], dtype=np.int64) > 0
                if model.languages:
                    for bucket in _buckets(data, offsets[1:]):
                        total[filled] += np.add.reduceat(model.table[bucket], offsets[filled], axis=0)
            texts = rows.column("text")
            for at in np.flatnonzero(~lettered & (sizes > 0)):
                lettered[at] = any(letter.isalpha() for letter in texts[int(at)].as_py())
            known = lettered & bool(model.languages)
            names, best = np.full(count, UNKNOWN, dtype=object), np.zeros(count)
            if known.any():
                shares = _softmax(total[known] / (3 * sizes[known])[:, None])
                best[known] = shares.max(axis=1)
                names[known] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
                names[known & (best < model.threshold)] = UNKNOWN
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(best)})

    return run


def training_texts(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Up to ``per_language`` different texts of each language (``text``, ``lang``): those with the lowest
    hashes, which is a random choice that reruns repeat.

    The highest of these hashes travels to the texts, one for each language, and not the texts to it."""
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    different = usable.select("lang", F.xxhash64("text").alias("key")).distinct()
    highest = top_per_group(different, ["lang"], [F.col("key")], per_language).groupBy("lang").agg(F.max("key").alias("key"))
    limits = highest.agg(F.map_from_entries(F.collect_list(F.struct("lang", "key")))).scalar()
    return usable.where(F.xxhash64("text") <= F.element_at(limits, F.col("lang"))).distinct()


def identify_language(docs: DataFrame, labelled: DataFrame, rejection: float = 0.0) -> DataFrame:
    """``lang_pred`` and ``score`` of every document (doc_id, text), learned from ``labelled`` (text, lang)."""
    sample = training_texts(labelled).toArrow()
    pairs = sorted(zip(sample.column("lang").to_pylist(), sample.column("text").to_pylist()))
    model = train_language_model([text for _, text in pairs], [name for name, _ in pairs], rejection)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _scoring(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
