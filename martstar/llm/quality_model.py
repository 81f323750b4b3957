"""Score text quality with an additive model of feature tables and pairwise tables.

Every text is measured by a few features. Each is cut into bins, and a model
adds up one table entry per feature, and one per chosen pair of features. The
tables are learned by boosting: round after round, each feature in turn gets a
small tree over its own bins, fitted to what is still unexplained. Then the
pairs that explain most of the rest get tables of their own. Scoring is a few
lookups and a sum, and the tables can be read to see what counts for what.

Null and empty texts have all features zero and are scored like any other. If
there is no label to learn from, every score is 0.5. Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.llm.common import kept

FEATURES = (
    "words", "word_length", "distinct_words", "distinct_runs", "upper", "digits", "symbols", "marks", "other_letters",
    "line_breaks", "marked_words", "repeated_lines",
)
BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 8
#: Labelled texts to learn from, at most (about).
LABELS = 40_000


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>@^~=+_\\{}[]"))
_MARKS = np.isin(np.arange(256), list(b".,;:!?'\"()-/"))
_CLASSES = {"upper": _members((65, 90)), "digits": _members((48, 57)), "symbols": _SYMBOLS, "marks": _MARKS,
            "other_letters": _members((128, 255)), "line_breaks": _members((10, 10))}


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features of each text, one column per entry of ``FEATURES``."""
    found = wd.find_words(data, offsets, wd.SPACED)
    counts, sizes = found.counts(), np.diff(offsets)
    result = {name: np.zeros(len(sizes)) for name in FEATURES}
    filled = np.flatnonzero(sizes)
    for name, members in _CLASSES.items():
        if len(filled):
            result[name][filled] = np.add.reduceat(members[data], offsets[filled], dtype=np.int64) / sizes[filled]
    worded = np.flatnonzero(counts)
    result["words"] = np.log1p(counts)
    if len(worded):
        at = found.bounds[worded]
        result["word_length"][worded] = np.add.reduceat(found.ends - found.starts, at) / counts[worded]
        marked = (_SYMBOLS | _MARKS)[found.data[found.ends - 1]]
        result["marked_words"][worded] = np.add.reduceat(marked, at, dtype=np.int64) / counts[worded]
    runs = wd.gram_hashes(found.hashes, 3)
    lines = wd.find_words(data, offsets, _members((0, 9), (11, 255)))
    for text in worded:
        start, end = found.bounds[text], found.bounds[text + 1]
        result["distinct_words"][text] = len(np.unique(found.hashes[start:end])) / (end - start)
        if end - start > 2:
            result["distinct_runs"][text] = len(np.unique(runs[start:end - 2])) / (end - start - 2)
        own = lines.hashes[lines.bounds[text]:lines.bounds[text + 1]]
        result["repeated_lines"][text] = 1 - len(np.unique(own)) / len(own)
    return np.stack([result[name] for name in FEATURES], axis=1)


@dataclass
class AdditiveModel:
    """``edges`` of the bins of each feature, their tables, and the tables of feature pairs."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, features[:, at], "right") for at, cuts in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(bins))[:, None], bins].sum(axis=0)
        for (one, other), table in self.pairs.items():
            total = total + table[bins[one] // 4, bins[other] // 4]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Fit the sums of each bin with a tree of up to four leaves; returns a value for each bin."""
    leaves = [(0, len(slope))]
    for _ in range(2):
        split = []
        for start, end in leaves:
            left, weight = np.cumsum(slope[start:end]), np.cumsum(curve[start:end])
            gain = left**2 / (weight + 1) + (left[-1] - left)**2 / (weight[-1] - weight + 1)
            at = start + int(gain.argmax()) + 1
            split += [(start, at), (at, end)] if start < at < end else [(start, end)]
        leaves = split
    values = np.zeros(len(slope))
    for start, end in leaves:
        values[start:end] = slope[start:end].sum() / (curve[start:end].sum() + 1)
    return values


def train_quality_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0)
             for column in features.T]
    model = AdditiveModel(edges)
    if not len(labels) or labels.min() == labels.max():
        model.base = 0.0 if not len(labels) else 4.0 * (2 * float(labels[0]) - 1)
        return model
    model.base = float(np.log(labels.mean() / (1 - labels.mean())))
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        share = 1 / (1 + np.exp(-total))
        return labels - share, share * (1 - share)

    for _ in range(ROUNDS):
        for at, own in enumerate(bins):
            slope, curve = unexplained()
            step = RATE * _tree(np.bincount(own, slope, BINS), np.bincount(own, curve, BINS))
            model.tables[at] += step
            total += step[own]
    side = BINS // 4
    cells = {pair: bins[pair[0]] // 4 * side + bins[pair[1]] // 4 for pair in combinations(range(len(bins)), 2)}
    slope, curve = unexplained()
    gain = {pair: (np.bincount(cell, slope, side**2)**2 / (np.bincount(cell, curve, side**2) + 1)).sum()
            for pair, cell in cells.items()}
    for pair in sorted(gain, key=gain.get)[-PAIRS:]:
        model.pairs[pair] = np.zeros((side, side))
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            slope, curve = unexplained()
            slopes, curves = (np.bincount(cells[pair], one, side**2).reshape(side, side) for one in (slope, curve))
            # A tree over the rows of the table, then one over the columns within each of its halves.
            rows = _tree(slopes.sum(axis=1), curves.sum(axis=1))
            upper = rows > np.median(rows)
            step = np.zeros((side, side))
            for half in (upper, ~upper):
                if half.any():
                    step[half] = RATE * _tree(slopes[half].sum(axis=0), curves[half].sum(axis=0))
            table += step
            total += step.reshape(-1)[cells[pair]]
    return model


def _measuring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wd.text_slices(batches):
        values = measure(data, offsets)
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "features": wd.lists(
            pa.array(values.reshape(-1)), np.full(len(values), len(FEATURES)))})


def _scoring(model: AdditiveModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(values))})

    return run


def score_quality(docs: DataFrame, labels: DataFrame, max_labels: int = LABELS) -> DataFrame:
    """``score`` (0 to 1) of every document (doc_id, text), learned from ``labels`` (doc_id, quality)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = kept(docs.select("doc_id", "text").mapInArrow(_measuring, f"doc_id {kind}, features array<double>"))
    usable = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = (measured.join(usable.where(draw < max_labels / max(usable.count(), 1)), "doc_id")
              .select("doc_id", "quality", "features").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    values = sample.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = train_quality_model(values, sample.column("quality").to_numpy().astype(float))
    return measured.mapInArrow(_scoring(model), f"doc_id {kind}, score double")
