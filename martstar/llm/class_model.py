"""Score texts with a class-based bigram model.

Every word belongs to a class. The exchange algorithm finds the classes of the
most frequent words: again and again it moves one word to the class that makes
the corpus likeliest under a class bigram. While it runs, all other words are
pooled by their endings. Then each of them gets the class that makes its own
occurrences likeliest, given the classes of the words before and after them,
and the bigrams are counted anew with the classes of all words. A text's
probability is the product of, for each word, the chance of its class after the
class before, and the chance of the word in its class. Both are smoothed and
add up to one, with a share kept for unseen words, which go by their ending.

The counts and classes of all words stay distributed. Only the bigrams of the
first words and endings, and the most frequent words, both of fixed number, are
sent to every executor; the other words of a text meet their classes in a join.
Frequent words would make that join uneven and never take part in it.

Texts are lower-cased (A-Z only), split at ASCII white space, and end with an
end mark that counts as a word. Null is an empty text, which has just the end
mark. Without anything to learn from, each word gets the share of unseen ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.llm.common import kept, row_key

#: Words that the exchange moves one by one, pools for endings, classes, and words known on every executor.
OWN_SYMBOLS, ENDINGS, CLASSES, FREQUENT = 1500, 256, 48, 100_000
SWEEPS = 3
#: Added to each count of a word; the same for all unseen words of an ending together.
SMOOTHING = 0.1
END = -1
#: Frequent words whose neighbours are sent as one row.
BLOCK = 5
#: Stands for the class of a neighbour that is yet to be joined.
OPEN = 255
#: Text bytes taken apart at once, and words counted before they are passed on.
SLICE_BYTES, COUNTED_TOGETHER = wd.SLICE_BYTES // 4, 2_000_000


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token (texts end with ``END``), and the bounds of the texts."""
    found = wd.find_words(data, offsets, lower=True)
    counts = found.counts()
    bounds = found.bounds + np.arange(len(found.bounds))
    hashes = np.full(len(found.hashes) + len(counts), END, dtype=np.int64)
    ending = np.zeros(len(hashes), dtype=np.int64)
    at = np.arange(len(found.hashes)) + np.repeat(np.arange(len(counts)), counts)
    hashes[at] = found.hashes.view(np.int64)
    last = found.data[found.ends - 1].astype(np.int64)
    before = found.data[np.maximum(found.ends - 2, found.starts)].astype(np.int64)
    ending[at] = (last * 31 + before * 7) % ENDINGS
    return hashes, ending, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts):
        hashes, ending = (np.concatenate(each) for each in zip(*parts))
        word, at, count = np.unique(hashes, return_index=True, return_counts=True)
        return pa.record_batch({"word": pa.array(word), "ending": pa.array(ending[at]), "n": pa.array(count)})

    parts, size = [], 0
    for _, data, offsets in wd.text_slices(batches, size=SLICE_BYTES):
        hashes, ending, _ = _tokens(data, offsets)
        parts.append((hashes, ending.astype(np.int16)))
        size += len(hashes)
        if size > COUNTED_TOGETHER:
            yield counted(parts)
            parts, size = [], 0
    if parts:
        yield counted(parts)


@dataclass
class ClassModel:
    """``words`` (sorted hashes of frequent words, with the end mark) with their ``counts``, ``symbols``
    (-1: by ending) and ``classes``, and the classes of the ``endings``, which unseen words take."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    #: log10 of the chance of a class after another, and of the smoothed number of words in each class.
    transitions: np.ndarray
    sizes: np.ndarray

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place among the frequent words, whether it is one, and class (others: by ending) of each token."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        frequent = self.words[at] == hashes
        return at, frequent, np.where(frequent, self.classes[at], self.endings[ending])

    def fit(self, pairs: np.ndarray, sizes: np.ndarray) -> None:
        """Take the chances from counts of a class after another, and of the words in each class."""
        alone = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
        # A few imagined occurrences, spread like the classes themselves, stand for pairs not seen.
        self.transitions = np.log10((pairs + 5 * alone) / (pairs.sum(axis=1, keepdims=True) + 5))
        self.sizes = np.log10(np.maximum(sizes, SMOOTHING))


def _before(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The value of the token before; a text begins after an end mark, its own."""
    before = np.roll(values, 1)
    before[bounds[:-1]] = values[bounds[1:] - 1]
    return before


def _after(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    after = np.roll(values, -1)
    after[bounds[1:] - 1] = values[bounds[:-1]]
    return after


def _count_pairs(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = OWN_SYMBOLS + ENDINGS
        total = np.zeros(size * size, dtype=np.int64)
        for _, data, offsets in wd.text_slices(batches, size=SLICE_BYTES):
            hashes, ending, bounds = _tokens(data, offsets)
            at, frequent, _ = shared.value.look_up(hashes, ending)
            own = np.where(frequent, shared.value.symbols[at], -1)
            symbol = np.where(own >= 0, own, OWN_SYMBOLS + ending)
            np.add.at(total, _before(symbol, bounds) * size + symbol, 1)
        pair = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(total[pair])})

    return run


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign symbols to classes so that the class bigrams of ``pairs`` (counts, symbol after symbol)
    make the corpus as likely as moving single symbols can."""
    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    own = np.empty(len(pairs), dtype=np.int64)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    grid = member.T @ pairs @ member
    weigh = lambda counts: counts * np.log(np.maximum(counts, 1e-9))
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for symbol in order[:int((size > 0).sum())]:
            after = np.bincount(own, pairs[symbol], classes)
            before = np.bincount(own, pairs[:, symbol], classes)
            itself = pairs[symbol, symbol]
            home = own[symbol]
            after[home] -= itself
            before[home] -= itself
            grid[home] -= after
            grid[:, home] -= before
            grid[home, home] -= itself
            # What joining each class adds to the likelihood, row by row and column by column.
            rows = weigh(grid + after) - weigh(grid)
            columns = weigh(grid + before[:, None]) - weigh(grid)
            corner = grid[every, every]
            gain = (rows.sum(axis=1) - rows[every, every] + columns.sum(axis=0) - columns[every, every]
                    + weigh(corner + after + before + itself) - weigh(corner))
            out, into = grid.sum(axis=1), grid.sum(axis=0)
            gain -= weigh(out + after.sum() + before + itself) - weigh(out)
            gain -= weigh(into + before.sum() + after + itself) - weigh(into)
            best = int(gain.argmax())
            moved += best != home
            own[symbol] = best
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += itself
        if not moved:
            break
    return own


def _likeliest(model: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """What a class before and a class after a word speak for each class of the word; whole numbers, so
    that sums don't depend on their order."""
    before, after = model.transitions - model.sizes, model.transitions.T
    return np.rint(before * 1e6).astype(np.int64), np.rint(after * 1e6).astype(np.int64)


def _frequent_neighbours(shared) -> Callable:
    """Count the classes before and after each frequent word that has no symbol of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        blocks = -(-len(model.words) // BLOCK)
        total = np.zeros(blocks * BLOCK * 2 * CLASSES, dtype=np.int32)
        for _, data, offsets in wd.text_slices(batches, size=SLICE_BYTES):
            hashes, ending, bounds = _tokens(data, offsets)
            at, frequent, own = model.look_up(hashes, ending)
            open_ = np.flatnonzero(frequent & (model.symbols[at] < 0))
            first = at[open_] * 2 * CLASSES
            np.add.at(total, first + _before(own, bounds)[open_], 1)
            np.add.at(total, first + CLASSES + _after(own, bounds)[open_], 1)
        total = total.reshape(blocks, -1)
        filled = np.flatnonzero(total.any(axis=1))
        for some in np.array_split(filled, len(filled) // 1000 + 1):
            yield pa.record_batch({"block": pa.array(some.astype(np.int32)),
                                   "counts": pa.array([total[at].tobytes() for at in some], pa.binary())})

    return run


def _frequent_classes(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.int32)
                total[block] = total.get(block, 0) + counts.astype(np.int64)
        if total:
            counts = np.stack(list(total.values())).reshape(-1, 2 * CLASSES)
            at = (np.array(list(total))[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            best = (counts @ np.concatenate(_likeliest(shared.value))).argmax(axis=1)
            found = counts.any(axis=1)
            yield pa.record_batch({"at": pa.array(at[found]), "class": pa.array(best[found])})

    return run


def _rare_neighbours(shared) -> Callable:
    """One row for each occurrence of a word that isn't frequent: the classes before and after it (of
    words that aren't frequent: by ending, plus ``CLASSES``), and the word after it if that isn't frequent.
    Pairs of frequent words are counted: their classes as ``word``, the count as ``next``, ``before`` -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, dtype=np.int64)

        def rows(word, before, after, following):
            return pa.record_batch({"word": pa.array(word), "before": pa.array(before.astype(np.int16)),
                                    "after": pa.array(after.astype(np.int16)), "next": pa.array(following)})

        for _, data, offsets in wd.text_slices(batches, size=SLICE_BYTES):
            hashes, ending, bounds = _tokens(data, offsets)
            _, frequent, own = shared.value.look_up(hashes, ending)
            marked = np.where(frequent, own, own + CLASSES)
            before = _before(marked, bounds)
            both = frequent & (before < CLASSES)
            pairs += np.bincount(before[both] * CLASSES + own[both], minlength=len(pairs))
            rare = np.flatnonzero(~frequent)
            # A text ends with the end mark, which is frequent, so the next token is one of the same text.
            yield rows(hashes[rare], before[rare], marked[rare + 1], hashes[rare + 1])
        pair = np.flatnonzero(pairs)
        yield rows(pair, np.full(len(pair), -1), np.full(len(pair), -1), pairs[pair])

    return run


def _rare_classes(shared) -> Callable:
    """From rows sorted by word: the words with class and count (kind "word"), counts of class pairs (kind
    "pair"), and words after a word of this class whose own class is still to be joined (kind "next")."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from_before, from_after = _likeliest(shared.value)
        pairs = np.zeros(CLASSES * CLASSES, dtype=np.int64)

        def rows(kind, word, own, n):
            return pa.record_batch({"kind": pa.array([kind] * len(word), pa.string()), "word": pa.array(word),
                                    "class": pa.array(own.astype(np.int16)), "n": pa.array(n.astype(np.int64))})

        def settle(word, before, after, following):
            counted = before < 0
            np.add.at(pairs, word[counted], following[counted])
            word, before, after, following = (x[~counted] for x in (word, before, after, following))
            if not len(word):
                return
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            n = np.diff(np.append(starts, len(word)))
            gain = from_before[before % CLASSES] + from_after[after % CLASSES]
            best = np.add.reduceat(gain, starts, axis=0).argmax(axis=1)
            own = np.repeat(best, n)
            known = before < CLASSES
            np.add.at(pairs, before[known] * CLASSES + own[known], 1)
            known = after < CLASSES
            np.add.at(pairs, own[known] * CLASSES + after[known], 1)
            yield rows("word", word[starts], best, n)
            yield rows("next", following[~known], own[~known], np.ones((~known).sum()))

        waiting = None
        for batch in batches:
            columns = [batch.column(name).to_numpy().astype(np.int64) for name in ("word", "before", "after", "next")]
            if waiting:
                columns = [np.concatenate(both) for both in zip(waiting, columns)]
            # More rows of the last word may follow.
            whole = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
            yield from settle(*[column[:whole] for column in columns])
            waiting = [column[whole:] for column in columns]
        if waiting:
            yield from settle(*waiting)
        pair = np.flatnonzero(pairs)
        yield rows("pair", pair, np.zeros(len(pair)), pairs[pair])

    return run


def train_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame, int, int]:
    """Learn from the column ``text``. Returns the model, the words it doesn't hold (word, class, n), and
    how many words there are, all and distinct ones."""
    context = texts.sparkSession.sparkContext
    texts = texts.select("text")
    counts = kept(texts.mapInArrow(_count_words, "word long, ending short, n long")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))
    top = counts.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, count, ending = (top.column(name).to_numpy() for name in ("word", "n", "ending"))
    if not len(word):
        word, count, ending = np.array([END]), np.array([0]), np.array([0])
    [sums] = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).collect()
    order = np.argsort(word)
    symbols = np.where(order < OWN_SYMBOLS, order, -1)
    model = ClassModel(word[order], count[order], symbols, np.zeros(len(word), dtype=np.int64),
                       np.zeros(ENDINGS, dtype=np.int64), np.zeros((1, 1)), np.zeros(1))
    found = (texts.mapInArrow(_count_pairs(context.broadcast(model)), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    size = OWN_SYMBOLS + ENDINGS
    pairs = np.zeros(size * size)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(size, size)
    classes = exchange_classes(pairs)
    member = np.eye(CLASSES)[classes]
    grid = member.T @ pairs @ member
    model.endings = classes[OWN_SYMBOLS:]
    model.classes = np.where(symbols >= 0, classes[symbols], model.endings[ending[order]])
    model.fit(grid, grid.sum(axis=0))

    shared = context.broadcast(model)
    better = (texts.mapInArrow(_frequent_neighbours(shared), "block int, counts binary").repartition("block")
              .mapInArrow(_frequent_classes(shared), "at long, class long").toArrow())
    model.classes = model.classes.copy()
    model.classes[better.column("at").to_numpy()] = better.column("class").to_numpy()
    shared = context.broadcast(model)
    rest = kept(texts.mapInArrow(_rare_neighbours(shared), "word long, before short, after short, next long")
                .repartition("word").sortWithinPartitions("word")
                .mapInArrow(_rare_classes(shared), "kind string, word long, class short, n long"))
    words = rest.where("kind = 'word'").select("word", "class", "n")
    both = rest.where("kind = 'next'").select("word", F.col("class").alias("before")).join(words, "word")
    grid = np.zeros(CLASSES * CLASSES)
    for row in (rest.where("kind = 'pair'").select(F.col("word").alias("pair"), "n")
                .unionAll(both.select((F.col("before") * F.lit(CLASSES) + F.col("class")).cast("long"), F.lit(1).cast("long")))
                .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        grid[row.pair] = row.n
    sizes = (np.bincount(model.classes, model.counts + SMOOTHING, CLASSES)
             + np.bincount(model.endings, minlength=CLASSES) * SMOOTHING)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
        sizes[row["class"]] += row.n + SMOOTHING * row.kinds
    model.fit(grid.reshape(CLASSES, CLASSES), sizes)
    return model, words, sums.n, sums.kinds


def _score(shared) -> Callable:
    """One row with the sums over a text's frequent words, and one for each occurrence of another word.

    ``place`` of the latter holds its position and, in a byte each, the classes before and after it
    (``OPEN``: not frequent either) and the class of its ending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        steps = model.transitions - model.sizes
        for rows, data, offsets in wd.text_slices(batches, size=SLICE_BYTES):
            hashes, ending, bounds = _tokens(data, offsets)
            at, frequent, own = model.look_up(hashes, ending)
            count = np.where(frequent, model.counts[at], 0)
            plain = np.where(frequent, np.log10(count + SMOOTHING), 0)
            marked = np.where(frequent, own, OPEN)
            before = _before(marked, bounds)
            score = np.where(frequent & (before != OPEN), steps[before % CLASSES, own], 0)
            starts, sizes = bounds[:-1], np.diff(bounds)
            key = rows.column("key").to_numpy(zero_copy_only=False)
            ids = rows.column("doc_id")
            sums = pa.StructArray.from_arrays([
                pa.array(sizes), pa.array(np.add.reduceat(count > 0, starts, dtype=np.int64)),
                pa.array(np.add.reduceat(plain, starts)), pa.array(np.add.reduceat(score, starts))],
                ["n_tokens", "n_known", "plain", "score"])
            yield pa.record_batch({"doc_id": ids, "key": pa.array(key), "word": pa.array(key),
                                   "place": pa.nulls(len(sizes), pa.int64()), "sums": sums})
            rare = np.flatnonzero(~frequent)
            text = np.repeat(np.arange(len(sizes)), sizes)[rare]
            place = (((rare - starts[text]) * 256 + before[rare]) * 256 + marked[rare + 1]) * 256 + own[rare]
            yield pa.record_batch({"doc_id": ids.take(pa.array(text)), "key": pa.array(key[text]),
                                   "word": pa.array(hashes[rare]), "place": pa.array(place),
                                   "sums": pa.nulls(len(rare), sums.type)})

    return run


def _add_steps(shared) -> Callable:
    """Add the chances of the classes in ``places`` and next to them to ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = shared.value.transitions - shared.value.sizes
        for batch in batches:
            places = batch.column("places")
            text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            place = places.flatten().to_numpy()
            order = np.lexsort((place, text))
            text, place = text[order], place[order]
            own, after, before = place % 256, place // 256 % 256, place // 65536 % 256
            score = np.where(before != OPEN, steps[before % CLASSES, own], 0)
            score += steps[own, np.where(after != OPEN, after, np.roll(own, -1))]
            total = batch.column("score").to_numpy() + np.bincount(text, score, len(places))
            yield batch.drop_columns(["places", "score"]).append_column("score", pa.array(total))

    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every document (doc_id, text) with its log10 probability under the class model (``score``) and
    under single word counts (``base_score``), ``n_tokens``, ``n_known`` (tokens seen in
    ``training``), and ``train_tokens``."""
    model, words, total, kinds = train_class_model(training)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text").mapInArrow(
        _score(shared), f"doc_id {kind}, key long, word long, place long, "
        "sums struct<n_tokens: long, n_known: long, plain: double, score: double>")
    seen = words.select("word", "class", F.col("n").alias("seen"))
    rare = F.when(F.col("place").isNotNull(), F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)).otherwise(0.0)
    by_ending = F.col("place") % 256
    summed = parts.join(seen, "word", "left").groupBy("doc_id", "key").agg(
        F.count("sums").alias("copies"), F.sum("sums.n_tokens").alias("n_tokens"),
        (F.coalesce(F.sum("sums.n_known"), F.lit(0))
         + F.count(F.when(F.col("place").isNotNull(), F.col("seen")))).alias("n_known"),
        (F.sum("sums.plain") + F.sum(rare)).alias("plain"), F.sum("sums.score").alias("score"),
        # Copies of a row have the same places, which count once.
        F.collect_set(F.col("place") - by_ending + F.coalesce("class", by_ending)).alias("places"))
    each = lambda name: F.col(name) / F.col("copies")
    scored = summed.select(
        "doc_id", "copies", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        each("plain").alias("plain"), "places", each("score").alias("score")).mapInArrow(
        _add_steps(shared), f"doc_id {kind}, copies long, n_tokens long, n_known long, plain double, score double")
    return scored.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (kinds + 1)))).alias("base_score"),
        (F.col("plain") + F.col("score")).alias("score"))
