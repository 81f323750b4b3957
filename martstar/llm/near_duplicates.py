"""Group documents whose sets of word shingles are nearly equal.

1. One pass over the texts gives every document its number of distinct
   shingles, a digest of the set, MinHash bands, and an odd sketch: a bitmap in
   which every MinHash value flips one bit. Documents with equal sets are one
   class and go on as one.
2. Classes that share a band meet. The number of bits in which two odd sketches
   differ estimates the similarity, precisely where it is high; pairs clearly
   below the threshold go no further.
3. The remaining pairs are confirmed on the full shingle sets, and confirmed
   links are joined to components.

A band may hold very many classes, so its pairs are never listed. At first a
band's classes meet only its first one, which links most groups of copies at
once. Then only bands that still hold several components matter. There, the
classes outside the largest component are compared with all others on their full
sets, by one matrix product per block of classes, and a single link for each
two components found alike is passed on. Large bands are dealt out in pairs of blocks.

A text with fewer words than a shingle is one shingle by itself. Texts without
words, and null, are linked with nothing. A doc_id names one document: repeated
rows are that document again, and rows without an id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.llm.common import kept, row_key
from martstar.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 80
BANDS, ROWS = 30, 4
SKETCH_BITS = 512
#: Classes of a band that are compared in one task, at most (about twice as many where a band has more).
BLOCK = 2000
#: Pairs whose estimate is lower than the threshold by more than this aren't checked (4.5 standard errors).
MARGIN = 0.165

_factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = wd.find_words(data, offsets, wd.SPACED, lower=True)
    grams = wd.gram_hashes(found.hashes, length)
    sets = []
    for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if end - start >= length:
            sets.append(np.unique(grams[start:end - length + 1]))
        else:
            sets.append(wd.gram_hashes(found.hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64))
    return sets


def _signatures(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            sets = _shingle_sets(data, offsets, length)
            sizes = np.array([len(one) for one in sets], dtype=np.int64)
            filled = np.flatnonzero(sizes)
            lowest = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint64)
            digest = np.zeros((2, len(sets)), dtype=np.uint64)
            if len(filled):
                joined = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                for at, factor in enumerate(_factors):
                    lowest[filled, at] = np.minimum.reduceat(joined * factor, starts)
                digest[0, filled] = np.add.reduceat(wd.mix(joined), starts)
                digest[1, filled] = np.add.reduceat(wd.mix(joined ^ _factors[0]), starts)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for at in range(ROWS):
                bands = wd.mix(bands * np.uint64(31) + lowest[:, at::ROWS] + np.arange(BANDS, dtype=np.uint64))
            flips = (wd.mix(lowest ^ _factors) % np.uint64(SKETCH_BITS)).astype(np.int64)
            parity = np.zeros((len(sets), SKETCH_BITS), dtype=np.uint8)
            np.bitwise_xor.at(parity, (np.arange(len(sets))[:, None], flips), 1)
            sketch = np.packbits(parity, axis=1)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes),
                "digest": pa.array(digest[0].view(np.int64)), "check": pa.array(digest[1].view(np.int64)),
                "bands": wd.lists(pa.array(bands.reshape(-1).view(np.int64)), np.full(len(sets), BANDS)),
                "sketch": pa.array([row.tobytes() for row in sketch], pa.binary())})

    return run


def _most_flips(similarity: int) -> int:
    """In how many bits two odd sketches may differ for a pair to be worth checking."""
    differing = 2 * BANDS * ROWS * (1 - similarity / 100 + MARGIN)
    expected = SKETCH_BITS * (1 - np.exp(-2 * differing / SKETCH_BITS)) / 2
    return int(np.ceil(expected + 2))


def _bands(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups (rows come sorted by ``group``), with the bounds of the groups in them."""
    rest = None
    for batch in (*batches, None):
        table = rest if batch is None else pa.Table.from_batches([batch])
        if batch is not None and rest is not None:
            table = pa.concat_tables([rest, table])
        if not table:
            continue
        change = np.zeros(len(table) - 1, dtype=bool)
        for name in group:
            column = table.column(name).to_numpy()
            change |= column[1:] != column[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])
        if batch is not None:
            rest = table.slice(int(bounds[-2]))
            table, bounds = table.slice(0, int(bounds[-2])), bounds[:-1]
        if len(table):
            yield table, bounds


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(table), -1)


def _first_partners(most_flips: int) -> Callable:
    """Pairs of each band's first class with those that its sketch is close to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _bands(batches, ["band"]):
            rep, sketch = table.column("rep").to_numpy(), _sketches(table)
            first = np.repeat(bounds[:-1], np.diff(bounds))
            near = (rep != rep[first]) & (np.bitwise_count(sketch ^ sketch[first]).sum(axis=1) <= most_flips)
            yield pa.record_batch({"a": pa.array(rep[first][near]), "b": pa.array(rep[near])})

    return run


def _rest_links(most_flips: int, similarity: int) -> Callable:
    """Links between the components of each group, one for each two of them, found on full shingle sets."""

    def linked(shingles: list[np.ndarray], some: np.ndarray, others: np.ndarray) -> np.ndarray:
        chosen = np.concatenate([some, others])
        sizes = np.array([len(shingles[at]) for at in chosen])
        _, word, count = np.unique(np.concatenate([shingles[at] for at in chosen]), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(chosen)), sizes)
        common = count[word] > 1
        column = (np.cumsum(count > 1) - 1)[word[common]]
        held = np.zeros((len(chosen), int((count > 1).sum())), dtype=np.float32)
        held[row[common], column] = 1
        shared = held[:len(some)] @ held[len(some):].T
        union = sizes[:len(some), None] + sizes[None, len(some):] - shared
        return 100 * shared >= similarity * union

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _bands(batches, ["band", "block", "other"]):
            rep, component, sketch = table.column("rep").to_numpy(), table.column("component").to_numpy(), _sketches(table)
            sets = table.column("shingles").combine_chunks()
            links = set()
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = component[start:end]
                names, sizes = np.unique(own, return_counts=True)
                if len(names) < 2:
                    continue
                shingles = [np.frombuffer(one.as_buffer(), dtype=np.uint64) for one in sets.slice(start, end - start)]
                outside = np.flatnonzero(own != names[sizes.argmax()])
                for some in np.split(outside, range(64, len(outside), 64)):
                    near = np.zeros(end - start, dtype=bool)
                    for at in some:
                        flips = np.bitwise_count(sketch[start:end] ^ sketch[start + at]).sum(axis=1)
                        near |= (flips <= most_flips) & (own != own[at])
                    near = np.flatnonzero(near)
                    for others in np.split(near, range(256, len(near), 256)) if len(near) else ():
                        for one, other in zip(*np.nonzero(linked(shingles, some, others))):
                            one, other = some[one], others[other]
                            if own[one] != own[other]:
                                links.add((int(min(own[one], own[other])), int(max(own[one], own[other]))))
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _sets(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            yield pa.record_batch({"rep": rows.column("rep"), "shingles": pa.array(
                [one.tobytes() for one in _shingle_sets(data, offsets, length)], pa.binary())})

    return run


def _confirm(similarity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= similarity * (len(both) - shared))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "linked": pa.array(linked, pa.bool_())})

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Every document (doc_id, text) with ``n_shingles`` and ``component_id``, the smallest doc_id it is
    linked to directly or through others. ``similarity`` is the least Jaccard similarity, in per cent."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = kept(texts.mapInArrow(
        _signatures(shingle), "doc_id long, n_shingles long, digest long, check long, bands array<long>, sketch binary"))
    same_set = ["digest", "check", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    single = (signed.join(classes, same_set).where("doc_id = rep").groupBy("rep")
              .agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    banded = single.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    meeting = kept(banded.join(shared, "band").join(single.select("rep", "sketch"), "rep"))

    needed = meeting.select("rep").distinct()
    sets = kept(texts.withColumnRenamed("doc_id", "rep").join(needed, "rep").dropDuplicates(["rep"])
                .mapInArrow(_sets(shingle), "rep long, shingles binary"))
    most_flips = _most_flips(similarity)
    pairs = (meeting.repartition("band").sortWithinPartitions("band", "rep")
             .mapInArrow(_first_partners(most_flips), "a long, b long").distinct())
    links = kept(pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a")
                 .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b")
                 .select("a", "b", "set_a", "set_b")
                 .mapInArrow(_confirm(similarity), "a long, b long, linked boolean").where("linked").select("a", "b"))

    def located(joined: DataFrame) -> DataFrame:
        return (needed.join(joined, F.col("rep") == F.col("node"), "left")
                .select("rep", F.coalesce("component", "rep").alias("component")))

    components = kept(located(connected_components(links)))
    placed = meeting.join(components, "rep")
    blocks = F.ceil(F.col("n") / BLOCK)
    mixed = (placed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                        F.max("component").alias("high"))
             .where("low < high").select("band", blocks.alias("blocks")))
    dealt = (placed.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("band", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"),
                     "rep", "component", "sketch"))
    rest = kept(dealt.join(sets, "rep").repartition("band", "block", "other").sortWithinPartitions("band", "block", "other")
                .mapInArrow(_rest_links(most_flips, similarity), "a long, b long").distinct())
    if rest.take(1):
        components = located(connected_components(links.union(rest)))

    named = classes.join(components, "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id"))
    return signed.join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, without those that have a near copy of smaller doc_id
    in their group. Of rows repeated in full, one stays."""
    copies = (near_duplicate_groups(docs, shingle, similarity).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("_copy_id")).distinct())
    single = docs.join(copies, F.col("doc_id") == F.col("_copy_id"), "left_anti")
    key = row_key("doc_id", "text")
    repeated = (single.groupBy(key.alias("_repeated_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("_repeated_key"))
    once = single.join(repeated, key == F.col("_repeated_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.join(repeated, key == F.col("_repeated_key"), "left_anti").unionByName(once)
