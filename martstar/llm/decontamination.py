"""Find documents that contain passages of a benchmark.

Every benchmark item is a set of windows of ``window`` consecutive words (one
shorter window if the item has fewer words). Winnowing keeps the smallest
``gram``-word hash of each window, on both sides, so a shared window always
shares a fingerprint. A join of the fingerprints leaves few documents and few
places in them. Around those places the hits are extended to whole windows,
which are joined with the benchmark's windows by their own hash.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
compared in lower case (A-Z only). Null and empty texts have no words: such a
document is clean and such an item matches nothing. Repeated documents get
equal results, repeated items are reported each by its id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.llm.common import row_key

WINDOW = 10
GRAM = 5


def _fingerprints(window: int, gram: int, short: list[int]) -> Callable:
    """Winnowed fingerprints of each text: all whole n-grams for the lengths in ``short``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            found = wd.find_words(data, offsets, wd.ALPHANUMERIC, lower=True)
            room = found.room()
            grams = wd.gram_hashes(found.hashes, gram)
            lowest = wd.window_minima(grams, window - gram + 1)
            at = [np.unique(lowest[room[:len(lowest)] >= window])]
            hashes = [grams[at[0]]]
            for length in short:
                whole = wd.gram_hashes(found.hashes, length)
                at.append(np.flatnonzero(room[:len(whole)] >= length))
                hashes.append(whole[at[-1]])
            at, hashes = np.concatenate(at), np.concatenate(hashes)
            text = np.searchsorted(found.bounds, at, "right") - 1
            keys = rows.column("key").to_numpy(zero_copy_only=False)
            yield pa.record_batch({"key": pa.array(keys[text]), "fingerprint": pa.array(hashes.view(np.int64)),
                                   "place": pa.array((at - found.bounds[text]).astype(np.int32))})

    return run


def _windows(window: int, gram: int, sizes: list[int]) -> Callable:
    """Hashes of the windows that hold a fingerprint at one of the ``places`` of each text."""
    reach = window - gram + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            found = wd.find_words(data, offsets, wd.ALPHANUMERIC, lower=True)
            room = found.room()
            places = rows.column("places")
            text = np.repeat(np.arange(rows.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
            marked = places.flatten().to_numpy(zero_copy_only=False) + found.bounds[text]
            keys = rows.column("key").to_numpy(zero_copy_only=False)
            for size in sizes:
                near = marked[:, None] - np.arange(reach if size == window else 1)
                near = np.unique(near[near >= found.bounds[text][:, None]])
                near = near[room[near] >= size]
                owner = np.searchsorted(found.bounds, near, "right") - 1
                hashes = wd.gram_hashes(found.hashes, size)
                yield pa.record_batch({
                    "key": pa.array(keys[owner]), "start": pa.array((near - found.bounds[owner]).astype(np.int32)),
                    "size": pa.array(np.full(len(near), size, dtype=np.int32)),
                    "passage": pa.array(hashes[near].view(np.int64)),
                })

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wd.text_slices(batches):
        counts = wd.find_words(data, offsets, wd.ALPHANUMERIC).counts()
        yield pa.record_batch({"id": rows.column("id"), "key": rows.column("key"), "n_words": pa.array(counts)})


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per contaminated text: ``key`` (``row_key`` of doc_id and text), ``n_hit``
    (words inside benchmark windows), ``items`` (ids of the items found) and ``spans``
    (first word and length of every window found)."""
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text")
    items = benchmark.select(row_key("item_id", "text").alias("key"), "item_id", "text").distinct()
    counted = items.select("key", F.col("key").alias("id"), "text").mapInArrow(_word_counts, "id long, key long, n_words long")
    lengths = F.least("n_words", F.lit(window))
    sizes = sorted(r[0] for r in counted.where("n_words > 0").select(lengths.cast("int")).distinct().collect())
    short = [size for size in sizes if size < window]

    marks = "key long, fingerprint long, place int"
    wanted = (items.select("key", "text").mapInArrow(_fingerprints(window, gram, short), marks)
              .select("fingerprint").distinct())
    places = (texts.mapInArrow(_fingerprints(window, gram, short), marks)
              .join(wanted, "fingerprint", "left_semi")
              .groupBy("key").agg(F.collect_set("place").alias("places")))

    spans = "key long, start int, size int, passage long"
    everywhere = F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0))).cast("array<int>")
    passages = (items.join(counted.drop("id"), "key").where("n_words > 0")
                .select("key", "text", everywhere.alias("places"))
                .mapInArrow(_windows(window, gram, sizes), spans)
                .join(items.select("key", "item_id"), "key")
                .join(counted.select("key", lengths.alias("own_size")), "key").where("size = own_size")
                .groupBy("passage").agg(F.collect_set("item_id").alias("item_ids")))
    found = (texts.join(places, "key").mapInArrow(_windows(window, gram, sizes), spans).join(passages, "passage")
             .groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
                                 F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["start"] + span["size"]).alias("end"),
            (so_far["words"] + F.greatest(F.lit(0), span["start"] + span["size"]
                                          - F.greatest(so_far["end"], span["start"]))).alias("words")),
        lambda total: total["words"])
    return found.select("key", covered.alias("n_hit"), "items", "spans")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every document with ``n_words``, ``n_hit`` (0 if clean), ``items`` and ``spans`` (empty if clean)."""
    counts = (docs.select(F.col("doc_id").alias("id"), row_key("doc_id", "text").alias("key"), "text")
              .mapInArrow(_word_counts, f"id {docs.schema['doc_id'].dataType.simpleString()}, key long, n_words long"))
    return (counts.join(benchmark_hits(docs, benchmark, window, gram), "key", "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array()).alias("items"), F.coalesce("spans", F.array()).alias("spans")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The documents, with all their columns, that hold no window of the benchmark."""
    hits = benchmark_hits(docs, benchmark, window, gram).select(F.col("key").alias("_hit_key"))
    return docs.join(hits, row_key("doc_id", "text") == F.col("_hit_key"), "left_anti")
