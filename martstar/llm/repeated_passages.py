"""Remove long passages that already occur in an earlier document.

A window of ``window`` consecutive words is repeated if the same words also
start somewhere in a document with a smaller doc_id. Words covered by repeated
windows are removed; windows are judged on the input, not on what is left.

The corpus is its own reference, so no single index of it would fit anywhere.
It is cut into shards along fingerprints instead: each window belongs to the
smallest hash of the word groups in it, and equal windows have equal hashes.
Only stretches whose fingerprint occurs in several documents travel on. Where
stretches are equal as a whole, all but those of the earliest document are
repeated, however many there are. The different ones meet in their shard, where
they are streamed, in order of doc_id, through a suffix automaton of the
stretches before them. The length of the longest match that ends at each word
tells which windows are repeated. Shards are built where their documents meet,
so nothing that grows with the corpus is sent to every executor.

A fingerprint whose different stretches hold very many words, because they are many or
one of them repeats itself on and on, would make one automaton too large. Its windows are
grouped by a hash of all their words instead, which spreads them over the cluster and
finds the same repeats. Equal windows in a row, as one repeated word has them, stay one row.

Null texts have no words. Texts shorter than a window are left alone. Repeated
rows have equal doc_ids and don't count as each other's earlier documents. Null
doc_ids come before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm import words as wd
from martstar.llm.common import kept, row_key

WINDOW = 50
GROUP = 10
#: Different stretches that share a fingerprint, and words in them, up to which an automaton compares
#: them. One of a million words takes about 300 MB.
SHARD_STRETCHES, SHARD_WORDS = 2000, 1_000_000


def _stretches(window: int) -> Callable:
    """Runs of windows with the same fingerprint: its hash, the first window, their number, and a
    digest of the windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            found = wd.find_words(data, offsets)
            grams = wd.gram_hashes(found.hashes, GROUP)
            lowest = wd.window_minima(grams, window - GROUP + 1)
            whole = np.flatnonzero(found.room()[:len(lowest)] >= window)
            least = grams[lowest[whole]]
            text = np.searchsorted(found.bounds, whole, "right") - 1
            new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))) if len(whole) else whole
            owner = text[new]
            digest = (np.add.reduceat(wd.mix(wd.gram_hashes(found.hashes, window)[whole]), new) if len(whole)
                      else np.zeros(0, np.uint64))
            yield pa.record_batch({
                "key": rows.column("key").take(pa.array(owner)), "doc_id": rows.column("doc_id").take(pa.array(owner)),
                "fingerprint": pa.array(least[new].view(np.int64)), "digest": pa.array(digest.view(np.int64)),
                "first": pa.array((whole[new] - found.bounds[owner]).astype(np.int32)),
                "windows": pa.array(np.diff(np.append(new, len(whole))).astype(np.int32))})

    return run


def _contents(window: int) -> Callable:
    """The words of each stretch as 32-bit hashes; of very common ones a hash for each window, or
    for several equal ones in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wd.text_slices(batches):
            found = wd.find_words(data, offsets)
            short = (found.hashes >> np.uint64(32)).astype("<u4").tobytes()
            stretches = rows.column("stretches")
            owner = np.repeat(np.arange(rows.num_rows), stretches.value_lengths().to_numpy(zero_copy_only=False))
            fields = stretches.flatten()
            fingerprint, first, windows, common = (
                fields.field(name).to_numpy(zero_copy_only=False) for name in ("fingerprint", "first", "windows", "common"))
            starts = found.bounds[owner] + first
            rare = np.flatnonzero(~common)
            ends = (starts + windows + window - 1) * 4
            content = [short[start:end] for start, end in zip((starts[rare] * 4).tolist(), ends[rare].tolist())]
            sizes = windows[common]
            every = np.repeat(starts[common] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            each = np.repeat(owner[common], sizes)
            hashes = wd.gram_hashes(found.hashes, window)[every] if len(every) else np.zeros(0, np.uint64)
            new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (np.diff(every) != 1) | (each[1:] != each[:-1]))[:len(every)])
            in_row = np.diff(np.append(new, len(every)))
            every, each, hashes = every[new], each[new], hashes[new]
            owners = pa.array(np.concatenate([owner[rare], each]))
            yield pa.record_batch({
                "key": rows.column("key").take(owners), "doc_id": rows.column("doc_id").take(owners),
                "fingerprint": pa.array(np.concatenate([fingerprint[rare], hashes.view(np.int64)])),
                "first": pa.array(np.concatenate([first[rare], every - found.bounds[each]]).astype(np.int32)),
                "windows": pa.array(np.concatenate([windows[rare], in_row]).astype(np.int32)),
                "content": pa.array(content + [None] * len(every), pa.binary())})

    return run


class SuffixAutomaton:
    """All runs of words that occur in the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[int]) -> None:
        following, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = following[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._split(last, known, word)
                continue
            new = len(length)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                known = following[at][word]
                link[new] = known if length[known] == length[at] + 1 else self._split(at, known, word)
            last = new

    def _split(self, at: int, state: int, word: int) -> int:
        """Give the shorter runs of ``state`` that come by ``at`` a state of their own."""
        copy = len(self.length)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def match_lengths(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest run that ends there and occurs in the automaton."""
        following, link, length = self.next, self.link, self.length
        state = size = 0
        found = []
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                size = length[state]
            if word in following[state]:
                state = following[state][word]
                size += 1
            found.append(size)
        return found


def _repeats(window: int) -> Callable:
    """Repeated runs of words in each shard; rows come sorted by fingerprint and doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, doc_id = None, None
        for batch in batches:
            keys, firsts, sizes = [], [], []
            names = ("fingerprint", "doc_id", "key", "first", "content")
            for fingerprint, doc, key, first, content in zip(*(batch.column(name).to_pylist() for name in names)):
                if fingerprint != shard:
                    shard, doc_id, automaton, inside, waiting = fingerprint, doc, None, set(), []
                elif doc != doc_id:
                    # Only now are the stretches of the document before this one earlier ones.
                    doc_id = doc
                    inside.update(waiting)
                    waiting = []
                waiting.append(content)
                if not inside:
                    continue
                if automaton is None:
                    automaton, added = SuffixAutomaton(), set()
                for earlier in inside - added:
                    automaton.add(np.frombuffer(earlier, dtype="<u4").tolist())
                    added.add(earlier)
                lengths = np.array(automaton.match_lengths(np.frombuffer(content, dtype="<u4").tolist()))
                ends = np.flatnonzero(lengths >= window)
                for part in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1) if len(ends) else ():
                    keys.append(key)
                    firsts.append(first + int(part[0]) - window + 1)
                    sizes.append(len(part) + window - 1)
            yield pa.record_batch({"key": pa.array(keys, pa.int64()), "first": pa.array(firsts, pa.int32()),
                                   "size": pa.array(sizes, pa.int32())})

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` (``row_key`` of doc_id and text) and ``spans`` (first word, number of words) of the
    passages that an earlier document already has."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"),
                        row_key("doc_id", "text").alias("key"), "text")
    stretches = texts.mapInArrow(
        _stretches(window), "key long, doc_id long, fingerprint long, digest long, first int, windows int")
    different = stretches.groupBy("fingerprint", "digest").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("windows").alias("length"))
    shared = (different.groupBy("fingerprint")
              .agg(F.min("low").alias("lowest"), F.max("high").alias("highest"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("length") + window - 1).alias("n_words"))
              .where("lowest < highest").select("fingerprint", "n", "n_words"))
    found = kept(stretches.join(different.join(shared, "fingerprint"), ["fingerprint", "digest"]).select(
        "key", "fingerprint", "first", "windows", (F.col("low") < F.col("doc_id")).alias("repeated"), "n", "n_words"))
    as_whole = found.where("repeated").select("key", "first", (F.col("windows") + window - 1).alias("size"))
    per_text = found.where("NOT repeated AND n > 1").groupBy("key").agg(F.collect_set(F.struct(
        "fingerprint", "first", "windows", ((F.col("n") > SHARD_STRETCHES) | (F.col("n_words") > SHARD_WORDS)).alias("common"))).alias("stretches"))
    contents = kept(texts.join(per_text, "key").mapInArrow(
        _contents(window), "key long, doc_id long, fingerprint long, first int, windows int, content binary"))
    by_shard = (contents.where("content IS NOT NULL").drop("windows").repartition("fingerprint")
                .sortWithinPartitions("fingerprint", "doc_id")
                .mapInArrow(_repeats(window), "key long, first int, size int"))
    common = contents.where("content IS NULL").select("key", "doc_id", "fingerprint", "first", "windows")
    # Stored first, so that adaptive execution can split the join where one window is very common.
    earliest = kept(common.groupBy("fingerprint").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").drop("high"))
    by_window = common.join(earliest, "fingerprint").where("low < doc_id").select(
        "key", "first", (F.col("windows") + window - 1).alias("size"))
    return as_whole.union(by_shard).union(by_window).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("first", "size"))).alias("spans"))


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wd.text_slices(batches):
        found = wd.find_words(data, offsets)
        counts, removed, left = found.counts(), np.zeros(rows.num_rows, dtype=np.int64), []
        raw, spans = data.tobytes(), rows.column("spans")
        for at in range(rows.num_rows):
            start, end = int(found.bounds[at]), int(found.bounds[at + 1])
            stays = np.ones(end - start, dtype=bool)
            for span in spans[at].as_py() or ():
                stays[span["first"]:span["first"] + span["size"]] = False
            removed[at] = (~stays).sum()
            if not removed[at]:
                left.append(b" ".join(raw[offsets[at]:offsets[at + 1]].split()))
            else:
                chosen = np.flatnonzero(stays) + start
                left.append(b" ".join([raw[a:b] for a, b in zip(found.starts[chosen].tolist(), found.ends[chosen].tolist())]))
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": pa.array(counts), "n_removed": pa.array(removed),
                               "text": pa.array(left, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with ``n_words``, ``n_removed`` and the remaining ``text``, its words joined by blanks."""
    named = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return named.join(repeated_spans(docs, window), "key", "left").mapInArrow(
        _removal, f"doc_id {kind}, n_words long, n_removed long, text string")
