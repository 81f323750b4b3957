"""Align the tokens that two tokenizers cut the same texts into.

One tokenizer is byte-level BPE from a file of the tokenizers library (A), the
other a SentencePiece model (B). Both see a text with a blank before it and cover it byte
for byte. In each batch, an as-of join finds for the start of every A token the B
token that covers it, and the other way round; both directions together are all
overlaps. Positions count on through the documents of a batch, so a position also
names its document and no token meets one of another text. Where two overlapping
tokens end together, a group ends: the smallest stretch that both tokenizers
cut out whole. A and B tokens of one group are linked.

How good a link is shows in how many documents have it. Documents travel in
blocks, each with a list of the different id pairs it holds. Pairs are counted
over the corpus from these lists, and the counts return to the blocks, so a pair
that every document has costs one row a block.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give
back unchanged (SentencePiece turns U+2581 into a blank). Strings of special tokens
are plain text. Repeated rows count as separate documents.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.common import fresh_folder
from martstar.llm.words import lists, text_slices

BLOCK_BYTES = 1 << 20
#: Spark decodes up to a row group of nested columns at once, and a block is a row of about a megabyte.
_BLOCKS_READ_AT_ONCE = 16
_CACHED_WORDS = 150_000
_B_BITS = 24
#: How byte-level BPE cuts texts before it merges bytes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_pairs: dict[int, TokenizerPair] = {}


def _byte_values() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others for the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, made from the contents of their files. The ids of words are remembered: neither
    joins characters across a single blank or line break, so texts with no other white space are cut there."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        vocabulary, values = json.loads(byte_level)["model"]["vocab"], _byte_values()
        # Ids follow the order of the merges, which is all that merging needs.
        spelt = {bytes(values[one] for one in piece): at for piece, at in vocabulary.items()}
        self.a = Encoding("byte-level", pat_str=_WORD_PATTERN, mergeable_ranks=spelt, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = sorted(spelt, key=spelt.get)
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(at) else piece.replace("▁", " ").encode()
                        for at, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_sizes = np.array([len(piece) for piece in self.a_bytes])
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.forget()
        # Either side's id of the blank before a line break.
        self.blanks = [array("i", ids[:1]).tobytes() for ids in (self.a(" \n"), self.b.encode("\n"))]
        # Ids as text, followed by a comma, or by the mark that ends their side of a group.
        self.a_names, self.b_names = (
            np.array([f"{at}{mark}" for mark in marks for at in range(len(sizes))], dtype=object)
            for marks, sizes in ((",|", self.a_sizes), (",;", self.b_sizes)))

    def forget(self) -> None:
        """Start with no known words."""
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.misspelt: set[str] = set()

    def _both(self, texts: list[str]) -> Iterator[tuple[bytes, bytes, bool]]:
        """Ids of each text after a blank, and whether they spell it. A text that begins with a line
        break goes without the blank, which is a token of its own there."""
        spaced = [f" {text}" for text in texts]
        spell_a, spell_b = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        for text, a, b in zip(spaced, map(self.a, spaced), self.b.encode(texts, num_threads=1)):
            data = text.encode()
            same = b"".join(map(spell_a, a)) == data == b"".join(map(spell_b, b))
            if text[1] == "\n":
                a, b = a[1:], b[1:]
            yield array("i", a).tobytes(), array("i", b).tobytes(), same

    def _learn(self, words: list[str]) -> None:
        for word, (a, b, same) in zip(words, self._both(words)):
            self.known_a[word], self.known_b[word] = a, b
            if not same:
                self.misspelt.add(word)

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """32-bit ids of each text by A and B."""
        split = [text.replace("\n", " \n").split(" ") if text and text.split() == text.replace("\n", " ").split(" ") else []
                 for text in texts]
        if len(self.known_a) > _CACHED_WORDS:
            self.forget()
        new = list(set().union(*split).difference(self.known_a))
        for at in range(0, len(new), 10_000):
            self._learn(new[at:at + 10_000])
        a, b = self.known_a.__getitem__, self.known_b.__getitem__
        encoded = [(b"".join(map(a, words)), b"".join(map(b, words))) if self.misspelt.isdisjoint(words) else (b"", b"")
                   for words in split]
        for at, text in enumerate(texts):
            if text and not split[at]:
                [(*ids, same)] = self._both([text])
                if same:
                    # The blank before the text counts even where a line break follows it.
                    encoded[at] = tuple(map(bytes.__add__, self.blanks, ids)) if text[0] == "\n" else tuple(ids)
        return encoded


@dataclass
class Alignment:
    """The aligned tokens of a batch of texts. Token, link and group numbers run through the batch."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    #: Numbers of the A and B tokens that overlap.
    overlaps: pd.DataFrame
    #: First tokens of each group, and the end of the last.
    a_groups: np.ndarray
    b_groups: np.ndarray

    def group_bounds(self) -> np.ndarray:
        """The first group of each text, and the end of the last."""
        return np.searchsorted(self.a_groups, self.a_bounds)


def align(pair: TokenizerPair, texts: list[str | None]) -> Alignment:
    """Tokenize and align a batch of texts."""
    encoded = pair.encode(texts)
    ids, bounds, tokens = [], [], []
    for side, sizes in ((0, pair.a_sizes), (1, pair.b_sizes)):
        found = np.frombuffer(b"".join([one[side] for one in encoded]), dtype=np.int32)
        ends = np.cumsum(sizes[found])
        ids.append(found)
        bounds.append(np.append(0, np.cumsum([len(one[side]) // 4 for one in encoded], dtype=np.int64)))
        tokens.append(pd.DataFrame({"start": ends - sizes[found], "ab"[side]: np.arange(len(found)), f"{'ab'[side]}_end": ends}))
    a, b = tokens
    covered = pd.merge_asof(a, b, on="start")
    covering = pd.merge_asof(b, a, on="start")
    # A pair that starts together is found from both sides.
    again = a["start"].to_numpy()[covering["a"]] == covering["start"]
    overlaps = pd.concat([covered, covering[~again]], ignore_index=True)
    last = overlaps[overlaps["a_end"] == overlaps["b_end"]].sort_values("a")
    return Alignment(*ids, *bounds, overlaps[["a", "b"]],
                     np.append(0, last["a"].to_numpy() + 1), np.append(0, last["b"].to_numpy() + 1))


def _group_texts(pair: TokenizerPair, found: Alignment) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, in ids."""
    parts = np.empty(len(found.a) + len(found.b), dtype=object)
    for ids, groups, before, names in ((found.a, found.a_groups, found.b_groups[:-1], pair.a_names),
                                       (found.b, found.b_groups, found.a_groups[1:], pair.b_names)):
        named = ids.astype(np.int64)
        named[groups[1:] - 1] += len(names) // 2
        parts[np.arange(len(ids)) + np.repeat(before, np.diff(groups))] = names[named]
    bounds = (found.a_bounds + found.b_bounds).tolist()
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield "".join(parts[start:end].tolist())[:-1]


def _id_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different id pairs linked in each text: the text, the pair as one number, and its links.

    Equal ids of a group are counted before they are paired, so a long group of few ids stays small."""
    sides = []
    for ids, groups in ((found.a, found.a_groups), (found.b, found.b_groups)):
        group = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
        keys, times = np.unique((group << 32) | ids, return_counts=True)
        sides.append((keys & 0xFFFFFFFF, times, np.searchsorted(keys, np.arange(len(groups)) << 32)))
    (a, a_times, a_at), (b, b_times, b_at) = sides
    partners = np.repeat(np.diff(b_at), np.diff(a_at))
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(
        np.repeat(b_at[:-1], np.diff(a_at)), partners)
    group = np.repeat(np.repeat(np.arange(len(a_at) - 1), np.diff(a_at)), partners)
    text = np.searchsorted(found.group_bounds(), group, "right") - 1
    pairs, links = (a[left] << _B_BITS) | b[right], a_times[left] * b_times[right]
    # A slice has fewer than 2^24 texts, and an A id fewer than 16 bits, so one number orders both.
    keys = (text << 40) | pairs
    order = np.argsort(keys)
    keys, links = keys[order], links[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[new] >> 40, keys[new] & ((1 << 40) - 1), np.add.reduceat(links, new) if len(new) else links


def _batches(a_file: str, b_file: str, finish: Callable) -> Callable:
    """A function for ``mapInArrow`` that aligns slices of documents and hands them to ``finish``. The
    tokenizer files are read here, once, so executors don't need them."""
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        contents = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(contents)
        if name not in _pairs:
            _pairs[name] = TokenizerPair(*contents)
        for rows, _, _ in text_slices(batches, size=BLOCK_BYTES):
            yield finish(rows, align(_pairs[name], rows.column("text").to_pylist()), _pairs[name])

    return run


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """doc_id and the ``groups`` of each document: the ids of the A and B tokens that cover the same
    stretch, in order of the text."""
    def finish(rows: pa.RecordBatch, found: Alignment, pair: TokenizerPair) -> pa.RecordBatch:
        groups = pa.StructArray.from_arrays(
            [lists(pa.array(found.a), np.diff(found.a_groups)), lists(pa.array(found.b), np.diff(found.b_groups))], ["a", "b"])
        return pa.record_batch({"doc_id": rows.column("doc_id"), "groups": lists(groups, np.diff(found.group_bounds()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _batches(a_file, b_file, finish), f"doc_id {kind}, groups array<struct<a:array<int>,b:array<int>>>")


_STATISTICS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


def _block(rows: pa.RecordBatch, found: Alignment, pair: TokenizerPair) -> pa.RecordBatch:
    text, pairs, links = _id_pairs(found)
    different, at, holders = np.unique(pairs, return_inverse=True, return_counts=True)
    owner = np.searchsorted(found.a_bounds, found.overlaps["a"], "right") - 1
    count = len(rows)
    per_text = {
        "n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": np.diff(found.group_bounds()),
        "n_links": np.bincount(text, weights=links, minlength=count).astype(np.int64),
        "n_overlaps": np.bincount(owner, minlength=count)}
    digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in _group_texts(pair, found)]

    def one(values, kind: pa.DataType) -> pa.Array:
        return lists(pa.array(values, kind), np.array([len(values)]))

    return pa.record_batch({
        "block": [uuid.uuid4().hex], "doc_id": lists(rows.column("doc_id"), np.array([count])),
        **{name: one(values, pa.int64()) for name, values in per_text.items()},
        "groups_sha256": one(digests, pa.string()), "pairs": one(different, pa.int64()), "holders": one(holders, pa.int32()),
        "held": one(np.bincount(text, minlength=count), pa.int32()), "at": one(at, pa.int32()), "links": one(links, pa.int32())})


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row].values for name in batch.schema.names}
            text = np.repeat(np.arange(len(one["held"])), one["held"])
            known = one.pop("known")
            documents, best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
            if known is not None:
                documents, best = (known.field(name).to_numpy(zero_copy_only=False) for name in ("documents", "best"))
            at, links = one["at"].to_numpy(), one["links"].to_numpy().astype(np.int64)
            sums = {"n_best": links * best[at], "count_sum": links * documents[at]}
            yield pa.record_batch({
                "doc_id": one["doc_id"], **{name: one[name] for name in _STATISTICS},
                **{name: pa.array(_sums(text, values, len(one["held"]))) for name, values in sums.items()},
                "groups_sha256": one["groups_sha256"]})


def _sums(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Whole-number sums of ``values`` for each of ``count`` owners, which come in order."""
    total = np.append(0, np.cumsum(values))
    return np.diff(total[np.searchsorted(owner, np.arange(count + 1))])


def rate_links(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How each document's tokens are linked, and how common its links are in the corpus.

    Columns: doc_id; tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens in one
    group), ``n_overlaps``; ``n_best`` links whose id pair is in as many documents as any pair of its A
    id; ``count_sum``, the documents of each link's pair summed over links; ``groups_sha256``, a digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``, empty without tokens."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} array<long>" for name in _STATISTICS)
    path = fresh_folder(spark, "aligned-tokens")
    docs.select("doc_id", "text").mapInArrow(
        _batches(a_file, b_file, _block),
        f"block string, doc_id array<{kind}>, {numbers}, groups_sha256 array<string>, pairs array<long>, "
        "holders array<int>, held array<int>, at array<int>, links array<int>",
    ).write.option("parquet.block.row.count.limit", _BLOCKS_READ_AT_ONCE).parquet(path)
    blocks = spark.read.parquet(path)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "one")).select(
        "block", "place", "one.pairs", "one.holders")
    counts = pairs.groupBy("pairs").agg(F.sum("holders").alias("documents"))
    a_id = F.shiftright("pairs", _B_BITS)
    # One row for each id of A's vocabulary at most.
    most = F.broadcast(counts.groupBy(a_id.alias("a")).agg(F.max("documents").alias("most")))
    rated = counts.join(most, a_id == F.col("a")).select(
        "pairs", "documents", (F.col("documents") == F.col("most")).alias("best"))
    known = pairs.drop("holders").join(rated, "pairs").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "documents", "best"))).alias("known"))
    return blocks.drop("pairs", "holders").join(known, "block", "left").drop("block").mapInArrow(
        _with_counts, f"doc_id {kind}, {', '.join(f'{name} long' for name in _STATISTICS)}, "
        "n_best long, count_sum long, groups_sha256 string")
