"""Store a corpus as compressed token ids, and read it back.

Documents are tokenized whole, each ends with an end id, and they are laid out
in ascending order of doc_id. The store is a folder of Parquet files whose rows
are blocks: the ids of consecutive documents, packed by the context-mixing
range coder and protected by a checksum, with the documents' ids and lengths
beside them. Blocks are independent, so files can be read in parallel and a
lost task repeats only its own part.

Null texts count as empty and hold just the end id. Repeated documents are
stored as often as they occur; equal doc_ids are ordered by text, null ids come
first. An empty corpus gives an empty store. A document longer than a block has
a block to itself.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martstar.llm.range_coder import decode_block, encode_block
from martstar.llm.words import lists, text_buffer, text_slices

BLOCK_TOKENS = 1 << 20
_SLICE_BYTES = 16 << 20
_KNOWN_PIECES, _KNOWN_BYTES = 2_000_000, 128 << 20
_WORDS_AT_ONCE = 1000
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u023f"
#: Bits of what an ASCII byte is: white space (1), anything but a letter (2), a letter (4).
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[:128] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[65:91] = _KINDS[97:123] = 4
_encoders: dict[str, WordEncoder] = {}


def _cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at texts, at white space after anything else, and where a Latin word ends."""
    kinds = np.frombuffer(bytearray(data).translate(_KINDS), dtype=np.uint8)
    # Two bytes hold the letters from U+00C0 to U+023F, among them the signs of multiplication and division.
    accented = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC8))
    second = data[accented + 1]
    kinds[accented + 1] = 4 * ((data[accented] != 0xC3) | ((second != 0x97) & (second != 0xB7)))
    before, after = kinds[:-1], kinds[1:]
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = (after & ~before & 1) | ((after << 1) & before & 4)
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """A byte-level BPE tokenizer that remembers the ids of pieces of text.

    Such a tokenizer never joins characters across the start of white space or the end of a run of
    letters, so texts can be cut there, and each different piece is tokenized once. Texts that hold a
    special token, or white space beyond ASCII before a blank, are tokenized whole."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        # A task has one core, where the library's threads only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self.tokenizer.get_vocab_size()
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([*special, r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                                         r"\x{202f}\x{205f}\x{3000}][\t-\r ]"])
        #: Takes single words, a line each, whose bytes are already written as the vocabulary's characters.
        self.words = Tokenizer.from_file(tokenizer_file)
        self.words.pre_tokenizer = CharDelimiterSplit("\n")
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(letter): level.pre_tokenize_str(letter)[0][0]
                        for letter in map(chr, [32, *range(65, 91), *range(97, 123), *range(0xC0, 0x240)])}
        self.n_bytes = np.zeros(self.size, dtype=np.int64)
        for token, at in self.tokenizer.get_vocab().items():
            self.n_bytes[at] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """The ids of words of Latin letters, each with or without a blank before it."""
        ids = [np.zeros(0, dtype="<u4")]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            text = "\n".join(words[at:at + _WORDS_AT_ONCE].to_pylist()).translate(self.letters)
            [found] = self.words.encode_batch_fast([text], add_special_tokens=False)
            ids.append(np.array(found.ids, dtype="<u4"))
        ids = np.concatenate(ids)
        token_ends = np.cumsum(self.n_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        return _binary(ids, np.searchsorted(token_ends, word_ends, "right"))

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Tokenize new pieces, and return their places among the known ones."""
        single = pc.match_substring_regex(pieces, f"^ ?[{_LATIN}]+$")
        words, others = pieces.filter(single), pieces.filter(pc.invert(single))
        places = np.argsort(np.argsort(pc.invert(single).to_numpy(zero_copy_only=False), kind="stable")) + len(self.known)
        self.known = pa.concat_arrays([self.known, words, others])
        self.ids = pa.concat_arrays([self.ids, self._tokenize_words(words),
                                     pa.array(self._tokenize(others.to_pylist()), pa.large_binary())])
        return places

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        if len(self.known) > _KNOWN_PIECES or self.known.nbytes + self.ids.nbytes > _KNOWN_BYTES:
            self._forget()
        separate: list[bytes] = []
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.uncut).fill_null(False))
        if len(whole):
            held = np.ones(len(texts), dtype=bool)
            held[whole] = False
            separate = self._tokenize(texts.take(pa.array(whole)).to_pylist())
            texts = pc.if_else(pa.array(held), texts, "")
        data, offsets = text_buffer(texts)
        starts = _cut(data, offsets)
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        places = pc.index_in(pieces.dictionary, value_set=self.known)
        new = places.is_null()
        places = places.fill_null(0).to_numpy().copy()
        places[new.to_numpy(zero_copy_only=False)] = self._learn(pieces.dictionary.filter(new))
        found = self.ids.take(pa.array(places.take(pieces.indices.to_numpy())))
        ends = np.append(0, np.frombuffer(found.buffers()[1], dtype=np.int64)[1:len(found) + 1])
        ids = found.buffers()[2].to_pybytes() if len(found) else b""
        bounds = ends[np.searchsorted(starts, offsets)].tolist()
        encoded = [ids[start:end] for start, end in zip(bounds, bounds[1:])]
        for at, one in zip(whole.tolist(), separate):
            encoded[at] = one
        return encoded


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids``, up to each of ``ends``, as one binary value each."""
    ends = np.append(0, ends) * ids.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def _packing(tokenizer_file: str, end_id: int, block_tokens: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file)
        if encoder is None:
            encoder = _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        part, offset = TaskContext.get().partitionId(), 0
        names: list = []
        texts: list[bytes] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "offset": pa.array([offset], pa.int64()),
                "n_tokens": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "lengths": pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int64())),
                "ids": pa.array([encode_block(ids, encoder.size)], pa.binary())})

        for rows, _, _ in text_slices(batches, size=_SLICE_BYTES):
            for name, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text"))):
                if texts and waiting + len(ids) // 4 + 1 > block_tokens:
                    yield block()
                    offset += waiting
                    names, texts, waiting = [], [], 0
                names.append(name)
                texts.append(ids + end)
                waiting += len(ids) // 4 + 1
        if texts:
            yield block()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize ``docs`` (doc_id, text) with a byte-level BPE file of the tokenizers library and store
    the ids at ``path``, which must not exist yet."""
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(
        _packing(tokenizer_file, end_id, block_tokens),
        "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary",
    ).write.option("compression", "none").parquet(path)


def _unpacking(digest: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = decode_block(one["ids"].as_py())
                lengths = np.array(one["lengths"].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                held = (pa.array([zlib.crc32(ids[end - size:end]) for size, end in zip(lengths, ends)], pa.int64())
                        if digest else lists(pa.array(ids.astype(np.int64)), lengths))
                yield pa.record_batch({
                    "doc_id": one["doc_ids"].values, "start": pa.array(one["start"].as_py() + ends - lengths),
                    "n_tokens": pa.array(lengths), "ids_crc32" if digest else "ids": held})

    return run


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """One row per stored document: doc_id, ``start`` (ids before it in the store), n_tokens, and its
    ``ids``, or with ``digest`` their CRC-32 as little-endian 32-bit integers (``ids_crc32``)."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    placed = blocks.join(parts.select("part", before.alias("before")), "part").select(
        (F.col("before") + F.col("offset")).alias("start"), "doc_ids", "lengths", "ids")
    held = "ids_crc32 long" if digest else "ids array<long>"
    return placed.mapInArrow(_unpacking(digest), f"doc_id long, start long, n_tokens long, {held}")
