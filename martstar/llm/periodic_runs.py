"""Find stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q, at least six words
and four periods long, that can't be extended either way: "ha ha ha ha ha ha" has
period 1. Runs come from broken extraction and stuck generators. All but a run's
first period can go without losing content.

Squares (a sequence of words followed by itself) are caught while the words of a
text are appended one after another. The words are laid out in aligned blocks of
every power-of-two size. Each completed block has a catcher, which compares the
words from its start with those appended after them: every further word lets it
test the next longer period, up to twice the block. Squares of one period at
neighbouring blocks overlap by that period, so they merge into one run, whose
ends are then found word by word. Periods inside a run that is already known are
not tested again. The catchers of all texts with enough words advance together.

Null and empty texts have no runs. Repeated rows are treated each alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martstar.llm import words as wd

MIN_WORDS = 6
#: Squares at two neighbouring blocks are certain only for runs of this many periods.
MIN_PERIODS = 4
_BASE = 0x9E3779B97F4A7C15


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of text, first word, number of words and period for all runs in texts whose word hashes
    are ``words[bounds[i]:bounds[i + 1]]``, by text, first word and period."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    longest = counts[order]
    # The texts, longest first, each followed by a mark that equals no word.
    ends = np.cumsum(longest + 1)
    opens = ends - longest - 1
    tape = wd.mix(~np.arange(len(words) + len(counts), dtype=np.uint64))
    within = np.arange(len(words)) - np.repeat(np.cumsum(longest) - longest, longest)
    tape[np.repeat(opens, longest) + within] = words[np.repeat(bounds[:-1][order], longest) + within]
    sums = np.zeros(len(tape) + 1, dtype=np.uint64)
    np.cumsum(tape * np.multiply.accumulate(np.full(len(tape), _BASE, dtype=np.uint64)), out=sums[1:])

    known_to = np.zeros(len(tape), dtype=np.int64)  # where the runs that cover a word end
    found: list[tuple[int, int, int, int]] = []
    period, shift = 0, 1
    while True:
        period, shift = period + 1, shift * _BASE % 2**64
        texts = int(np.searchsorted(-longest, -max(MIN_WORDS, MIN_PERIODS * period), "right"))
        if not texts:
            break
        block = 1 << (period.bit_length() - 1)
        catchers = (int(ends[texts - 1]) - 2 * period) // block + 1
        first, second, after = (sums[at::block][:catchers] for at in (0, period, 2 * period))
        square = np.flatnonzero((second - first) * np.uint64(shift) == after - second)
        if len(square) > 1:
            square = square[square * block + 2 * period > known_to[square * block]]
        if len(square) < 2:
            continue
        chains = np.flatnonzero(np.diff(square, prepend=-2, append=len(tape) + 2) != 1)
        for low, high in zip(chains[:-1].tolist(), chains[1:].tolist()):
            if high - low < 2:
                continue
            # The words themselves tell where the run ends; a chance match of hashes ends here too.
            start = max(0, int(square[low]) * block - block)
            stop = min(len(tape) - period, int(square[high - 1]) * block + period + block)
            equal = np.concatenate([[False], tape[start:stop] == tape[start + period:stop + period], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]) + start
            for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                end += period
                if end - begin >= max(MIN_WORDS, MIN_PERIODS * period):
                    text = int(np.searchsorted(ends, begin, "right"))
                    found.append((int(order[text]), begin - int(opens[text]), end - begin, period))
                    known_to[begin:end] = np.maximum(known_to[begin:end], end)
    rows = np.array(sorted((text, start, period, length) for text, start, length, period in found), dtype=np.int64)
    return rows.reshape(-1, 4)[:, [0, 1, 3, 2]]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wd.text_slices(batches):
        found = wd.find_words(data, offsets)
        runs = find_runs(found.hashes, found.bounds)
        raw = data.tobytes()
        left = [b" ".join(raw[start:end].split()) for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        limits = np.searchsorted(runs[:, 0], np.arange(rows.num_rows + 1))
        for text in np.unique(runs[:, 0]).tolist():
            words = left[text].split(b" ")
            stays = np.ones(len(words), dtype=bool)
            for _, start, length, period in runs[limits[text]:limits[text + 1]].tolist():
                stays[start + period:start + length] = False
            left[text] = b" ".join([words[at] for at in np.flatnonzero(stays).tolist()])
        listed = pa.StructArray.from_arrays([pa.array(runs[:, at]) for at in (1, 2, 3)], ["start", "length", "period"])
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "n_words": pa.array(found.counts(), pa.int64()),
            "runs": wd.lists(listed, np.diff(limits)), "text": pa.array(left, pa.binary()).cast(pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_words``, all ``runs`` (start, length and period in words, by start and period) and
    the ``text`` without the repetitions, its words joined by blanks."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
