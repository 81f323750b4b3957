"""Count the tokens of texts with a tokenizer compiled to a finite-state transducer.

A SentencePiece BPE model splits a text by merging characters, best piece first.
The split of a longer text can be told from the splits of its beginnings: its
last token is the one piece that stays apart from the token before it when both
are merged from scratch. So reading a text character by character needs only a
bounded memory: the unfinished pieces that the latest characters may belong to,
and the token before each. These memories are the states of a deterministic
transducer. Each transition carries the number of tokens that its character
adds, which is negative where characters join. Transitions are compiled when a
text first needs them.

Texts are cut into chunks, at blanks where no piece reaches across, else after a
fixed length. All chunks run side by side, one character a step. The result of a
chunk is a map from the state before it to the state after it and the tokens in
between. Chunks that continue a run of characters are evaluated for every state
that the chunk before them can end in, and a prefix scan joins the maps, so a
text without any blank is counted as fast as prose.

Null and empty texts have no tokens. Repeated rows are counted each. Other columns
of the documents don't matter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martstar.llm.words import text_slices

BLANK = "▁"
CHUNK = 64
_MAX_TRANSITIONS = 2_000_000
_CHARACTERS = 21  # bits of a code point
_transducers: dict[int, Transducer] = {}

#: An unfinished piece, the token before it (None: it can't join the piece), and the tokens up to
#: there less those of the whole text so far.
State = tuple[tuple[str, str | None, int], ...]


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece BPE model, by descending priority."""

    pieces: tuple[str, ...]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a ``.model`` file. Only BPE models that leave texts as they are (no normalization) and
        store unknown characters as bytes can be compiled."""
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as formats

        model = formats.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != formats.TrainerSpec.BPE or not trainer.byte_fallback or rules.name != "identity"
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix):
            raise ValueError(f"{model_file} isn't a BPE model with byte fallback and plain text")
        reader = SentencePieceProcessor(model_file=model_file)
        ids = [at for at in range(reader.vocab_size())
               if not (reader.is_byte(at) or reader.is_control(at) or reader.is_unknown(at))]
        return cls(tuple(map(reader.id_to_piece, sorted(ids, key=reader.get_score, reverse=True))))


class Transducer:
    """The compiled tokenizer. ``follow`` takes many states and characters at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.rank = {piece: at for at, piece in enumerate(vocabulary.pieces)}
        self.stems = {piece[:end] for piece in self.rank for end in range(len(piece))}
        self.neighbours = {piece[at:at + 2] for piece in self.rank for at in range(len(piece) - 1)}
        self.blanks_open = not any(two[1] == BLANK != two[0] for two in self.neighbours)
        self.clear()

    def clear(self) -> None:
        """Forget all compiled transitions."""
        self.apart: dict[tuple[str, str], bool] = {}
        self.numbers: dict[State, int] = {}
        self.states: list[State] = []
        self.start = self._number((("", None, 0),))
        self._resize(1 << 16)
        self.used = 0

    def _number(self, state: State) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _merge(self, text: str) -> list[str]:
        """Split a text by merging: of all neighbours that form a piece, the best and leftmost first."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            found = [rank.get(left + right, len(rank)) for left, right in zip(parts, parts[1:])]
            best = min(found)
            if best == len(rank):
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = self.apart[left, right] = self._merge(left + right) == [left, right]
        return known

    def _compile(self, state: State, character: str) -> tuple[State, int]:
        for stem, before, tokens in state:
            token = stem + character
            if (token in self.rank or not stem) and (before is None or self._stay_apart(before, token)):
                break
        # A character outside the vocabulary is stored as its bytes.
        added = tokens + (1 if token in self.rank else len(character.encode("utf-8", "replace")))
        longer = []
        for stem, before, tokens in state:
            stem += character
            if stem in self.stems:
                if before is not None and before[-1] + stem[0] not in self.neighbours:
                    before = None
                longer.append((stem, before, tokens - added))
        return (*longer, ("", token, 0)), added

    def _resize(self, slots: int) -> None:
        self.keys = np.full(slots, -1, dtype=np.int64)
        self.targets = np.zeros(slots, dtype=np.int32)
        self.added = np.zeros(slots, dtype=np.int16)
        self.shift = np.uint64(65 - slots.bit_length())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is stored, or the free place for it."""
        at = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[at[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return at

    def _store(self, keys: np.ndarray, targets: np.ndarray, added: np.ndarray) -> None:
        while len(keys):
            at = self._slots(keys)
            _, first = np.unique(at, return_index=True)
            self.keys[at[first]], self.targets[at[first]], self.added[at[first]] = keys[first], targets[first], added[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, targets, added = keys[rest], targets[rest], added[rest]

    def follow(self, states: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the tokens added, for each pair of a state and a character."""
        keys = (states.astype(np.int64) << _CHARACTERS) | characters
        at = self._slots(keys)
        missing = np.unique(keys[self.keys[at] == -1])
        if len(missing):
            made = [self._compile(self.states[key >> _CHARACTERS], chr(key & ((1 << _CHARACTERS) - 1)))
                    for key in missing.tolist()]
            targets = np.array([self._number(state) for state, _ in made], dtype=np.int32)
            self.used += len(missing)
            if 3 * self.used > len(self.keys):
                held = self.keys != -1
                old = self.keys[held], self.targets[held], self.added[held]
                self._resize(len(self.keys) * 4)
                self._store(*old)
            self._store(missing, targets, np.array([added for _, added in made], dtype=np.int16))
            at = self._slots(keys)
        return self.targets[at], self.added[at]

    def run(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
            states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read chunks of ``codes`` side by side: the state after each and the tokens added."""
        order = np.argsort(-lengths, kind="stable")
        at, state = starts[order], states[order].astype(np.int32)
        total = np.zeros(len(starts), dtype=np.int64)
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for step, count in enumerate(running.tolist()):
            state[:count], added = self.follow(state[:count], codes[at[:count] + step])
            total[:count] += added
        after, tokens = np.empty_like(state), np.empty_like(total)
        after[order], tokens[order] = state, total
        return after, tokens


def _chunks(codes: np.ndarray, bounds: np.ndarray, blanks_open: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the chunks, and which of them continue the run of characters before them."""
    fresh = np.zeros(len(codes), dtype=bool)
    if blanks_open:
        blank = codes == ord(BLANK)
        fresh[1:] = blank[1:] & ~blank[:-1]
    fresh[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    runs = np.flatnonzero(fresh)
    parts = -(-np.diff(np.append(runs, len(codes))) // CHUNK)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    within = np.arange(len(first)) - first
    return np.repeat(runs, parts) + within * CHUNK, within > 0


def count_pieces(transducer: Transducer, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each text, given the code points of all texts and where each begins."""
    codes = np.where(codes == ord(" "), ord(BLANK), codes)
    starts, continues = _chunks(codes, bounds, transducer.blanks_open)
    lengths = np.diff(np.append(starts, len(codes)))
    # Every text is read as if a blank stood before it.
    opened, opening = transducer.follow(np.array([transducer.start]), np.array([ord(BLANK)]))
    states = np.full(len(starts), transducer.start, dtype=np.int64)
    filled = bounds[:-1] < bounds[1:]
    states[np.searchsorted(starts, bounds[:-1][filled])] = opened[0]
    after, tokens = transducer.run(codes, starts, lengths, states)

    # State maps: one row for each chunk and each state that it is entered with.
    chunk = np.arange(len(starts))
    continued = np.append(continues[1:], False)
    known = (chunk << 32) | states
    new = np.flatnonzero(continued)
    while len(new):
        entered = np.setdiff1d(((chunk[new] + 1) << 32) | after[new], known)
        at, state = entered >> 32, entered & 0xFFFFFFFF
        more_after, more_tokens = transducer.run(codes, starts[at], lengths[at], state)
        new = len(chunk) + np.flatnonzero(continued[at])
        chunk, known = np.append(chunk, at), np.append(known, entered)
        after, tokens = np.append(after, more_after), np.append(tokens, more_tokens)

    # Prefix scan: in each step every row takes in the maps that its own result leads to.
    rows = np.flatnonzero(continued[chunk])
    order = np.argsort(known)
    leads = np.full(len(chunk), -1)
    leads[rows] = order[np.searchsorted(known, ((chunk[rows] + 1) << 32) | after[rows], sorter=order)]
    while len(rows):
        target = leads[rows]
        tokens[rows], leads[rows] = tokens[rows] + tokens[target], leads[target]
        rows = rows[leads[rows] >= 0]

    entries = np.flatnonzero(~continues)
    text = np.searchsorted(bounds, starts[entries], "right") - 1
    counts = np.bincount(text, weights=tokens[entries], minlength=len(bounds) - 1).astype(np.int64)
    return counts + np.where(filled, opening[0], 0)


def _counting(vocabulary: Vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(vocabulary)
        transducer = _transducers.get(name)
        if transducer is None:
            transducer = _transducers[name] = Transducer(vocabulary)
        for rows, data, offsets in text_slices(batches):
            if transducer.used > _MAX_TRANSITIONS:
                transducer.clear()
            codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_tokens": pa.array(count_pieces(transducer, codes, characters[offsets]), pa.int64())})

    return run


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` of each document, as the SentencePiece model in
    ``model_file`` splits it, without begin and end tokens. The file is read once, by the caller."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _counting(Vocabulary.load(model_file)), f"doc_id {kind}, n_bytes long, n_tokens long")
