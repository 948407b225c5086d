"""Token ids of many texts at once, each distinct piece of text encoded once by the tokenizer.

A text is cut where the tokenizer's split pattern always starts a new part: at a
run of white space, and between a letter and the punctuation after it. Pieces are
found and hashed by NumPy over the bytes of an Arrow column and looked up in a
table of those seen before, so only new ones become Python strings.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecframe.llm.words import PLAIN, mix

#: Pieces that a Python worker remembers from task to task; then those seen only once are forgotten.
REMEMBERED = 1 << 21

_WHITE = PLAIN.separator
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII punctuation without the apostrophe, which can start a contraction.
_MARK = np.zeros(256, dtype=bool)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != 0x27]] = True
#: By the last two bytes in UTF-8: white space outside ASCII, and the letters \u00c0 to \u024f.
_WIDE_SPACES, _LATIN_LETTERS = np.zeros((2, 1 << 16), dtype=bool)
_WIDE_SPACES[[int.from_bytes(chr(c).encode()[-2:], "big") for c in
              (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = True
_LATIN_LETTERS[[int.from_bytes(chr(c).encode(), "big") for c in range(0xC0, 0x250) if c not in (0xD7, 0xF7)]] = True
#: Pieces that the split pattern keeps whole: letters or punctuation, with or without a space before them.
_WHOLE = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[!-&(-/:-@\[-`{-~]+)")
#: The letters that stand for bytes in byte-level vocabularies: bytes without a visible Latin-1 character count up from 256.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
_BYTE_VALUES = np.random.default_rng(20270109).integers(0, 1 << 64, 256, dtype=np.uint64)


class KeyTable:
    """Places of distinct 64-bit keys in the order of their arrival, looked up and added many at a time."""

    def __init__(self, room: int = 1 << 16):
        self.keys = np.zeros(room, dtype=np.uint64)
        self.n = 0
        self._index(room)

    def _index(self, room: int) -> None:
        self.bits = max(4, int(2 * room - 1).bit_length())
        self.slots = np.full(1 << self.bits, -1, dtype=np.int32)
        self._claim(np.arange(self.n, dtype=np.int32))

    def _claim(self, places: np.ndarray) -> None:
        slot = (self.keys[places] >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(places):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = places[free]
            lost = self.slots[slot] != places
            places, slot = places[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that are not in the table."""
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self.slots[slot]
        open_at = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_at):
            slot[open_at] = (slot[open_at] + 1) & ((1 << self.bits) - 1)
            found[open_at] = self.slots[slot[open_at]]
            open_at = open_at[(found[open_at] >= 0) & (self.keys[found[open_at]] != keys[open_at])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the table yet."""
        self.keys = _put(self.keys, self.n, keys)
        n = self.n + len(keys)
        places = np.arange(self.n, n, dtype=np.int32)
        self.n = n
        if 2 * n > len(self.slots):
            self._index(len(self.keys))
        else:
            self._claim(places)


def _put(values: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    """The array with ``more`` written from position ``at`` on; it doubles when there is no room."""
    end = at + len(more)
    if end > len(values):
        values = np.concatenate([values[:at], np.zeros(2 * end - at, dtype=values.dtype)])
    values[at:end] = more
    return values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Memory:
    """Arrays of different lengths under 64-bit keys, looked up many at a time; ``most`` keys are held at once."""

    def __init__(self, dtype: type, most: int):
        self.dtype, self.most = dtype, most
        self._start()

    def _start(self) -> None:
        self.table, self.end = KeyTable(), 0
        self.again, self.starts, self.sizes = np.zeros(0, dtype=bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.values = np.zeros(0, self.dtype)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for new ones; when there are too many, those seen only once are forgotten first."""
        place = self.table.find(keys)
        if self.table.n + np.count_nonzero(place < 0) > self.most:
            self._forget_rare()
            place = self.table.find(keys)
        self.again[place[place >= 0]] = True
        return place

    def add(self, keys: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the values of new, distinct keys, given one after another."""
        n = self.table.n
        self.again = _put(self.again, n, np.zeros(len(keys), dtype=bool))
        self.starts = _put(self.starts, n, self.end + np.cumsum(sizes) - sizes)
        self.sizes = _put(self.sizes, n, sizes)
        self.values = _put(self.values, self.end, values)
        self.end += len(values)
        self.table.add(keys)

    def read(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at each place, one after another, and where each starts and ends."""
        sizes = self.sizes[place]
        return self.values[ranges(self.starts[place], sizes)], np.concatenate([[0], np.cumsum(sizes)])

    def _forget_rare(self) -> None:
        kept = np.flatnonzero(self.again[:self.table.n])
        kept = kept if 2 * len(kept) < self.most else kept[:0]
        keys, sizes, values = self.table.keys[kept], self.sizes[kept], self.read(kept)[0]
        self._start()
        self.add(keys, values, sizes)


class Encoder:
    """Ids of whole texts under a byte-level BPE tokenizer of the ``tokenizers`` library.

    With ``plain_specials`` the strings of special tokens count as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain_specials
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [] if plain_specials else [t.content for t in added]
        self.memory = Memory(np.uint32, remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and the bounds of each; null and empty texts have none."""
        data, offsets = text_bytes(texts)
        cuts = _cuts(data, offsets)
        sizes = np.diff(cuts, append=len(data))
        keys = run_hashes(_BYTE_VALUES[data], cuts, sizes)
        place = self.memory.find(keys)
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            own = new[first]
            self._learn(distinct, data[ranges(cuts[own], sizes[own])].tobytes(), sizes[own])
            place[new] = self.memory.find(keys[new])
        ids, ends = self.memory.read(place)
        return self._with_specials(texts, ids, ends[np.searchsorted(cuts, offsets)])

    def _learn(self, keys: np.ndarray, joined: bytes, sizes: np.ndarray) -> None:
        """Encode new pieces; those that the split pattern surely keeps whole go straight to the merge model."""
        ends = np.cumsum(sizes).tolist()
        pieces = [joined[a:b].decode() for a, b in zip([0, *ends], ends)]
        found: list[list[int] | None] = [None] * len(pieces)
        tokenize, whole, others = self.model.tokenize, _WHOLE.fullmatch, []
        for i, piece in enumerate(pieces):
            if whole(piece):
                letters = piece.replace(" ", "\u0120") if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
                found[i] = [t.id for t in tokenize(letters)]
            else:
                others.append(i)
        for at in range(0, len(others), 1024):
            part = others[at:at + 1024]
            for i, e in zip(part, self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)):
                found[i] = e.ids
        n_ids = np.fromiter(map(len, found), np.int64, len(found))
        self.memory.add(keys, np.fromiter(chain.from_iterable(found), np.uint32, int(n_ids.sum())), n_ids)

    def _with_specials(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with those of texts that hold special tokens taken from the tokenizer itself."""
        held = np.zeros(len(texts), dtype=bool)
        for special in self.specials:
            held |= pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(held)
        if not len(rows):
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for row, e in zip(rows.tolist(), self.tokenizer.encode_batch_fast(texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)):
            parts[row] = np.array(e.ids, dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at texts, at runs of white space and at punctuation after a letter."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    white, mark = _WHITE[data], _MARK[data]
    cut = np.empty(len(data), dtype=bool)
    np.greater(white[1:], white[:-1], out=cut[1:])
    cut[1:] |= mark[1:] & _LETTER[data[:-1]]
    # after a character outside ASCII: no cut within a run of white space, but one after the letters that are common in Latin texts
    wide = np.flatnonzero((white[2:] | mark[2:]) & (data[1:-1] > 127)) + 2
    before = (data[wide - 2].astype(np.int64) << 8) | data[wide - 1]
    cut[wide] = np.where(white[wide], ~_WIDE_SPACES[before], _LATIN_LETTERS[before])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def run_hashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values; the runs cover all values."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(len(values)) - np.repeat(starts, sizes)
    powers = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, dtype=np.uint64)
    powers[0] = 1
    return mix(np.add.reduceat(values * np.multiply.accumulate(powers)[place], starts))
