"""Exact byte-level BPE ids for many texts at once.

The vocabulary file is one of the ``tokenizers`` library, and every id comes from
that library. Its cost is mostly per word, and words repeat, so the texts are first
cut where the byte-level splitter cuts them; each distinct piece is encoded once and
the ids are gathered back in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from hammerline.llm.textscan import SLICE_BYTES, by_length, gather, run_hashes, utf8

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
_APOSTROPHE, _BLANK = ord("'"), ord(" ")
#: Ids of remembered pieces before the memory is emptied and refilled.
MEMORY_IDS = 4_000_000


def default_vocabulary() -> str:
    """Path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Memory:
    """Ids of strings met lately. A 64-bit hash finds a string in a fixed table of slots, and
    its bytes decide whether it is the same. Emptied once it holds ``most`` ids."""

    def __init__(self, most: int, slots: int):
        self._most, self._size = most, slots
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(self._size, np.int32)  # a string's number, 0 for none
        self._hashes = np.zeros(1 << 14, np.uint64)
        self._text, self._written = np.zeros(1 << 16, np.uint8), 0
        self._places, self._lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.flat = np.zeros(1 << 16, np.uint32)
        self.starts, self.counts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.used, self._strings = 0, 1

    def places(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray,
        make: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """The number, in ``starts`` and ``counts``, of each string ``data[start : start + length]``.
        ``make`` gets the positions of those not known, and returns all their ids and the
        count of each."""
        if self.used > self._most:
            self._forget()
        slots = (hashes % np.uint64(self._size)).astype(np.int64)
        at = self._slots[slots]
        new = np.flatnonzero(self._hashes[at] != hashes)
        if len(new):
            _, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            chosen = new[first]
            numbers = self._add(chosen, data, starts, lengths, hashes, make)
            self._slots[slots[chosen]] = numbers
            at[new] = numbers[back]
        other = self._differing(at, data, starts, lengths)
        if len(other):  # another string with the same hash was here first
            at[other] = self._add(other, data, starts, lengths, hashes, make)
        return at

    def _add(self, chosen, data, starts, lengths, hashes, make) -> np.ndarray:
        ids, counts = make(chosen)
        n, end = self._strings, self._strings + len(chosen)
        text = gather(data, starts[chosen], lengths[chosen])
        self.flat = _room(self.flat, self.used + len(ids))
        self._text = _room(self._text, self._written + len(text))
        for name in ("starts", "counts", "_hashes", "_places", "_lengths"):
            setattr(self, name, _room(getattr(self, name), end))
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts[n:end] = self.used + np.cumsum(counts) - counts
        self.counts[n:end] = counts
        self._hashes[n:end] = hashes[chosen]
        self._text[self._written : self._written + len(text)] = text
        self._places[n:end] = self._written + np.cumsum(lengths[chosen]) - lengths[chosen]
        self._lengths[n:end] = lengths[chosen]
        self.used, self._written, self._strings = self.used + len(ids), self._written + len(text), end
        return np.arange(n, end)

    def _differing(self, at, data, starts, lengths) -> np.ndarray:
        """Positions of the strings whose bytes are not those kept under their number."""
        same = self._lengths[at] == lengths
        kept = np.flatnonzero(same & (lengths > 0))
        unlike = gather(data, starts[kept], lengths[kept]) != gather(self._text, self._places[at[kept]], lengths[kept])
        if unlike.any():
            same[kept] = ~np.logical_or.reduceat(unlike, np.cumsum(lengths[kept]) - lengths[kept])
        return np.flatnonzero(~same)


class Encoder:
    """Encodes and decodes as the library does with ``add_special_tokens=False``.

    Texts that contain an added token's string are given to the library whole, as
    are all texts if the file's splitter is not the plain byte-level one.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        splitter = self._tokenizer.pre_tokenizer
        self._plain = (
            type(splitter).__name__ == "ByteLevel"
            and not splitter.add_prefix_space
            and splitter.use_regex
            and self._tokenizer.normalizer is None
        )
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        printed = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
        others = [c for c in range(256) if c not in set(printed)]
        #: The character that stands for each byte in the vocabulary.
        self._shown = np.zeros(256, "<u2")
        self._shown[printed] = printed
        self._shown[others] = 256 + np.arange(len(others))
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._memory = Memory(MEMORY_IDS, 1 << 21)
        self._bytes: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and the number of ids of each text.
        Null counts as empty."""
        return self.encode_utf8(*utf8(texts))

    def encode_utf8(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts given as UTF-8 bytes and ``len + 1`` offsets."""
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(offsets) - 1, np.int64)
        for i, j in by_length(np.diff(offsets), SLICE_BYTES // 2):
            part = data[offsets[i] : offsets[j]]
            if self.cuts_at_blanks(part):
                own, counts[i:j] = self._by_piece(part, offsets[i + 1 : j + 1] - offsets[i])
                ids.append(own)
            else:
                for k in range(i, j):
                    text = data[offsets[k] : offsets[k + 1]].tobytes().decode()
                    got = self._tokenizer.encode(text, add_special_tokens=False).ids
                    ids.append(np.array(got, np.uint32))
                    counts[k] = len(got)
        return np.concatenate(ids), counts

    def cuts_at_blanks(self, data: np.ndarray) -> bool:
        """Whether the splitter's rules alone decide: no added token's string is near."""
        text = data.tobytes()
        return self._plain and not any(token in text for token in self._added)

    def _by_piece(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each code point
        starts = lead[self._cuts(points, np.searchsorted(lead, ends))]
        at = self._places(data, starts)
        counts = self._memory.counts[at]
        before = np.concatenate([[0], np.cumsum(counts)])
        per_text = np.diff(before[np.searchsorted(starts, ends)], prepend=0)
        return gather(self._memory.flat, self._memory.starts[at], counts), per_text

    def _places(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where each piece's ids are kept; those of pieces not met lately are made now."""

        def make(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shown, tokenize = self._shown[data].tobytes().decode("utf-16-le"), self._model.tokenize
            spans = zip(starts[new].tolist(), np.append(starts, len(data))[new + 1].tolist())
            got = [[token.id for token in tokenize(shown[a:b])] for a, b in spans]
            counts = np.fromiter(map(len, got), np.int64, len(got))
            return np.fromiter(chain.from_iterable(got), np.uint32, int(counts.sum())), counts

        lengths = np.diff(starts, append=len(data))
        return self._memory.places(data, starts, lengths, run_hashes(data, starts), make)

    def _cuts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Starts of the splitter's pieces: contractions, words, numbers and signs with
        one blank before them, and white space."""
        n = len(points)
        kind = self._kinds[points]
        if (kind == _UNKNOWN).any():
            self._learn(np.unique(points[kind == _UNKNOWN]))
            kind = self._kinds[points]
        first = np.zeros(n + 1, bool)  # of a text; texts do not touch
        first[0] = True
        first[ends] = True
        space = kind == _SPACE
        changed = first[:n].copy()
        changed[1:] |= kind[1:] != kind[:-1]
        glued = np.zeros(n, bool)  # after a blank that belongs to the same piece
        glued[1:] = (points[:-1] == _BLANK) & ~first[1:n]
        last_space = np.zeros(n, bool)  # the last of a run that something follows
        last_space[:-1] = space[:-1] & ~space[1:] & ~first[1:n]
        start = np.where(space, changed | last_space, changed & ~glued)
        marks = np.flatnonzero(start & (points == _APOSTROPHE))
        if len(marks):
            padded = np.append(points, [0, 0])
            inside = ~np.append(first, [True, True])
            a = np.where(inside[marks + 1], padded[marks + 1], 0)
            b = np.where(inside[marks + 1] & inside[marks + 2], padded[marks + 2], 0)
            one = np.isin(a, [ord(c) for c in "stmd"])
            two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
            start[marks[one | two] + 1] = False
            after = np.concatenate([marks[one] + 2, marks[two] + 3])
            after = after[after < n]
            # White space after a contraction starts by its own rule already.
            start[after[~space[after]]] = True
        return np.flatnonzero(start)

    def _learn(self, points: np.ndarray) -> None:
        """Ask the splitter itself which kind a code point has."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for point in points.tolist():
            kinds = ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!"))
            self._kinds[point] = next((k for k, c in kinds if len(split(c + chr(point))) == 1), _SPACE)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids, special tokens included."""
        if not self._plain:
            runs = np.split(ids, np.cumsum(counts)[:-1])
            return [self._tokenizer.decode(run.tolist(), skip_special_tokens=False) for run in runs]
        flat, starts, lengths = self._token_bytes()
        out: list[str] = []
        first = np.cumsum(counts) - counts
        for i, j in by_length(counts, SLICE_BYTES // 8):
            part = ids[first[i] : first[i] + int(counts[i:j].sum())]
            data = gather(flat, starts[part], lengths[part]).tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths[part])])[np.cumsum(counts[i:j])].tolist()
            for a, b in zip([0, *ends], ends):
                out.append(data[a:b].decode("utf-8", "replace"))
        return out

    def _token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._bytes is None:
            byte = {chr(char): c for c, char in enumerate(self._shown.tolist())}
            size = self._tokenizer.get_vocab_size(with_added_tokens=True)
            names = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
            parts = [name.encode() if name.encode() in self._added else bytes(map(byte.get, name)) for name in names]
            lengths = np.fromiter(map(len, parts), np.int64, size)
            self._bytes = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(lengths) - lengths, lengths
        return self._bytes


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This process's encoder for a vocabulary file, loaded once."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]
