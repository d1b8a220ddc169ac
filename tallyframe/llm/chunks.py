"""Byte-level tokenization that encodes each distinct piece of text once.

Byte-level tokenizers split a text into pre-tokens by a pattern and encode each
one on its own. A pre-token starts at every space that is followed by anything
but white space, so a text can also be cut there into chunks that do not
influence each other. Most chunks of a corpus occur many times; a task
remembers their ids and hands only new ones to the tokenizer library.
What it remembers is bounded, whatever the texts look like: when there are too
many chunks, the rare ones are forgotten and the common ones stay.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level vocabularies expect a text to be split into pre-tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
                 r"""\s+(?!\S)|\s+""")
REMEMBERED = 400_000  # encoded chunks that a task remembers; 40 characters and ids for each

_CUT = re.compile(r"(?= \S)")
_MARKS = frozenset(".,;:!?")


def byte_characters() -> str:
    """For each byte value, the printable character that stands for it."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in printable)
    shown = {byte: chr(byte) for byte in printable}
    shown |= {byte: chr(256 + n) for n, byte in enumerate(others)}
    return "".join(shown[byte] for byte in range(256))


def _gather(ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ids of the rows, one after another, where row n has ``lengths[n]`` of all ``ids``."""
    table = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), ids)
    return table.take(pa.array(rows)).flatten().to_numpy()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_tokens`` maps pre-tokens, written in ``byte_characters``, to their
    ids; it is where the tokenizer library comes in. Ids of known chunks lie in
    one array, from which those of a text are gathered.
    """

    def __init__(self, encode_tokens: Callable[[list[str]], list[list[int]]],
                 pattern: str = SPLIT_PATTERN):
        self.encode_tokens = encode_tokens
        self.split = regex.compile(pattern).findall
        self.usual = pattern == SPLIT_PATTERN  # then most words need no matching
        self.shown = np.array(list(map(ord, byte_characters())), "<u4")
        self.known: dict[str, int] = {}  # the row of a space and this word
        self.characters = 0  # in the known words
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)  # by row
        self.uses = np.zeros(0, np.int64)  # by row; older ones count less

    def _forget_rare(self) -> None:
        """Keep the most used words that were met again, up to half of what may be remembered."""
        words = list(self.known)
        rows = np.fromiter(self.known.values(), np.int64, len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + self.lengths[rows]
        order = np.argsort(-self.uses[rows], kind="stable")[:REMEMBERED // 2]
        order = order[(self.uses[rows[order]] > 1) & (np.cumsum(sizes[order]) <= 20 * REMEMBERED)]
        rows = rows[order]
        self.known = {words[n]: row for row, n in enumerate(order.tolist())}
        self.characters = sum(map(len, self.known))
        self.ids = _gather(self.ids, self.lengths, rows)
        self.lengths, self.uses = self.lengths[rows], self.uses[rows] // 2

    def _tokens(self, chunk: str) -> list[str]:
        word = chunk[1:]
        if self.usual and chunk[:1] == " ":
            if word.isalpha():
                return [chunk]
            if word[-1:] in _MARKS and word[:-1].isalpha():
                return [chunk[:-1], word[-1]]
        return self.split(chunk)

    def _show(self, tokens: pa.StringArray) -> list[str]:
        """The tokens in ``byte_characters``: one for each byte, so they are cut where the bytes are."""
        ends = np.append(0, np.cumsum(pc.binary_length(tokens).to_numpy())).tolist()
        packed = "".join(tokens.to_pylist()).encode()
        shown = self.shown[np.frombuffer(packed, np.uint8)].tobytes().decode("utf-32-le")
        return [shown[start:end] for start, end in pairwise(ends)]

    def _add(self, chunks: list[str]) -> np.ndarray:
        """Encode the chunks and return their new rows."""
        parts = list(map(self._tokens, chunks))
        tokens = pa.array(list(chain.from_iterable(parts)), pa.string()).dictionary_encode()
        found = self.encode_tokens(self._show(tokens.dictionary))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        places = tokens.indices.to_numpy()
        ids = _gather(np.fromiter(chain.from_iterable(found), np.uint32), lengths, places)
        ends = np.append(0, np.cumsum(lengths[places]))
        last = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        rows = len(self.lengths) + np.arange(len(chunks))
        self.lengths = np.append(self.lengths, np.diff(ends[last], prepend=0))
        self.ids = np.append(self.ids, ids)
        self.uses = np.append(self.uses, np.zeros(len(chunks), np.int64))
        return rows

    def _encode_cut(self, texts: pa.ListArray) -> list[bytes]:
        """Encode texts that are cut at the spaces which start a pre-token."""
        counts = texts.value_lengths().to_numpy()
        firsts = np.cumsum(counts) - counts  # no space comes before a text's first word
        words = texts.flatten().dictionary_encode()
        places = words.indices.to_numpy()
        spaced = np.ones(len(places), bool)
        spaced[firsts] = False
        uses = np.bincount(places[spaced], minlength=len(words.dictionary))
        used = np.flatnonzero(uses)
        distinct = words.dictionary.take(pa.array(used)).to_pylist()
        found = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = [distinct[n] for n in np.flatnonzero(found < 0)]
        found[found < 0] = added = self._add([" " + word for word in new])
        self.known.update(zip(new, added.tolist(), strict=True))
        self.characters += sum(map(len, new))
        self.uses[found] += uses[used]
        row_of = np.zeros(len(words.dictionary), np.int64)
        row_of[used] = found
        rows = row_of[places]
        rows[firsts] = self._add(words.take(pa.array(firsts)).to_pylist())
        packed = _gather(self.ids, self.lengths, rows).tobytes()
        ends = np.cumsum(np.add.reduceat(self.lengths[rows], firsts)) * 4
        return [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED or self.characters + len(self.ids) > 40 * REMEMBERED:
            self._forget_rare()
        column, ids = pa.array(texts, pa.string()), [b""] * len(texts)
        # A space before white space or at the end starts no pre-token of its own.
        loose = pc.match_substring_regex(column, r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)").to_numpy(
            zero_copy_only=False)
        for chosen in (np.flatnonzero(~loose), np.flatnonzero(loose)):
            if len(chosen) and loose[chosen[0]]:
                cut = [_CUT.split(texts[n]) for n in chosen]
                part = pa.array([[first, *(chunk[1:] for chunk in rest)] for first, *rest in cut],
                                pa.list_(pa.string()))
            else:
                part = pc.split_pattern(column.take(pa.array(chosen)), " ")
            if len(chosen):
                for n, found in zip(chosen, self._encode_cut(part), strict=True):
                    ids[n] = found
        return ids


def few_at_a_time(values: pa.Array, most: int = 4_000_000) -> Iterator[list]:
    """The values in order, as lists of ``most`` characters or bytes (or one longer value)."""
    part, size = [], 0
    for value in (scalar.as_py() for scalar in values):
        part.append(value)
        size += len(value or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part
