"""Token ids of whole texts, encoding each distinct word of a batch once.

A text is cut before every space that follows a visible character. Tokenizers that treat a space as
the start of a word never let a token run across such a cut, so the ids of the parts, put together,
are the ids of the text. Byte-level ones also end a token between a letter and a punctuation mark.
Most parts repeat, and only distinct ones are encoded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# Bytes that end the word before them for a byte-level tokenizer.
ENDS = np.isin(np.arange(256), list(b" \t\n\r.,;:!?)"))
# First bytes of two that write U+00C0 to U+017F and U+0400 to U+047F: letters, but for the signs
# U+00D7 and U+00F7, whose second bytes are 0x97 and 0xB7.
LETTER_LEADS = np.isin(np.arange(256), [0xC3, 0xC4, 0xC5, 0xD0, 0xD1])
PLAIN_WORD = re.compile(" ?[A-Za-z]+").fullmatch
ASCII_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
# Parts whose ids a Python process remembers, some 200 bytes each. The first parts met are the most
# frequent ones, so later ones are encoded anew instead of replacing them.
REMEMBERED_PARTS = 500_000


@dataclass
class Parts:
    """Texts of a batch, cut into parts.

    ``distinct``: every different part once. ``which``: index into it for each part, in order.
    ``first``: index of each text's first part, with the number of parts at the end.
    """

    distinct: pa.Array
    which: np.ndarray
    first: np.ndarray


def cut(texts: pa.Array, at_marks: bool = False) -> Parts:
    """Cut texts into parts; a null or empty text has none.

    With ``at_marks`` also between a letter and a punctuation mark or white space."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    # A character of one byte that is visible, or of two bytes but for U+0080 to U+00BF, some of
    # which count as spaces. After any other one the text is left whole.
    visible = (data > SPACE) & (data < 0x7F)
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3)
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = (data[1:] == SPACE) & visible[:-1]
    if at_marks:
        letter = ASCII_LETTERS[data]
        letter[1:] |= LETTER_LEADS[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)
        starts[1:] |= ENDS[data[1:]] & letter[:-1]
    # A space that ends a text stays with the word before it.
    starts[bounds[1:][bounds[:-1] < bounds[1:]] - 1] = False
    starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    places = np.flatnonzero(starts)
    parts = pa.Array.from_buffers(pa.large_string(), len(places), [
        None, pa.py_buffer(np.append(places, len(data))), pa.py_buffer(np.ascontiguousarray(data))])
    coded = parts.dictionary_encode()
    return Parts(coded.dictionary, np.asarray(coded.indices), np.searchsorted(places, bounds))


def spread(first: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Indexes of all members of the lists ``which``, one list after the other.

    List k's members lie at ``first[k]`` up to ``first[k + 1]``.
    """
    sizes = np.diff(first)[which]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[which] - (ends - sizes), sizes)


def lists(sizes: list[int] | np.ndarray) -> np.ndarray:
    """Where each of several adjoining lists starts, with the end of the last."""
    return np.append(0, np.cumsum(np.asarray(sizes, dtype=np.int64)))


@dataclass
class Tokens:
    """``ids`` of several texts; text k's lie at ``first[k]`` up to ``first[k + 1]``."""

    ids: np.ndarray
    first: np.ndarray


class Tokenizer:
    """Encodes texts and remembers the ids of those it has met."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> Iterable[list[int]]:
        """The ids of each text, by the tokenizer itself."""
        raise NotImplementedError

    def encode(self, distinct: pa.Array) -> Tokens:
        texts, known = distinct.to_numpy(zero_copy_only=False), self.known
        ids = [known.get(text) for text in texts]
        new = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(new, self.ids([texts[k] for k in new])):
            ids[k] = array("I", found).tobytes()
            if len(known) < REMEMBERED_PARTS:
                known[texts[k]] = ids[k]
        return Tokens(np.frombuffer(b"".join(ids), np.uint32), lists([len(i) // 4 for i in ids]))


class ByteTokenizer(Tokenizer):
    """A byte-level BPE vocabulary in the tokenizers library's file format.

    With ``plain_specials`` the strings of special tokens are ordinary text where they occur.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        import tokenizers

        super().__init__()
        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.encode_special_tokens = plain_specials

    def ids(self, texts: list[str]) -> Iterator[list[int]]:
        # The model takes a plain word as it is, but for the space before it, and does so faster.
        # Of anything else the library's results take much memory, so few exist at a time.
        other = [text for text in texts if not PLAIN_WORD(text)]
        encoded = (found.ids for start in range(0, len(other), 10_000)
                   for found in self.model.encode_batch_fast(other[start:start + 10_000], add_special_tokens=False))
        word = self.model.model.tokenize
        for text in texts:
            yield [t.id for t in word(text.replace(" ", "Ġ"))] if PLAIN_WORD(text) else next(encoded)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of every id. The vocabulary writes a byte that is no visible Latin-1
        character as one from U+0100 on, in order of the bytes."""
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(visible)]
        values = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        names = (self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size()))
        return pa.array([bytes(values[c] for c in name) for name in names], pa.large_binary())


class PieceTokenizer(Tokenizer):
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)

    def ids(self, texts: list[str]) -> Iterable[list[int]]:
        return self.model.encode(texts, num_threads=1)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of every id: its piece, or the one byte that it stands for."""
        def value(i: int) -> bytes:
            piece = self.model.id_to_piece(i)
            return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace(
                "▁", " ").encode()
        return pa.array([value(i) for i in range(self.model.get_piece_size())], pa.large_binary())


@lru_cache(maxsize=4)
def byte_tokenizer(path: str, plain_specials: bool = False) -> ByteTokenizer:
    """The tokenizer at ``path``, loaded once a Python process."""
    return ByteTokenizer(path, plain_specials)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The model at ``path``, loaded once a Python process."""
    return PieceTokenizer(path)


def encode_texts(tokenizer: ByteTokenizer, texts: pa.Array) -> Tokens:
    """Ids of every text, as the tokenizer gives them for the whole text."""
    parts = cut(texts, at_marks=True)
    found = tokenizer.encode(parts.distinct)
    ends = lists(np.diff(found.first)[parts.which])
    return Tokens(found.ids[spread(found.first, parts.which)], ends[parts.first])


def joined_bytes(tokens: Tokens, token_bytes: pa.Array) -> pa.Array:
    """The bytes that each text's tokens spell."""
    spelled = pa.LargeListArray.from_arrays(tokens.first, token_bytes.take(pa.array(tokens.ids)))
    return pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))
