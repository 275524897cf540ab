"""Token ids of whole texts, with the encoding of repeated words cached per worker."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Sequence
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Id that ends each document.
END_ID = 2
#: Words kept per worker before those learned last are dropped; bounds memory only.
MAX_CACHED_WORDS = 450_000
#: Words encoded in one call.
WORDS_AT_ONCE = 5_000
#: Bytes of the longest piece that is kept; longer ones hardly repeat.
LONGEST_KEPT = 64

# Places where a text can be cut, as bits for two neighbouring bytes.
_BETWEEN, _BEFORE = 1, 2
# Whether the character of each two-byte code is a letter.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x800)])


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON, read once by the driver and shipped to the tasks."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)


def _byte_kinds(text: np.ndarray) -> np.ndarray:
    """UTF-8 bytes, with those of two-byte letters as ``a``."""
    kinds = text.copy()
    lead = np.flatnonzero((text >= 0xC2) & (text < 0xE0))
    lead = lead[_IS_LETTER[(text[lead] & 31).astype(np.int64) << 6 | text[lead + 1] & 63]]
    kinds[lead] = kinds[lead + 1] = ord("a")
    return kinds


def _cut_table(special: list[str]) -> np.ndarray:
    """Where a byte-level tokenizer always starts a new token, for each pair of ``_byte_kinds``.

    It keeps letters, digits, other signs and white space apart, but joins one space
    to what follows and an apostrophe to some letters. Where a pair of bytes leaves
    open what its characters are, or can belong to a special token, there is no cut.
    """
    ascii_of = [chr(byte) if byte < 128 else "" for byte in range(256)]
    letter, digit = (np.array([test(c) for c in ascii_of]) for test in (str.isalpha, str.isdigit))
    sign = np.array([c.isprintable() and c > " " for c in ascii_of]) & ~letter & ~digit
    white = np.array([c != "" and c in "\t\n\v\f\r " for c in ascii_of])
    known = letter | digit | sign
    after_white = known | np.isin(np.arange(256), [0xE0, *range(0xE4, 0xF5)])
    after_white[[token.encode()[0] for token in special]] = False
    apostrophe, space = (np.arange(256) == ord(c) for c in "' ")

    def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first[:, None] & second

    between = pairs(known, white) | pairs(white & ~space, after_white)
    between |= pairs(letter, digit | sign) | pairs(digit, letter | sign) | pairs(sign & ~apostrophe, letter | digit)
    for token in special:
        kinds = _byte_kinds(np.frombuffer(token.encode(), np.uint8))
        between[kinds[:-1], kinds[1:]] = False
    return (between * _BETWEEN | pairs(white, after_white) * _BEFORE).astype(np.uint8).ravel()


class Vocabulary:
    """A byte-level BPE tokenizer, with the ids of the words it has met."""

    def __init__(self, tokenizer_json: str, marks: Sequence[str] = ()):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in marks])
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts = _cut_table(self.special)
        self.words: dict[str, bytes] = {}  # after a space
        self.inner: dict[str, bytes] = {}  # elsewhere, and marks
        # This kind of vocabulary writes each byte as one character, and a space as a letter.
        ids = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.sizes[list(ids.values())] = [len(token) for token in ids]
        self.spaced = np.zeros(len(self.sizes), bool)
        self.spaced[[i for token, i in ids.items() if token.startswith("\u0120")]] = True


def shared_vocabulary(tokenizer_json: str, marks: Sequence[str] = ()) -> Vocabulary:
    """The process's own vocabulary for a tokenizer, made when first asked for.

    Spark gives a Python worker one task after another, and the functions of each can
    come with new globals. What should outlive a task is therefore kept with the
    process's modules.
    """
    kept = sys.modules.setdefault("recordflow_worker_state", SimpleNamespace(vocabularies={})).vocabularies
    key = (tokenizer_json, tuple(marks))
    if key not in kept:
        kept[key] = Vocabulary(tokenizer_json, marks)
    return kept[key]


def forget_vocabularies() -> None:
    """Frees the process's vocabularies and their words, for steps that encode nothing; later encoders begin anew."""
    if kept := sys.modules.get("recordflow_worker_state"):
        kept.vocabularies.clear()


class TextEncoder:
    """Encodes whole texts to ids with a byte-level BPE tokenizer.

    Such a tokenizer always starts a new token at certain places, such as a space
    between two words or a comma after one, and encodes the pieces between
    independently. So each distinct piece is encoded once and then looked up. The
    strings of special tokens, which hold no white space, become those tokens;
    ``marks`` are further ones, with ids after the vocabulary's. A null text counts
    as empty.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None = END_ID, marks: Sequence[str] = ()):
        known = shared_vocabulary(tokenizer_json, marks)
        self._tokenizer, self._spaced, self._cuts = known.tokenizer, known.spaced, known.cuts
        self._words, self._inner = known.words, known.inner
        self._end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words as they are after a space."""
        simple = [word for word in words if word.isalpha()]
        odd = [word for word in words if not word.isalpha()]
        ids = dict(zip(odd, self._encode_each([" " + word for word in odd])))
        for at in range(0, len(simple), WORDS_AT_ONCE):
            # Encoded as one text and told apart by the spaces that start them.
            some = simple[at : at + WORDS_AT_ONCE]
            (held,) = self._encode_each([" " + " ".join(some)])
            cuts = [*(4 * np.flatnonzero(self._spaced[np.frombuffer(held, "<u4")])).tolist(), len(held)]
            ids.update(zip(some, [held[a:b] for a, b in pairwise(cuts)], strict=True))
        return [ids[word] for word in words]

    @staticmethod
    def _look_up(pieces: pa.Array, known: dict[str, bytes], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The ids of distinct pieces, from ``known`` or else encoded and kept there."""
        if len(known) > MAX_CACHED_WORDS:
            # The words learned first are the frequent ones.
            for _ in range(MAX_CACHED_WORDS // 2):
                known.popitem()
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, texts))
        new = [at for at, ids in enumerate(found) if ids is None]
        for at, ids in zip(new, encode([texts[at] for at in new])):
            found[at] = ids
            if len(texts[at]) <= LONGEST_KEPT:
                known[texts[at]] = ids
        return found

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts cut into pieces that are encoded independently, and the first piece of each text and the end."""
        _, offsets, data = texts.buffers()
        borders = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = (data or pa.py_buffer(b"")).slice(borders[0], borders[-1] - borders[0])
        borders = borders - borders[0]
        kinds = _byte_kinds(np.frombuffer(data, np.uint8))
        places = self._cuts[kinds[:-1].astype(np.uint16) << 8 | kinds[1:]]
        places[borders[(borders > 0) & (borders < len(kinds))] - 1] = 0  # these bytes belong to two texts
        starts = np.zeros(len(kinds) + 1, bool)
        starts[1:-1] = places & _BETWEEN
        starts[: len(places)] |= places & _BEFORE > 0
        starts[borders] = True
        starts = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
        return pieces, np.searchsorted(starts, borders)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        if not len(texts):
            return []
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        pieces, borders = self._pieces(texts.fill_null(""))
        # Each distinct piece is looked up once, and Arrow puts the ids in the order of the texts.
        coded = pieces.dictionary_encode()
        after_space = pc.starts_with(coded.dictionary, " ")
        words = pc.utf8_slice_codeunits(coded.dictionary.filter(after_space), 1)
        ids = self._look_up(words, self._words, self._encode_words)
        ids += self._look_up(coded.dictionary.filter(pc.invert(after_space)), self._inner, self._encode_each)
        order = np.argsort(np.argsort(~after_space.to_numpy(zero_copy_only=False), kind="stable"))
        joined = pa.array(ids, pa.large_binary()).take(pa.array(order[coded.indices.to_numpy()]))
        _, offsets, held = joined.buffers()
        cuts, held = np.frombuffer(offsets, np.int64)[borders].tolist(), memoryview(held or b"")
        return [bytes(held[a:b]) + self._end for a, b in pairwise(cuts)]
