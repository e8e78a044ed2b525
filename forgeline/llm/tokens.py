"""Token ids and counts of whole texts through per-worker caches of pre-tokens.

Byte-level BPE never merges across pre-tokens, so the ids of a text are the
ids of its pre-tokens in a row.  Corpora repeat most pre-tokens very often;
each Python worker therefore encodes a pre-token once and then looks it up.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forgeline.llm.corpus import kept_in_worker

END_ID = 2

#: Letters and number signs among the characters of :data:`UNUSUAL`'s complement.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
#: The byte-level BPE split, spelled out for the characters handled here.
PRE_TOKEN = (rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_NUMBER}]+"
             rf"| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+")
#: Characters whose class may differ between Unicode versions and libraries.
#: Texts that hold one are encoded by the tokenizer as a whole.
UNUSUAL = r"[^\t\n\r\x20-\x7e\xa0-ɏ‐-‧€]"

#: ASCII characters outside :data:`UNUSUAL`.
ASCII_USUAL = bytes([9, 10, 13, *range(32, 127)])

#: Kinds of characters; ``_END`` is a zero byte, which no text outside :data:`UNUSUAL` holds.
_END, _GAP, _WORD, _DIGITS, _SIGNS = range(5)


def _kind(c: str) -> int:
    return (_GAP if c.isspace() else _WORD if re.match(f"[{_LETTER}]", c)
            else _DIGITS if re.match(f"[{_NUMBER}]", c) else _SIGNS)


#: Kind of each byte that is a character, and of each first two bytes of a longer character.
_KIND1 = bytes([_END, *(_kind(chr(b)) for b in range(1, 128)), *[_SIGNS] * 128])
_KIND2 = np.full(1 << 16, _SIGNS, np.uint8)
for _c in map(chr, range(0x80, 0x250)):
    _KIND2[int.from_bytes(_c.encode(), "big")] = _kind(_c)
_SHORT_FORM = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

#: Texts are split side by side in groups of about this many characters.
GROUP_CHARS = 1 << 24

#: Pre-tokens kept per cache, those met first; others are encoded every time.
CACHE_ENTRIES = 800_000

#: The printable character that byte-level BPE writes for each byte.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LEVEL = {b: b if b in _SHOWN else 256 + k for k, b in enumerate(
    sorted(range(256), key=lambda b: (b in _SHOWN, b)))}


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


def pre_token_starts(data: bytes) -> np.ndarray:
    """Where the pre-tokens of UTF-8 texts start, each text followed by a zero byte.

    Splits as :data:`PRE_TOKEN` does, for texts without :data:`UNUSUAL`
    characters.  The zero bytes are pieces of their own.
    """
    codes = np.frombuffer(data, np.uint8)
    kind = np.frombuffer(bytearray(data.translate(_KIND1)), np.uint8)
    lead = np.flatnonzero(codes >= 0xC0)
    kind[lead] = kind[lead + 1] = _KIND2[codes[lead].astype(np.uint16) << 8 | codes[lead + 1]]
    solid = kind > _GAP
    cut = kind == _END
    cut[:1] = True
    cut[1:] |= kind[1:] != kind[:-1]
    cut[:-1] |= (kind[:-1] == _GAP) & solid[1:]  # the last of several gaps stands alone ...
    cut[1:] &= ~(solid[1:] & (codes[:-1] == 32))  # ... or, if it is a space, leads what follows
    wide = lead[kind[lead] == _GAP]  # a no-break space has two bytes
    cut[wide] |= cut[wide + 1]
    cut[wide + 1] = False
    for found in _SHORT_FORM.finditer(data):
        start, end = found.span()
        if cut[start]:
            cut[start + 1:end], cut[end] = False, True
    return np.flatnonzero(cut)


class _Cache(dict):
    """Pre-token to value; a miss is encoded by the tokenizer and kept while there is room."""

    def __init__(self, make, entries: int):
        self.make, self.entries = make, entries

    def __missing__(self, piece):
        value = self.make(piece)
        if len(self) < self.entries:
            self[piece] = value
        return value


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does, without added tokens."""

    def __init__(self, spec: str, entries: int = CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_str(spec)
        self.split = re.compile(PRE_TOKEN).findall
        self.added = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.unusual = re.compile(UNUSUAL).search
        self._merge = self.tokenizer.model.tokenize
        self._lengths = _Cache(lambda p: len(self._piece(p)), entries)
        self._bytes = _Cache(lambda p: struct.pack(f"<{len(ids := self._piece(p))}I", *ids), entries)

    def whole(self, text: str) -> bool:
        """Whether the tokenizer has to encode this text as a whole."""
        odd = text.encode().translate(None, ASCII_USUAL) if text.isascii() else self.unusual(text)
        return bool(odd) or any(t in text for t in self.added)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> list[int]:
        """Ids of one pre-token, straight from the merges."""
        return [t.id for t in self._merge(piece.encode().decode("latin-1").translate(_BYTE_LEVEL))]

    def count(self, text: str | None, frequent: dict[str, int] | None = None) -> int:
        """Number of ids; ``frequent`` holds known lengths and is asked first."""
        if not text:
            return 0
        if self.whole(text):
            return len(self._encode(text))
        pieces = self.split(text)
        if not frequent:
            return sum(map(self._lengths.__getitem__, pieces))
        known = list(map(frequent.get, pieces))
        if None not in known:
            return sum(known)
        rare = self._lengths
        return sum(rare[p] if n is None else n for p, n in zip(pieces, known, strict=True))

    def ids(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.whole(text):
            return np.array(self._encode(text), "<u4").tobytes()
        return b"".join(map(self._bytes.__getitem__, self.split(text)))

    def ids_of_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """:meth:`ids` of each text; pre-tokens that a group of texts shares are looked up once."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group_ids(group)
                group, size = [], 0
        if group:
            yield from self._group_ids(group)

    def _group_ids(self, texts: list[str]) -> list[bytes]:
        whole = {k for k, text in enumerate(texts) if self.whole(text)}
        data = "".join(["\0" if k in whole else text + "\0" for k, text in enumerate(texts)]).encode()
        starts = pre_token_starts(data)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        different = pieces.dictionary.to_pylist()
        end = different.index("\0")
        values = [b"" if k == end else self._bytes[piece] for k, piece in enumerate(different)]
        found = pa.array(values, pa.large_binary()).take(pieces.indices)
        _, places, ids = found.buffers()
        ids = memoryview(ids or b"")
        ends = np.frombuffer(places, np.int64)[np.flatnonzero(pieces.indices.to_numpy() == end)].tolist()
        return [self.ids(text) if k in whole else bytes(ids[a:b])
                for k, (text, a, b) in enumerate(zip(texts, [0, *ends[:-1]], ends, strict=True))]


def encoder(spec: str, entries: int = CACHE_ENTRIES) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept over the tasks that the worker runs."""
    return kept_in_worker(("encoder", hash(spec), entries), lambda: TextEncoder(spec, entries))
