"""Token ids of whole texts, encoding every distinct piece of text once.

Subword tokenizers that split at white space give a word the same ids wherever
it stands.  Texts are therefore cut into pieces at borders no token crosses,
each distinct piece is encoded once per worker, and the ids are put together
again.  The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose ids a worker remembers between batches.
REMEMBERED_PIECES = 1_000_000

#: Bytes of text encoded at once, so that memory stays small for any batch.
PART_BYTES = 8 << 20

#: White space outside ASCII: a text that has any is encoded in one piece.
WIDE_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

#: Letters that normal forms leave alone.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-Þß-öø-ÿ"
_PLAIN_WORD = re.compile(f" ?[{PLAIN_LETTERS}]+")

_OTHER, _SPACE, _LETTER, _MARK = 0, 1, 3, 5


def _byte_kinds() -> bytes:
    kinds = bytearray(256)
    for b in range(0x21, 0x7F):
        if chr(b).isalpha():
            kinds[b] = _LETTER
        elif not chr(b).isdigit() and chr(b) != "'":
            kinds[b] = _MARK
    for b in b" \t\n\v\f\r":
        kinds[b] = _SPACE
    return bytes(kinds)


_KINDS = _byte_kinds()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


class PieceEncoder:
    """Encodes Arrow arrays of texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # how the tokenizer writes a plain letter before its merges, and the space before a word
        letters = [chr(c) for c in range(0x41, 0x100) if _PLAIN_WORD.fullmatch(chr(c))]
        self.written = {ord(c): self._before_merges(c) for c in letters}
        self.written[ord(" ")] = self._before_merges(" a").removesuffix(self.written[ord("a")])
        self.normal = bytes(self._normal_byte(b) for b in range(256))
        self._forget()

    def _normal_byte(self, byte: int) -> int:
        """What the tokenizer's normal form makes of an ASCII character, such as its lower case."""
        if byte < 0x80 and self.tokenizer.normalizer:
            form = self.tokenizer.normalizer.normalize_str(f"a{chr(byte)}a")[1:-1]
            if len(form) == 1 and form.isascii():
                return ord(form)
        return byte

    def _before_merges(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces; plain words go straight to the tokenizer's merges."""
        merge, written = self.tokenizer.model.tokenize, self.written
        ids = []
        for text in pieces.to_pylist():
            if _PLAIN_WORD.fullmatch(text):
                ids.append([t.id for t in merge(text.translate(written))])
            else:
                ids.append(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_list(pa.uint32()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), and where each text's ids start; null is an empty text."""
        _, at = text_bytes(texts)
        cuts = np.unique(np.append(np.searchsorted(at[:-1], np.arange(0, at[-1] + 1, PART_BYTES)), len(texts)))
        parts = [self._encode_part(texts.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
        sizes = [np.diff(starts) for _, starts in parts]
        return (np.concatenate([np.zeros(0, np.uint32), *[ids for ids, _ in parts]]),
                np.concatenate([[0], *sizes]).astype(np.int64).cumsum())

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        plain = data.tobytes()
        kinds = np.frombuffer(plain.translate(_KINDS), np.uint8)
        plain = np.frombuffer(bytearray(plain.translate(self.normal)), np.uint8)
        before, here = kinds[:-1], kinds[1:]
        border = np.zeros(len(data), bool)
        border[1:] = ((before ^ here) == (_LETTER ^ _MARK)) | ((here == _SPACE) & (before != _SPACE))
        odd = pc.match_substring_regex(texts, WIDE_SPACE)
        for token in self.specials:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        for i in np.flatnonzero(pc.fill_null(odd, False).to_numpy(zero_copy_only=False)):
            border[at[i]:at[i + 1]] = False
            plain[at[i]:at[i + 1]] = data[at[i]:at[i + 1]]
        border[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(border)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(plain)])
        coded = pieces.dictionary_encode()
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        place = pc.index_in(coded.dictionary, self.known)
        new = pc.is_null(place).to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).copy()
        if new.any():
            place[new] = np.arange(len(self.known), len(self.known) + new.sum())
            self._learn(coded.dictionary.filter(pa.array(new)))
        found = self.ids.take(pa.array(place).take(coded.indices))
        begins = np.append(found.offsets.to_numpy(), 0)[:len(starts) + 1]
        out = found.flatten().to_numpy()
        return out, begins[np.searchsorted(starts, at)] - begins[0]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between batches and tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
