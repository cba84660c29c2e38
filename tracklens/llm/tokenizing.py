"""Token ids of whole texts, batch by batch, from a tokenizer file.

Natural text repeats its words, so a batch is cut at places where a byte-level
tokenizer always starts anew, each different piece is encoded once, and the
ids of the texts are put together from those of their pieces. The result
equals encoding each text as a whole. Other tokenizers, and texts that hold
one of the tokenizer's special strings, are encoded text by text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from tracklens.llm.text_arrays import pieces

KEPT_PIECES = 400_000
_PIECE_BYTES = 8 << 20

_BLANK = np.zeros(256, bool)
_BLANK[:33] = True
# First bytes of the multi-byte characters that may be white space.
_MAYBE_BLANK = np.zeros(256, bool)
_MAYBE_BLANK[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, bool)
for _a, _b in ((33, 48), (58, 65), (91, 97), (123, 127)):
    _SIGN[_a:_b] = True
# Printable Latin-1 characters stand for their own byte, the other bytes for the characters from 256 on.
_OTHER = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SPELLING = {b: 256 + k for k, b in enumerate(_OTHER) if b != 10}


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start: at single spaces and line ends between characters, and between a word and the sign after it."""
    n = len(data)
    padded = np.zeros(n + 4, np.uint8)
    padded[3:-1] = data
    before, after = padded[2:-2], padded[4:]
    blank = _BLANK[before] | ((before >= 128) & (_MAYBE_BLANK[padded[1:-3]] | _MAYBE_BLANK[padded[:-4]]))
    alone = ~(blank | _BLANK[after] | _MAYBE_BLANK[after])
    line = alone & (data == 10)
    letter = _LETTER[before] | ((padded[1:-3] == 0xC3) & (before >= 128) & (before != 0x97) & (before != 0xB7))
    cut = np.zeros(n + 1, bool)
    cut[:-1] = (alone & (data == 32)) | line | (letter & _SIGN[data])
    cut[1:] |= line
    cut[bounds] = True
    return np.flatnonzero(cut).astype(np.int32)


class TextEncoder:
    """Encodes columns of texts with the tokenizer in `path`, without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        rules = json.loads(self.tokenizer.to_str())
        split = rules.get("pre_tokenizer") or {}
        self.bytewise = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                         and not rules.get("normalizer") and not rules.get("post_processor"))
        self.special = [t["content"].encode() for t in rules.get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Encode pieces not seen before. A piece of letters alone is one unit of the tokenizer's model."""
        texts = [piece.decode("utf-8", "replace") for piece in new]
        plain = [t.isalpha() or (t[:1] == " " and t[1:].isalpha()) for t in texts]
        # The model spells every byte as one printable character.
        spelt = iter("\n".join(compress(texts, plain)).encode().decode("latin-1").translate(_SPELLING).split("\n"))
        other = iter(self._whole([t for t, one in zip(texts, plain) if not one]))
        unit = self.tokenizer.model.tokenize
        for piece, one in zip(new, plain):
            self.known[piece] = len(self.ends) - 1
            self.ids.extend([t.id for t in unit(next(spelt))] if one else next(other))
            self.ends.append(len(self.ids))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, number of ids of each text, all their ids) for runs of whole texts. Null: no ids."""
        for row, end, data, bounds in pieces(texts, _PIECE_BYTES):
            raw = data.tobytes()
            if not self.bytewise or any(s in raw for s in self.special):
                ids = self._whole([raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])])
                yield row, np.array([len(x) for x in ids], np.int64), np.array([i for x in ids for i in x], np.uint32)
                continue
            if len(self.known) > KEPT_PIECES:
                self._forget()
            cuts = _cuts(data, bounds)
            column = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
            coded = column.dictionary_encode()
            words = coded.dictionary.to_pylist()
            self._learn([w for w in words if w not in self.known])
            slots = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))[coded.indices.to_numpy()]
            # Places fit 32 bits, as the pieces are few and short; this halves the memory that a task needs.
            ends, ids = np.array(self.ends, np.int32), np.array(self.ids, np.uint32)
            start = ends[slots]
            size = ends[slots + 1] - start
            total = np.append(np.int32(0), np.cumsum(size, dtype=np.int32))
            start -= total[:-1]
            at = np.repeat(start, size)
            at += np.arange(total[-1], dtype=np.int32)
            yield row, np.diff(total[np.searchsorted(cuts, bounds)]).astype(np.int64), ids[at]
