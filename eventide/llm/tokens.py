"""Token ids of whole texts, looked up word by word.

For vocabularies whose tokens never span white space and whose texts are lower-cased
first: a text's ids are then those of its words in a row, and words repeat.
"""

from __future__ import annotations

import os
import re
import string
import struct

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 300_000  # words whose ids a worker keeps, about 70 MB
_NOT_LATIN = re.compile(r"[^\x00-\u024F]")


class TokenIds(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    As a dictionary it holds the ids of words; those not met lately are forgotten.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = _Letters(self.tokenizer)
        self.before: dict[str, bytes] = {}

    def text(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space
            return self._encode(text)
        if not _NOT_LATIN.search(text):  # elsewhere, lower case may depend on the neighbouring letters
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self._word(word)
        if len(self) >= REMEMBERED // 2:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if low.isalpha() and not _NOT_LATIN.search(low):
            # Latin letters need no further normalizing, so the model can take them at once
            ids = [t.id for t in self.model.tokenize(low.translate(self.letters))]
            return struct.pack(f"<{len(ids)}I", *ids)
        stem = word.rstrip(string.punctuation)
        if stem.isalpha() and len(stem) < len(word):
            return self[stem] + self[word[len(stem):]]  # marks after letters are tokenized apart
        return self._encode(word)


class _Letters(dict):
    """How the tokenizer spells each letter to its model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.split.pre_tokenize_str(chr(code))[0][0]
        return self[code]


_KEPT: dict[int, TokenIds] = {}


def worker_ids(vocabulary: str) -> TokenIds:
    """The worker's own encoder, kept between tasks."""
    key = hash(vocabulary)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = TokenIds(vocabulary)
    return _KEPT[key]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
