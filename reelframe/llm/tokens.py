"""Token ids of many texts with a word-level tokenizer, by remembering the ids of words.

A tokenizer that drops white space and never merges across it gives a text the
ids of its blank-separated words, one after the other.  Words repeat, so each
worker encodes a word once and looks it up from then on.  The memory is
bounded: it is emptied when it holds ``MAX_WORDS`` words.

Texts are composed (NFC) and lower-cased as a whole, and a full stop or comma
behind a word is set apart, since it is a token of its own.  That spares the
tokenizer's slower normalisation and leaves far fewer different words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

MAX_WORDS = 600_000
CHARS_AT_ONCE = 4_000_000

_STOP = re.compile(r"[.,](?<=[^\W_][.,])(?=[ \n])")

#: The character that stands for each byte in the vocabulary: itself if it is visible, else one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}


def normal(text: str) -> str:
    """``text`` composed and lower-cased character by character."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    # As a whole, a capital sigma would become a final one at the end of a word.
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str) -> None:
        self._whole, self._tokenizer = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._tokenizer.normalizer = normalizers.Sequence([])
        self._model = self._tokenizer.model
        self._bytes = [n.to_bytes(4, "little") for n in range(self._tokenizer.get_vocab_size())]
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, four bytes each.

        New words are encoded for about ``CHARS_AT_ONCE`` characters of text
        together, since each call of the tokenizer has a cost of its own.
        """
        part: list[list[str]] = []
        chars = 0
        for text in texts:
            if "<|" in text:
                # Special tokens count before letters are lower-cased, so such a text is left to the tokenizer as a whole.
                yield from self._look_up(part)
                part, chars = [], 0
                yield np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                continue
            part.append(_STOP.sub(r" \g<0>", normal(text)).replace("\n", " ").split(" "))
            chars += len(text)
            if chars > CHARS_AT_ONCE:
                yield from self._look_up(part)
                part, chars = [], 0
        yield from self._look_up(part)

    def _look_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self._ids) > MAX_WORDS:
            self._ids = {}
        self._learn(set().union(*texts) - self._ids.keys())
        known = self._ids.__getitem__
        for words in texts:
            yield b"".join(map(known, words))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; those of letters alone need no splitting and go straight to the model."""
        ids, tokenize, rest = self._bytes, self._model.tokenize, []
        for word in words:
            if not word.isalpha():
                rest.append(word)
                continue
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
            self._ids[word] = b"".join([ids[token.id] for token in tokenize(spelled)])
        for word, encoding in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._ids[word] = np.array(encoding.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokenizer of this worker for a vocabulary file."""
    return WordTokenizer(path)
