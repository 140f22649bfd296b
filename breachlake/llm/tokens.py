"""Encode text as token ids, packed as little-endian unsigned 32-bit integers."""

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

ID_BYTES = 4

# Capacity of the word cache; uses about 90 MB per Python worker.
REMEMBERED_WORDS = 600_000

_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,:;!?#$%&*)]*)")
_PROBE_TEXT = f" It's 10.5 km,\tÉmile said  (twice)! Naïve?!\n{_LETTERS}. {' '.join(_LETTERS)}".encode()


class TextEncoder:
    """Encoder for a ``tokenizers`` definition, without special tokens, truncation or padding.

    Uses a per-word cache if it gives the same ids as the tokenizer on a probe text. Otherwise each
    text is encoded in a single call.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = None
        if self._tokenizer.normalizer and self._tokenizer.pre_tokenizer:
            cache = _WordIdCache(self._tokenizer)
            if cache.encode(_PROBE_TEXT) == _encode_uncached(
                self._tokenizer, _PROBE_TEXT
            ):
                self._words = cache

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids for UTF-8 ``text``."""
        if self._words is None:
            return _encode_uncached(self._tokenizer, text)
        return self._words.encode(text)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


class _WordIdCache(dict[bytes, bytes]):
    """Per-word token id cache, for tokenizers that drop whitespace and split on punctuation.

    Normalization and pre-tokenization dominate encoding time. A word of Latin letters needs no
    splitting and can be normalized per character, so it is passed directly to the tokenizer model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {}
        for letter in _LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(letter)] = "".join(part for part, _ in parts)

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            # Evict the newest entries down to 75% capacity, as frequent words tend to be seen first.
            for _ in range(len(self) - REMEMBERED_WORDS * 3 // 4):
                self.popitem()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if match is None:
            ids = _encode_uncached(self._tokenizer, word)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        self[word] = ids
        return ids


def _encode_uncached(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
