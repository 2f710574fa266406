"""Token ids of whole texts, with a tokenizer file and a cache of words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept before the cache starts afresh, some 200 bytes each.
CACHED_WORDS = 700_000
_PUNCTUATION = ".,;:!?*#$%&|"
#: Characters that Python takes for white space and tokenizers do not.
_ODD_SPACE = "\x1c\x1d\x1e\x1f"
#: Characters of text whose new words are encoded together.
LEARNED_TEXT = 2_000_000


class WordTokenizer:
    """Encodes texts word by word, which pays as most words return.

    Right for tokenizers that drop white space and never join characters across
    it, which is tried out first; for others, texts are encoded whole, and so are
    texts with the string of a special token, which becomes that token."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added_tokens = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.words: dict[str, bytes] = {}
        # Tokenizers that mark the end of a word let many words be encoded as one text and told apart.
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        probe = "Some  words, it's\nÉté 12 ... a.b"
        self.by_word = self._whole(probe) == b"".join(map(self._whole, probe.split())) and self._whole("A") == self._whole("a")

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.width).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as unsigned integers of ``width``; none for a missing text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. The new words of many texts are encoded together, which takes far less time than text by text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._words(text) if text else [])
            size += len(text or "")
            if size >= LEARNED_TEXT:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _words(self, text: str) -> list[str] | bytes:
        """The words of a text, or its ids if it has to be encoded whole."""
        if not self.by_word or any(c in text for c in _ODD_SPACE) or not (
                text.isascii() or unicodedata.is_normalized("NFC", text) and "Σ" not in text):
            return self._whole(text)
        lowered = text.lower()
        return self._whole(text) if any(t in lowered for t in self.added_tokens) else lowered.split()

    def _joined(self, texts: list[list[str] | bytes]) -> Iterator[bytes]:
        if len(self.words) >= CACHED_WORDS:
            self.words = {}
        known, new = self.words, set()
        for words in texts:
            if isinstance(words, list):
                new.update(words)
        self._learn(new.difference(known))
        for words in texts:
            yield b"".join([known[w] for w in words]) if isinstance(words, list) else words

    def _learn(self, new: set[str]) -> None:
        """Encode new words; closing punctuation after a letter or digit is a piece of its own."""
        known, parts, ended = self.words, set(), []
        for word in new:
            core = word if word[-1] not in _PUNCTUATION else word.rstrip(_PUNCTUATION)
            if core is word or not core or not core[-1].isalnum():
                parts.add(word)
            else:
                end = word[len(core):]
                parts.add(core)
                parts.add(end)
                ended.append((word, core, end))
        parts.difference_update(known)
        self._learn_together([p for p in parts if p.isalpha()])
        rest = [p for p in parts if p not in known]
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[part] = self._pack(found.ids)
        for word, core, end in ended:
            known[word] = known[core] + known[end]

    def _learn_together(self, words: list[str]) -> None:
        """Encode words of letters as one text, if each gives exactly one end of a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.width)
        ends = (np.flatnonzero(self.word_end[ids]) + 1) * ids.itemsize
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self.words[word] = data[start:end]
                start = end


@lru_cache(2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordTokenizer(path)
