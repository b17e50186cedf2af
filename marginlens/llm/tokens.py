"""Encoding texts with a tokenizer file, remembering words already encoded."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words remembered by one worker process (about 200 bytes each); beyond it all are forgotten.
MEMORY_WORDS = 1_500_000
PROBE = "The 2 cafés' OWNER said: \"it's Über-naïve, isn't it?\"\n\tA_b... x1, y z é ."


def packed(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class TextEncoder:
    """Token ids of texts, packed, for one tokenizer file.

    Most tokenizers need the whole text. With ``word_wise`` the text is split at
    ASCII white space and each distinct word is encoded once, which is much faster.
    That gives the same ids for tokenizers that drop white space and lower-case
    letters; the constructor tries it on a sample and refuses others.
    """

    def __init__(self, path: str, word_wise: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.whole = Tokenizer.from_file(path)
        self.word_wise = word_wise
        self.known: dict[bytes, bytes] = {}
        if word_wise:
            # The same vocabulary without text normalisation, for words in normal form already.
            self.plain = Tokenizer(self.whole.model)
            self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            if self([PROBE])[0] != packed(self.whole.encode(PROBE, add_special_tokens=False).ids):
                raise ValueError(f"{path} can't be used word by word; pass word_wise=False")

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; none for null and empty ones."""
        if not self.word_wise:
            found = self.whole.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
            return [packed(e.ids) for e in found]
        if len(self.known) > MEMORY_WORDS:
            self.known = {}
        out = []
        for text in texts:
            words = (text or "").encode("utf-8").split()
            ids = list(map(self.known.get, words))
            if None in ids:
                self._learn({w for w, i in zip(words, ids) if i is None})
                ids = map(self.known.__getitem__, words)
            out.append(b"".join(ids))
        return out

    def _learn(self, words: set[bytes]) -> None:
        """Encode words: a plain lower-case stem and the stops after it apart, others whole."""
        stems: dict[bytes, tuple[bytes, bytes]] = {}
        plain, whole = set(), set()
        for word in words:
            body = word.rstrip(b".,")
            stem = body.decode("utf-8").lower()
            # Letters up to U+024F have one composed form and one lower-case letter.
            if stem.isalpha() and max(stem) < "ɐ":
                stems[word] = key, stops = stem.encode("utf-8"), word[len(body):]
                if key not in self.known:
                    plain.add(key)
                if stops and stops not in self.known:
                    whole.add(stops)
            else:
                whole.add(word)
        for keys, tokenizer in ((list(plain), self.plain), (list(whole), self.whole)):
            found = tokenizer.encode_batch_fast([k.decode("utf-8") for k in keys], add_special_tokens=False)
            self.known.update((k, packed(e.ids)) for k, e in zip(keys, found))
        for word, (key, stops) in stems.items():
            self.known[word] = self.known[key] + (self.known[stops] if stops else b"")


@lru_cache(maxsize=1)
def shared_encoder(path: str, word_wise: bool) -> TextEncoder:
    """The encoder of this worker process, so that tasks profit from the words of earlier ones."""
    return TextEncoder(path, word_wise)
