"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import filterfalse

import numpy as np

#: White space beside space and line feed, and runs of white space.
_UNUSUAL = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_RUNS = ("  ", " \n", "\n ", "\n\n")
_MOST_KEPT = 1_600_000
_JOINED = 200


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word once.

    No token of the supported tokenizers spans a word's end and the white
    space after it, so a text's ids are those of its words in turn. Words
    repeat so much that looking them up replaces most of the merging. Texts
    with unusual white space, where runs could join, go to the tokenizer whole,
    and so do texts that may hold the string of a special token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = (token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        self._unusual = (*_UNUSUAL, *_RUNS, *sorted({x[:2] for x in special}))
        self._known: dict[str, bytes] = {}
        #: By id, the bytes of text that a token stands for.
        self._bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._bytes[i] = len(token.removesuffix("</w>"))
        self._keeps_space = int(self._bytes[self._tokenizer.encode(" a", add_special_tokens=False).ids].sum()) - 1

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words without the space before them; a line's first word keeps its
        line feed, the text's first is marked by a carriage return."""
        return ("\r" + text).replace("\n", " \n").split(" ")

    def _learn(self, words: set[str]) -> None:
        known, inner = self._known, []
        for word in words:
            if word[:1] == "\r":
                known[word] = self._whole(word[1:])
            elif word in ("", "\n"):  # white space at the text's end
                known[word] = self._whole(word or " ")
            else:
                inner.append(word)
        groups = [inner[i : i + _JOINED] for i in range(0, len(inner), _JOINED)]
        texts = ["".join([x if x[0] == "\n" else " " + x for x in group]) for group in groups]
        for group, text, found in zip(groups, texts, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.cumsum(self._bytes[ids]), self._word_ends(text), side="right") * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist()):
                known[word] = data[start:end]
                start = end

    def _word_ends(self, text: str) -> np.ndarray:
        """How many bytes the tokens have covered at each word's end."""
        normalizer = self._tokenizer.normalizer
        plain = (normalizer.normalize_str(text) if normalizer else text).replace("\n", " ").encode()
        sizes = np.fromiter(map(len, plain.split(b" ")[1:]), np.int64)
        return np.cumsum(sizes + self._keeps_space)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null
        counts as empty."""
        known = self._known
        plain = [
            None if any(x in text for x in self._unusual) else self._words(text)
            for text in (x or "" for x in texts)
        ]
        new: set[str] = set()
        for words in plain:
            if words:
                new.update(filterfalse(known.__contains__, words))
        self._learn(new)
        out = [
            self._whole(text) if words is None else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, plain)
        ]
        if len(known) > _MOST_KEPT:  # the words met first are the frequent ones
            for word in new:
                del known[word]
        return out


@lru_cache(2)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file. Worker processes serve many
    tasks, so later ones know the words of earlier ones."""
    return TextEncoder(path)
