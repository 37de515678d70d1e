"""Token ids of whole texts from a ``tokenizers`` vocabulary file.

The vocabulary (a JSON file of a few MB) is read once by the session's own
process and shipped to the tasks as a broadcast variable, so executors need no
copy of the file.

Most of a text is words seen before, and looking up a word's ids is many times
faster than encoding it. Where the vocabulary never joins text across a space
that follows a word, an encoder therefore keeps the ids of words it met.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise

import numpy as np

#: Patterns of pieces none of which goes on from a word over the space behind it.
PIECES_WITHIN_WORDS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
#: Normalizers that change a word alike with and without its neighbours.
WORDWISE_NORMALIZERS = {"NFC", "Lowercase"}
SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
#: Bytes, roughly, that the kept words may take.
KEPT_BYTES = 100_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encodes_words_apart(vocabulary: str) -> bool:
    """Whether a text's ids are those of its parts, cut before each space that
    follows a word. False where that is not known."""
    settings = json.loads(vocabulary)
    normalizer, cutter = settings["normalizer"] or {"type": "Sequence", "normalizers": []}, settings["pre_tokenizer"] or {}
    for step in normalizer.get("normalizers", [normalizer]):
        spaces = step["type"] == "Replace" and (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        if not spaces and step["type"] not in WORDWISE_NORMALIZERS:
            return False
    if not all(token["special"] for token in settings["added_tokens"]):
        return False
    if cutter.get("type") == "Sequence":
        first, *others = cutter["pretokenizers"]
        return (first["type"] == "Split" and first["pattern"].get("Regex") in PIECES_WITHIN_WORDS
                and first["behavior"] == "Removed" and first["invert"]
                and all(other["type"] == "ByteLevel" and not other["add_prefix_space"] for other in others))
    return cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]


class TextEncoder:
    """Encode texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words_apart = encodes_words_apart(vocabulary)
        self._known: dict[str, bytes] = {}  # ids of words with a space before them
        self._kept = 0

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, 4 bytes each; none for null."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text, 4 bytes each; none for null."""
        if not self._words_apart:
            return [self._encode([text])[0] if text else b"" for text in texts]
        split = [SPACE_AFTER_WORD.split(text or "") for text in texts]
        if self._kept > KEPT_BYTES:  # words met first are the most frequent; the rest makes room for others
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._kept //= 2
        new = list({word for _, *words in split for word in words}.difference(self._known))
        found = self._encode([" " + word for word in new])
        self._known.update(zip(new, found))
        self._kept += sum(map(len, new)) + sum(map(len, found)) + 200 * len(new)
        starts = self._encode([first for first, *_ in split])
        return [start + b"".join(map(self._known.__getitem__, words[1:])) for start, words in zip(starts, split)]

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, encoded by itself."""
        lists = [part.ids for part in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(lists), "<u4").tobytes()
        ends = list(accumulate((4 * len(part) for part in lists), initial=0))
        return [ids[start:end] for start, end in pairwise(ends)]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """An encoder that later tasks of the same process use again."""
    return TextEncoder(vocabulary)
