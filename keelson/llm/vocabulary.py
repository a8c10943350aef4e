"""Byte-level BPE vocabularies read from a ``tokenizers`` JSON file.

The file's merges are ranked in the order of their ids, which is what
``tiktoken`` needs, so the same ids come out several times faster than from
the library that wrote the file.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken

#: How this kind of vocabulary cuts text into words before merging bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")

#: Runs of white space from this length on are encoded as one word, without the
#: pattern: its look-ahead would need more steps than the matcher allows.
LONG_SPACE = 100_000
_SPACE_RUN = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


def default_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of_letters() -> dict[str, int]:
    """Printable bytes stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _parts(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


class Vocabulary:
    """Ids and bytes of a vocabulary's pieces; special tokens keep their text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _bytes_of_letters()
        self.ranks = {bytes(letters[c] for c in piece): i
                      for piece, i in spec["model"]["vocab"].items() if piece not in self.special}
        self.path = path
        self.encoding = self._encoding(WORD_PATTERN, self.special)
        ids = spec["model"]["vocab"]
        #: For each merge, in order of rank: the ids of its two parts and of the whole.
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in map(_parts, spec["model"]["merges"])]

    def _encoding(self, pattern: str, special: dict[str, int]) -> tiktoken.Encoding:
        return tiktoken.Encoding(os.path.basename(self.path), pat_str=pattern,
                                 mergeable_ranks=self.ranks, special_tokens=special)

    @cached_property
    def _one_word(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s:.+)", {})

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text of any length, without added tokens."""
        found, start = [], 0
        for run in _SPACE_RUN.finditer(text) if len(text) >= LONG_SPACE else ():
            # The last white space before a word goes with that word.
            ends = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            stop = run.end() if ends else run.end() - 1
            found.append(self.encoding.encode_to_numpy(text[start:run.start()], allowed_special="all"))
            found.append(self._one_word.encode_to_numpy(text[run.start():stop]))
            start = stop
        last = self.encoding.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*found, last]) if found else last

    def pieces(self) -> list[bytes]:
        """The bytes of every id; ids that no piece has are empty."""
        by_id = {i: piece for piece, i in self.ranks.items()}
        by_id |= {i: text.encode() for text, i in self.special.items()}
        return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read once in each Python worker."""
    return Vocabulary(path)
