"""Token ids of texts by a byte-level BPE.

The vocabulary's pattern looks ahead at white space: of several spaces
before a word, the last one goes with the word. Patterns that look ahead
are slow, so a text is cut there first, and a plain pattern splits the rest
into the same words.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import tiktoken

#: How the vocabulary's tokenizer splits a text before merging bytes, where white space never meets white space and then a word.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's only special string and its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
#: White space as in ``PATTERN``; Python's own has a few characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_LAST = re.compile(f"[{_SPACE}](?=[{_SPACE}][^{_SPACE}])")


class TextTokens:
    """The ids of texts as little-endian 32-bit numbers."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # Without a special string the library would stop at each character to look for one.
        self.coding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID})
        self.special = struct.pack("<I", SPECIAL_ID)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; a special string inside it is one id."""
        if SPECIAL in text:
            return self.special.join(map(self.encode, text.split(SPECIAL)))
        cuts = [0, *(found.end() for found in _BEFORE_LAST.finditer(text)), len(text)]
        return b"".join([self.coding.encode_to_numpy(text[a:b], disallowed_special=()).tobytes() for a, b in zip(cuts, cuts[1:])])


@lru_cache(2)
def text_tokens(folder: str) -> TextTokens:
    """The tokenizer of a folder, loaded once in each process."""
    return TextTokens(folder)
