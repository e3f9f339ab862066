"""Token ids of texts by a byte-pair vocabulary with word ends, one distinct word at a time.

The vocabulary's file is that of the ``tokenizers`` library. Its rules never join text across
white space, so a text's ids are those of its words in a row, and a word's ids are kept once
computed. Plain words of Latin letters, digits and punctuation take a short cut that merges
by rank in ``tiktoken``; all others go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from array import array

KEPT_WORDS = 600_000
END_OF_WORD = "</w>"
# A byte that never occurs in UTF-8 marks the end of a word for the merges.
END_BYTE = b"\xff"

# Runs that the vocabulary's split pattern makes of plain words. Words with an apostrophe
# (contractions) or "<" (names of special tokens) are not plain.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
_PLAIN = re.compile(r"[a-zß-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]+")


def bytes_of_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, inverted:
    printable bytes stand for themselves, the others for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + place): b for place, b in enumerate(others)}


class WordTokens(dict):
    """Maps a word (UTF-8 bytes) to its ids, four bytes each in the machine's order."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, special = bytes_of_letters(), set(self.whole.get_added_tokens_decoder())
        ranks = {}
        for token, number in vocabulary.items():
            if number not in special:
                core = token.removesuffix(END_OF_WORD) or token
                ranks[bytes(letters[x] for x in core) + (END_BYTE if core != token else b"")] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = array("I", self.merges(part.encode() + END_BYTE)).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
            self.parts.clear()
        text = word.decode()
        lower = text.lower()
        if _PLAIN.fullmatch(lower):
            ids = b"".join(map(self._part, _PARTS.findall(lower)))
        else:
            ids = array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, four bytes each in the machine's order."""
        return b"".join([self[word] for word in text.split()])
