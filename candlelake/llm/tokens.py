"""Token ids of texts by a public tokenizer file, each distinct word encoded once."""

import json
import sys
from array import array
from unicodedata import normalize

import regex
import tiktoken
from tokenizers import Tokenizer

from candlelake.llm.text import word_blocks

#: Latin letters and marks below this character have the same case and class in every Unicode version.
PLAIN_BELOW = "ɐ"
#: Memory that Python takes for a remembered word besides its bytes and ids.
ENTRY_BYTES = 200


class WordTokenizer(dict):
    """Maps words to the little-endian ids of their tokens, encoding unseen words on first use.

    For byte-pair tokenizers with word ends that drop white space, so the ids of a text
    are those of its words in turn. Their ids rank the merges, so a faster byte-pair
    encoder given the same vocabulary finds the same tokens for plain words; all other
    words go through the tokenizer itself. Words and their ids are remembered up to
    ``most`` bytes, then forgotten together.
    """

    def __init__(self, path: str, kind: str = "I", special_as_text: bool = False, most: int = 64_000_000):
        super().__init__()
        self.kind, self.most, self.held = kind, most, 0
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {x["content"] for x in spec["added_tokens"]}
        ranks = {_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.merge = tiktoken.Encoding("words", pat_str="", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if max(text) < PLAIN_BELOW and "<|" not in text:
            ids = [i for piece in self.pieces.findall(normalize("NFC", text).lower()) for i in self.merge(piece.encode() + b"\xff")]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = array(self.kind, ids).tobytes()
        self.held += ENTRY_BYTES + len(word) + len(found)
        if self.held > self.most:
            self.clear()
            self.held = 0
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of the whole text, one after another."""
        return b"".join(b"".join(map(self.__getitem__, words)) for words in word_blocks(text))


def _bytes(token: str) -> bytes:
    """A vocabulary entry as bytes, its word end as 0xFF, which no UTF-8 text holds.

    Printable bytes stand for themselves in the vocabulary, the others for the
    characters from U+0100 on.
    """
    ended = token.endswith("</w>") and len(token) > 4
    return bytes(BYTE_OF[c] for c in (token[:-4] if ended else token)) + b"\xff" * ended


_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def word_tokenizer(path: str, kind: str = "I", special_as_text: bool = False) -> WordTokenizer:
    """This process's tokenizer for a file; later tasks of a reused worker find the words it has seen."""
    kept = sys.__dict__.setdefault("_candlelake_tokenizers", {})
    key = (path, kind, special_as_text)
    if key not in kept:
        kept[key] = WordTokenizer(*key)
    return kept[key]
