"""Token ids of whole texts, encoded piece by piece behind a bounded cache."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Texts whose lower case and normal form are those of their single letters.
LATIN = regex.compile("[\t-\r -~\xa1-ɏ]*+")


class _ByteLetters(dict):
    """Code point of a letter -> the letters that stand for its UTF-8 bytes, found on demand."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        letters = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        self[code] = letters
        return letters


class _WordIds(dict):
    """Word -> its token ids as bytes, encoded on demand."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class TokenEncoder:
    """Encodes texts with a tokenizer that encodes the matches of a pattern one by one.

    Such a tokenizer gives a text the ids of its matches (words, digits, runs
    of signs) in turn, and no match crosses white space. So each distinct
    word is encoded once and then copied from a cache of at most about
    ``cached`` entries, emptied when full. Texts that spell out a special
    token or hold control separators go through the whole tokenizer.
    """

    def __init__(self, path: str, cached: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        split, to_bytes = settings["pre_tokenizer"]["pretokenizers"]
        if not (split["type"] == "Split" and split["invert"] and to_bytes["type"] == "ByteLevel"):
            raise ValueError("the tokenizer must match its words with one pattern and encode bytes")
        self.find_pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.needs_whole = [*"\x1c\x1d\x1e\x1f", *(token["content"] for token in settings["added_tokens"])]
        self.letters = _ByteLetters(self.tokenizer.pre_tokenizer)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.cached = cached
        self.known = _WordIds(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if not word.isalpha():
            pieces = self.find_pieces(word)
            if pieces != [word]:
                return b"".join(map(self.known.__getitem__, pieces))
        return array("I", [token.id for token in self.model.tokenize(word.translate(self.letters))]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in self.needs_whole):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        latin = text.isascii() or LATIN.fullmatch(text)
        words = (text.lower() if latin else self.normalizer.normalize_str(text)).split()
        if len(self.known) > self.cached:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(tokenizer: str = DEFAULT_TOKENIZER) -> TokenEncoder:
    """This process's encoder for a tokenizer file.

    A relative name is looked up in the folder that the environment variable
    TOKENIZER_DIR names on the machine where the encoder runs.
    """
    return TokenEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
