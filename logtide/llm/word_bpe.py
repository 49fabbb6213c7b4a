"""The rules of a word-level BPE vocabulary file: specials, normalization, pre-tokens, symbols, merges.

A text goes through four steps.  Special strings are cut out.  The rest is
normalized (NFC, lower case), split into pre-tokens that never span white space,
and written as byte symbols, the last of which carries the word-end mark.
ASCII white space separates *chunks*: no rule looks across it, so a chunk always
gives the same tokens, and each distinct chunk needs encoding only once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

WORD_END = "</w>"

#: Below this letter (the Latin blocks), every Unicode version classifies characters alike.
_LATIN_END = "\u0250"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordVocabulary:
    """One vocabulary file, read once per Python process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.specials.items()}
        self.letters = dict(enumerate(byte_letters()))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._word = regex.compile(split)
        rules = Tokenizer.from_file(path)
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def pieces(self, chunk: str) -> list[tuple[str, int | None]]:
        """(pre-token in byte letters, None) or (special string, its id), in order."""
        if chunk.isascii() and chunk.isalpha():
            return [(chunk.lower(), None)]
        parts = self._special.split(chunk) if self._special and "<" in chunk else [chunk]
        out: list[tuple[str, int | None]] = []
        for part in parts:
            if part in self.specials:
                out.append((part, self.specials[part]))
            elif part and max(part) < _LATIN_END:
                text = part if part.isascii() else unicodedata.normalize("NFC", part)
                words = self._word.findall(text.lower())
                out += [(word.encode().decode("latin-1").translate(self.letters), None) for word in words]
            elif part:
                out.extend((word, None) for word, _ in self._split(self._normalize(part)))
        return out


class RecentCache:
    """A dict of bounded size that keeps what was used lately: two generations, the older one dropped whole."""

    def __init__(self, limit: int):
        self._limit, self._new, self._old = limit // 2, {}, {}

    def get(self, key):
        found = self._new.get(key)
        if found is None and (found := self._old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self._new) >= self._limit:
            self._old, self._new = self._new, {}
        self._new[key] = value


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(distinct chunks, index of each chunk in them, chunk offsets per text)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return coded.dictionary, coded.indices, lengths
