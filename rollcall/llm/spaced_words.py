"""Token ids of byte-level vocabularies, each distinct word encoded once.

Such a vocabulary starts a new part at every space in front of a sign that
is not white space, and between a letter and most signs. Texts are cut there,
as bytes, so nothing else in them needs to be understood, and each distinct
piece is encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Latin letters, perhaps behind a space: such a piece is never parted.
PLAIN = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
#: Distinct words kept with their ids, about 100 bytes each.
KNOWN_WORDS = 500_000


class SpacedWords:
    """Encodes texts by a tokenizers file, without special tokens.

    Vocabularies that part texts in other ways get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        given = json.loads(self.tokenizer.to_str())
        first = given["pre_tokenizer"] or {}
        added = [t["content"] for t in given["added_tokens"]]
        byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
        self.by_word = bool(byte_level) and given["normalizer"] is None and not any(" " in t for t in added)
        # First bytes of signs that are surely no white space. White space is
        # also found behind C2, E1, E2 and E3. Added tokens cut a text first.
        self.opens = np.zeros(256, bool)
        for low, high in ((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4)):
            self.opens[low : high + 1] = True
        self.letter, self.sign = np.zeros(256, bool), np.zeros(256, bool)
        self.letter[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
        self.sign[[*b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True
        self.accented = np.zeros(256, bool)
        self.accented[[n for n in range(0x80, 0xC0) if n not in (0x97, 0xB7)]] = True
        for token in added:
            self.opens[token.encode()[0]] = False
            self.sign[[*token.encode()]] = False
        # How the model sees the characters of plain pieces.
        whole = ByteLevel(add_prefix_space=False, use_regex=False)
        self.seen_as = {n: whole.pre_tokenize_str(chr(n))[0][0] for n in range(0x20, 0x250) if n == 0x20 or PLAIN.fullmatch(chr(n))}
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.start = array("I"), array("q", [0])

    def _learn(self, new: list[bytes]) -> None:
        more, tokenize = [], self.tokenizer.model.tokenize
        for word in new:
            text = word.decode()
            if PLAIN.fullmatch(text):
                self._keep(word, [t.id for t in tokenize(text.translate(self.seen_as))])
            else:
                more.append(word)
        for word, coded in zip(more, self.tokenizer.encode_batch_fast([w.decode() for w in more], add_special_tokens=False), strict=True):
            self._keep(word, coded.ids)

    def _keep(self, word: bytes, ids: list[int]) -> None:
        self.known[word] = len(self.start) - 1
        self.ids.extend(ids)
        self.start.append(len(self.ids))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of UTF-8 texts, and how many each text has."""
        if not self.by_word:
            coded = [x.ids for x in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
            return np.array([i for x in coded for i in x], np.uint32), np.array([len(x) for x in coded], np.int64)
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not data:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        raw = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(raw) + 1, bool)
        cut[:-2] = (raw[:-1] == 0x20) & self.opens[raw[1:]]
        letter, sign, line = self.letter[raw], self.sign[raw], raw == 0x0A
        cut[1:-1] |= sign[:-1] & letter[1:]
        # Also behind accented Latin letters (C3 and another byte).
        letter[1:] |= (raw[:-1] == 0xC3) & self.accented[raw[1:]]
        cut[1:-1] |= (letter[:-1] & sign[1:]) | ((letter | sign)[:-1] & line[1:])
        # A single line break stands alone before a letter.
        cut[2:-1] |= (letter | sign)[:-2] & line[1:-1] & self.opens[raw[2:]]
        cut[0] = cut[ends] = True
        places = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.clear()
        self._learn([w for w in distinct if w not in self.known])
        start, number = np.frombuffer(self.start, np.int64), np.array([self.known[w] for w in distinct], np.int64)
        word = words.indices.to_numpy()
        count = (start[number + 1] - start[number])[word]
        end = np.concatenate([[0], np.cumsum(count)])
        # Each id's place among the known ids.
        place = np.repeat(start[number][word] - end[:-1], count) + np.arange(end[-1])
        ids = np.frombuffer(self.ids, np.uint32)[place]
        return ids, np.diff(end[np.searchsorted(places, ends)], prepend=0)


@cache
def words_of(path: str) -> SpacedWords:
    return SpacedWords(path)
