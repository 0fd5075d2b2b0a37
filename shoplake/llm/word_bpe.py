"""Fast encoder for BPE vocabularies with word ends (lower case, white space dropped).

White space never joins two tokens, so the ids of a text are those of its
white-space separated words in a row. Each distinct word of a block of texts is
encoded once and its ids are put wherever the word stands. The merges run in
tiktoken, which knows no word ends; a zero byte after every piece stands for them.
"""

import json
import re
import unicodedata
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from shoplake.llm.words import byte_set, gather, span_hashes, word_spans

_WORD_BYTES = ~byte_set(b" \n\r\t")
#: Pieces of words, as the vocabulary's own pre-tokenizer takes them; a line break ends each word.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+|\n")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable bytes as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes blocks of texts to unsigned 16-bit ids. Special tokens are not added; those that a text spells out are kept."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, self._special = stored["model"]["vocab"], [t["content"] for t in stored["added_tokens"]]
        letters, ranks = _byte_letters(), {}
        for token, rank in vocabulary.items():
            body = token.removesuffix("</w>")
            if not token.startswith("<|"):
                ranks[bytes(letters[c] for c in body) + b"\0" * (body != token)] = rank
        ranks[b"\0"] = max(vocabulary.values()) + 1  # merged into its piece, so never left in a result
        self._line_end = ranks[b"\n\0"]
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._path = path

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and how many each has. No word may hold a zero byte."""
        text = "\n".join(words) + "\n"
        if text.isascii():
            pieces = _ASCII_PIECES.findall(text.lower())
        else:
            pieces = _PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        ids = np.array(self._bpe.encode_ordinary("\0".join(pieces) + "\0"), dtype=np.uint16)
        ends = ids == self._line_end
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _encode_odd(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that hold a zero byte or a special token."""
        found = [np.array(e.ids, dtype=np.uint16) for e in self._library.encode_batch(words, add_special_tokens=False)]
        return np.concatenate(found), np.array([len(f) for f in found])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts (UTF-8 bytes and offsets), and the len+1 bounds of each text's ids."""
        start, end = word_spans(data, offsets, _WORD_BYTES)
        if not len(start):
            return np.zeros(0, dtype=np.uint16), np.zeros(len(offsets), dtype=np.int64)
        _, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
        odd = ["\0", *self._special]
        kinds = np.array([2 if any(o in w for o in odd) else 0 if w.isascii() else 1 for w in words])
        ids, sizes = [], np.zeros(len(words), dtype=np.int64)
        for kind, encode in enumerate((self._encode_words, self._encode_words, self._encode_odd)):
            own = np.flatnonzero(kinds == kind)
            if len(own):
                found, sizes[own] = encode([words[i] for i in own.tolist()])
                ids.append(found)
        order = np.argsort(kinds, kind="stable")
        at = np.zeros(len(words), dtype=np.int64)
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        ids = np.concatenate(ids)
        bounds = np.concatenate([[0], np.cumsum(sizes[which])])[np.searchsorted(start, offsets)]
        return gather(ids, at[which], sizes[which]), bounds
