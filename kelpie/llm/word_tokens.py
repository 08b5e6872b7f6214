"""Token ids of texts under a word-level BPE vocabulary with word ends."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from kelpie.llm.text import ragged

WORD_END = "</w>"
# The word pattern of the vocabulary file: what becomes one unit before merging.
UNIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters that normalization leaves alone but for lower case.
PLAIN = re.compile(r"[!-~\u00a1-\u00ff]+")


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable bytes as themselves, the others from U+0100 on in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes each distinct word of a batch once.

    Merging never crosses white space, so a text's ids are those of its words
    in order.  Words of Latin letters, digits and signs take a fast merge
    routine over the same vocabulary, with a zero byte as word end; all other
    words go through the vocabulary file's own tokenizer.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        of = byte_of_symbol()
        ranks = {bytes([0]): len(spec["model"]["vocab"])}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix(WORD_END)
                ranks.setdefault(bytes(of[c] for c in stem) + b"\0" * (stem != token), i)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode_words(self, words: list[str]) -> list[list[int]]:
        encode, mark, plain = self.fast.encode_ordinary, UNIT.sub, PLAIN.fullmatch
        ids = [encode(mark("\\g<0>\0", w.lower())) if plain(w) else None for w in words]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.full.encode_batch([words[i] for i in rest], add_special_tokens=False)):
            ids[i] = e.ids
        return ids

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text (null: 0)."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        per_word = self.encode_words(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, per_word), np.int64, len(per_word))
        flat = np.fromiter((i for ids in per_word for i in ids), np.int32, int(sizes.sum()))
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        ids = flat[ragged((np.cumsum(sizes) - sizes)[index], lengths)]
        words = np.cumsum(pc.list_value_length(split).to_numpy())
        totals = np.concatenate([[0], np.cumsum(lengths)])[words]
        return ids, np.diff(totals, prepend=0)
