"""Tokenize many texts by tokenizing each different word once.

The tokenizers used here never join characters across white space, so a text's ids are the ids
of its words in order.  Words are found and numbered with Arrow, only words not seen before are
tokenized, and the ids of all texts are gathered with numpy.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a Python worker, and the longest one that is kept.
REMEMBERED, LONGEST = 450_000, 64


#: Marks that the tokenizers always part from the letters before them, but not from accents that stand alone.
MARKS = ".,!#$%&*|"


def stem_and_marks(word: str) -> tuple[str, str]:
    """A word of letters without the marks at its end, and these; case does not matter to the vocabularies used here."""
    stem = word.rstrip(MARKS)
    if not stem.isalpha():
        return word, ""
    if stem.isascii():
        return stem.lower(), word[len(stem) :]
    # Some letters, such as a capital I with a dot, become a letter and an accent, which then joins the marks.
    whole = unicodedata.normalize("NFC", stem[-1].lower())[-1].isalpha()
    return (stem, word[len(stem) :]) if whole else (word, "")


class TokenCache:
    """Encode arrays of texts with ``encode_words``, a function from words to their ids as bytes."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        split = list(map(stem_and_marks, words))
        needed = {x for pair in split for x in pair}
        new = [x for x in needed if x not in known]
        if len(known) + len(new) > REMEMBERED:
            self.known = known = {x: known[x] for x in needed if x in known}
        known.update(zip(new, self.encode_words(new)))
        ids = [known[stem] + known[marks] for stem, marks in split]
        for x in new:
            if len(x) > LONGEST:
                del known[x]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit ids of all texts, and the n + 1 offsets of the texts in them; null is empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        parts = self.word_ids(words.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(parts), "<u4")
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        start = np.cumsum(size) - size
        which = words.indices.to_numpy()
        per_word = size[which]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        at = np.repeat(start[which] - ends[:-1], per_word) + np.arange(ends[-1])
        word_offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return ids[at], ends[word_offsets]


def default_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_tokenizer(path: str):
    """A tokenizer without truncation or padding, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def library_cache(path: str) -> TokenCache:
    """A cache over the tokenizers library, kept by the worker from task to task."""
    tokenizer = load_tokenizer(path)

    def encode_words(words: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return TokenCache(encode_words)
