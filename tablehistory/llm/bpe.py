"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  It is found among the
vocabulary's tokens that end there: the one that is compatible with the last token of the prefix
before it, meaning that merging the two tokens' characters by the merge rules gives back those two
tokens.  With the last token of every prefix stored, following them back from the end
gives the ids.  This takes one pass over the word instead of a search for the best merge after
each merge.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablehistory.llm.texts import with_text_columns
from tablehistory.llm.token_cache import TokenCache, default_vocabulary, load_tokenizer

#: A word's last character is moved by this much, as it is a symbol of its own where a suffix marks word ends.
LAST = 0x10000


class PairEncoder:
    """Encodes pieces of text, as the tokenizer's own pre-tokenizer cuts them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.tokenizer = load_tokenizer(path)
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ranks: dict[tuple[int, int], int] = {}
        made_of: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            made_of.setdefault(self.ids[left + right], pair)
        self.left_edge, self.right_edge = ({} for _ in range(2))
        self.matches = ahocorasick.Automaton()
        for token, i in sorted(self.ids.items(), key=lambda x: self.ranks.get(made_of.get(x[1]), -1)):
            pair = made_of.get(i)
            whole = (i, math.inf)
            if pair:
                if not all(x in self.left_edge for x in pair) or not self.compatible(*pair, before=self.ranks[pair]):
                    continue  # its characters never merge into this token
                rank = self.ranks[pair]
                self.left_edge[i] = (*self.left_edge[pair[0]][:-1], (pair[0], rank), whole)
                self.right_edge[i] = (*self.right_edge[pair[1]][:-1], (pair[1], rank), whole)
            else:
                self.left_edge[i] = self.right_edge[i] = (whole,)
            symbols = self.symbols(token[: -len(self.suffix)]) if self.suffix and token.endswith(self.suffix) and token != self.suffix else token
            if pair or len(symbols) == 1:
                self.matches.add_word(symbols, (i, len(symbols)))
        self.matches.make_automaton()
        self.pieces: dict[str, tuple[int, ...]] = {}

    def symbols(self, piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + LAST) if self.suffix else piece

    def compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no rule of a rank under ``before`` merges across the border of two neighbouring tokens.

        As merging goes on, the symbols at the border grow: each edge lists them with the rank of
        the merge that ends them.  Of equal ranks, the merge further left comes first.
        """
        ours, theirs = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            a, a_ends = ours[i]
            b, b_ends = theirs[j]
            rank = self.ranks.get((a, b))
            if rank is not None and rank < before and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        text = self.symbols(piece)
        compatible = self.compatible
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, match in self.matches.iter(text):
            end += 1
            if last[end] is None:
                token, length = match
                before = last[end - length]
                if length == end or (before is not None and compatible(before[0], token)):
                    last[end] = match
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return tuple(reversed(ids))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of strings without white space, as bytes."""
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        known = self.pieces
        if len(known) > 200_000:
            known.clear()
        out = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():  # one piece, which nothing changes
                out.append(array("I", self.encode_piece(word)).tobytes())
                continue
            ids: list[int] = []
            for part in self.special_split.split(word) if self.special_split and "<" in word else (word,):
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for piece, _ in split(normalize(part)):
                        found = known.get(piece)
                        if found is None:
                            found = self.encode_piece(piece)
                            if len(piece) <= 64:
                                known[piece] = found
                        ids += found
            out.append(array("I", ids).tobytes())
        return out


@lru_cache(maxsize=1)
def pair_cache(path: str) -> tuple[TokenCache, list[str]]:
    """The encoder with its memory of words, and the tokens by id; kept by the worker from task to task."""
    encoder = PairEncoder(path)
    tokens = [""] * (1 + max([*encoder.ids.values(), *encoder.special.values()]))
    for token, i in (encoder.ids | encoder.special).items():
        tokens[i] = token
    if encoder.tokenizer.decoder is not None:
        raise ValueError(f"{path} has a decoder; only vocabularies whose tokens are joined by spaces are decoded here")
    return TokenCache(encoder.encode_words), tokens


def decode(tokens: list[str], ids: np.ndarray) -> str:
    """The text of ids for a vocabulary without a decoder: its tokens, joined by spaces."""
    return " ".join(map(tokens.__getitem__, ids.tolist()))


def with_token_ids(docs: DataFrame, vocabulary: str, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``ids``, the token ids of each text; a null text has none.

    A column called ``ids`` is replaced, and an empty table gives no rows.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.
    """

    def make():
        cache, _ = pair_cache(vocabulary)

        def compute(texts: pa.Array) -> list:
            ids, offsets = cache.encode(texts)
            return [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids.astype(np.int32)))]

        return compute

    return with_text_columns(docs, text_column, [T.StructField("ids", T.ArrayType(T.IntegerType()))], make, keep_text)


def with_round_trip(docs: DataFrame, vocabulary: str, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``n_tokens`` and digests of each text's ids and of the text decoded from them.

    Columns of these names are replaced, and an empty table gives no rows.  A null text counts as an empty one.
    """

    def make():
        cache, tokens = pair_cache(vocabulary)

        def compute(texts: pa.Array) -> list:
            ids, offsets = cache.encode(texts)
            parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            return [
                np.diff(offsets),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in parts], pa.string()),
                pa.array([hashlib.sha256(decode(tokens, x).encode()).hexdigest() for x in parts], pa.string()),
            ]

        return compute

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return with_text_columns(docs, text_column, fields, make, keep_text)


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip(docs, vocabulary or default_vocabulary(), keep_text=False).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
