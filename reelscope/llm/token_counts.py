"""Token counts of whole texts under a public tokenizer file."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts are encoded in chunks of so many characters; the first overlap tried.
CHUNK = 1 << 16
OVERLAP = 256

# Texts handled together, and word lengths remembered by a task at most.
TEXTS = 256
REMEMBERED = 500_000


class TokenCounter:
    """Counts the tokens that a tokenizer file gives for a text, without added special tokens.

    ``.json`` files are read by ``tokenizers``, ``.model`` files by ``sentencepiece``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core.
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            self.pieces, self.tokenizer = SentencePieceProcessor(model_file=path), None
        else:
            from tokenizers import Tokenizer
            self.pieces, self.tokenizer = None, Tokenizer.from_file(path)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        # A tokenizer that drops white space never looks past it, so words can be counted one by one.
        self.drops_space = self.tokenizer is not None and self.lengths([" \t\n\v\f\r "]) == [0]
        self.known: dict[bytes, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        if self.pieces:
            return [len(ids) for ids in self.pieces.encode(texts, num_threads=1)]
        return [len(encoding) for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spans(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of the tokens of ``text`` and the positions of their first characters."""
        if self.pieces:
            found = self.pieces.encode(text, return_type="proto").pieces
            character = np.cumsum(np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80) - 1
            return [piece.id for piece in found], character[[piece.begin for piece in found]].tolist()
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, [first for first, _ in encoding.offsets]

    def count(self, texts: list[str]) -> list[int]:
        long = {i: self.count_long(text) for i, text in enumerate(texts) if len(text) > CHUNK}
        short = ["" if i in long else text for i, text in enumerate(texts)]
        counts = self.count_by_word(short) if self.drops_space else self.lengths(short)
        return [long.get(i, n) for i, n in enumerate(counts)]

    def count_by_word(self, texts: list[str]) -> list[int]:
        known = self.known
        words = [text.encode().split() for text in texts]
        new = list({word for text in words for word in text if word not in known})
        counted = dict(zip(new, self.lengths([word.decode() for word in new])))
        if len(known) < REMEMBERED:
            known.update(counted)
        return [sum(known[word] if word in known else counted[word] for word in text) for text in words]

    def count_long(self, text: str) -> int:
        """Encode overlapping chunks and splice them where both agree.

        Each chunk is cut at a stable boundary found in its overlap with the
        next one.  If there is none, the overlap doubles, up to the whole rest.
        """
        total, start, counted = 0, 0, 0  # ``counted``: tokens of the current chunk that the last one had.
        left = self.spans(text[:CHUNK + OVERLAP])
        while start + CHUNK + OVERLAP < len(text):
            overlap, following = OVERLAP, start + CHUNK
            right = self.spans(text[following:following + CHUNK + OVERLAP])
            while (cut := splice(text, start, left, following, right, following + overlap)) is None:
                overlap *= 2
                left = self.spans(text[start:following + overlap])
                if following + overlap >= len(text):
                    return total + len(left[0]) - counted
                right = self.spans(text[following:following + CHUNK + overlap])
            total += cut[0] - counted
            start, counted = following, cut[1]
            left = right if overlap == OVERLAP else self.spans(text[start:start + CHUNK + OVERLAP])
        return total + len(left[0]) - counted


def splice(text: str, left_start: int, left: tuple, right_start: int, right: tuple, end: int) -> tuple[int, int] | None:
    """Where two encodings of overlapping chunks join: the number of tokens of each before the joint.

    The joint is a single space between two other characters.  No public tokenizer merges
    across it, so what comes before cannot change the tokens after it.  As
    proof, both encodings must give the same tokens up to the next such space.
    """
    spaces = [i for i in range(right_start + 1, end - 1) if text[i] == " " and not (text[i - 1].isspace() or text[i + 1].isspace())]
    for joint, proof in zip(spaces, spaces[1:]):
        (a, b), (c, d) = (
            [bisect_left(starts, at - start) for at in (joint, proof)]
            for start, (_, starts) in ((left_start, left), (right_start, right)))
        if a < b and left[0][a:b] == right[0][c:d]:
            return a, c
    return None


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer`` is a file that every executor can open.  Null texts count as
    empty and have no tokens.  Rows are independent: repeated rows give
    repeated results, and other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([n for i in range(0, len(texts), TEXTS) for n in counter.count(texts[i:i + TEXTS])], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
