"""Token counts of whole documents of any length with a SentencePiece model.

Encoding a text at once takes memory and time that grow faster than the text.  A
huge document is therefore encoded in overlapping chunks, with the place of every
token, and the chunks are joined where they resynchronise.

**Why a joint is exact.**  Pieces are merged in a fixed order of preference, so a
sequence of tokens is the encoding of its text exactly if every two neighbours
are: the first merge across a border would also happen in the text of the two
tokens alone.  Where both chunks have the same token at the same place, the
tokens of the first chunk before it, followed by those of the second from it on,
have only neighbours that one of the chunks has too.  Without a common token, the
overlap is widened and the second chunk encoded again.

A task's time grows with the bytes it reads, whether they are one document or
many, so a huge document needs no other treatment.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import text_blocks

#: Characters of a chunk and of the overlap tried first.
CHUNK, OVERLAP = 10_000, 100

#: Characters of words whose counts a Python process remembers.
REMEMBERED = 10_000_000

#: Spaces with the word behind them.  The model writes a space as the second character here.
_WORDS = re.compile("[ ▁]*[^ ▁]+|[ ▁]+")


class TokenCounter:
    """Counts tokens as the model's own library does, without begin, end or other added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.IdToPiece(i) for i in range(self.model.GetPieceSize())]
        if self.model.Normalize("\ufb01  X ") != "▁\ufb01▁▁X▁":
            raise ValueError("the model rewrites texts, so its tokens have no exact place in them")
        #: Characters of each token.  One outside the vocabulary has a token for each of its bytes; the first counts.
        self.widths = np.array([not 0x80 <= int(p[3:5], 16) < 0xC0 if self.model.IsByte(i) else len(p) for i, p in enumerate(pieces)])
        #: Whether spaces only ever begin a token, so that words are independent.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, int] = {}
        self.size = 0

    def encode(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens of a part of ``text``, and where each one starts."""
        ids = self.model.Encode(text[begin:end], return_type="numpy")
        widths = self.widths[ids]
        # The model puts a space before every text.
        return ids, begin - 1 + np.cumsum(widths) - widths

    def common(self, held, new) -> tuple[int, int] | None:
        """Where both encodings have the same token at the same place, as indexes into the two."""
        low, high = np.searchsorted(held[1], new[1][1]), np.searchsorted(new[1], held[1][-1], "right")
        places = {(start, i): n for n, (start, i) in enumerate(zip(held[1][low:].tolist(), held[0][low:].tolist()), low) if self.widths[i]}
        # The first token of the new part may hold the space that the text does not have there.
        found = enumerate(zip(new[1][1:high].tolist(), new[0][1:high].tolist()), 1)
        return next(((places[token], n) for n, token in found if token in places), None)

    def count_chunks(self, text: str) -> int:
        """Tokens of a text of any length, from overlapping chunks."""
        total, held = 0, self.encode(text, 0, self.chunk)
        for end in range(self.chunk, len(text), self.chunk):
            width, joint = self.overlap, None
            while not joint:
                begin = end - width
                if begin <= held[1][0]:
                    # No joint behind the last one: take the whole text so far as one chunk.
                    begin, total, joint = 0, 0, (0, 0)
                new = self.encode(text, begin, end + self.chunk)
                joint = joint or self.common(held, new)
                width = 2 * width + 1
            total += joint[0]
            held = new[0][joint[1]:], new[1][joint[1]:]
        return total + len(held[0])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter(self.count_words(short) if self.by_word else map(len, self.model.Encode(short, num_threads=1)))
        return [next(counts) if len(t) <= self.chunk else self.count_chunks(t) for t in texts]

    def count_words(self, texts: list[str]) -> list[int]:
        """Tokens of texts whose words are independent; words that come again are not encoded again."""
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = list(set().union(*words) - self.known.keys())
        # The model adds the first space itself, but not to an empty text.
        self.known.update(zip(new, map(len, self.model.Encode([w[1:] for w in new], num_threads=1))))
        self.known[" "] = self.known["▁"] = len(self.model.Encode("a ")) - len(self.model.Encode("a"))
        self.size += sum(map(len, new))
        return [sum(map(self.known.__getitem__, own)) for own in words]


@cache
def token_counter(model: bytes) -> TokenCounter:
    """One counter for each model and Python process."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """UTF-8 size and token count of every document, and whether it has more than ``limit`` tokens.

    ``model`` is the content of a SentencePiece model file.  The names of control
    tokens inside a text are ordinary text.  A null or empty text has no bytes
    and no tokens.  Repeated rows are counted each time, texts may be of any
    length, a null ``doc_id`` stays null, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        counter = token_counter(shared.value)
        for rows, _, offsets in text_blocks(batches):
            counts = counter.count([t or "" for t in rows.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(offsets[1:] - offsets[:-1]), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
