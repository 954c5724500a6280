"""Byte-pair encoding of whole documents with a bounded-lookahead transducer.

The encoder reads a word's symbols through a buffer of fixed size.  The merge
list's longest token bounds the lookahead: whatever follows, a token border
must fall inside every stretch of that many symbols.  Tokens on which the
encodings up to all those borders agree can no longer change, so they are
emitted and leave the buffer.  Words shorter than the buffer are merged at once.

The decoder is a state machine from ids to text that holds back at most the
bytes of one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import text_blocks

#: White space between words, and the control characters that only str.split() takes for it.
WHITE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Transducer:
    """Encodes and decodes with the merge list of one tokenizer file.

    Supports byte-level BPE files whose words end in a suffix, with NFC,
    white-space and lower-case normalisation.
    """

    def __init__(self, spec: str, buffer: int = 256, remembered: int = 300_000):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.names = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.numbers = {i: str(i) for i in self.names}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.pairs, self.ranks = np.unique(keys, return_index=True)
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + self.suffix] for s in symbols])
        self.plain = {s: b for b, s in enumerate(symbols)}
        splits = [p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]).findall
        controls = sorted(self.special, key=len, reverse=True)
        self.controls = regex.compile("(" + "|".join(map(regex.escape, controls)) + ")") if controls else None
        #: Symbols in the longest token: how far ahead the next token border can lie.
        self.lookahead = max(len(t.removesuffix(self.suffix)) for t in ids)
        self.buffer = max(buffer, 2 * self.lookahead)
        self.remembered = remembered
        self.young: dict[str, str] = {}
        self.old: dict[str, str] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; the number of merges where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], len(self.joined))

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
        """Apply the merges, in rank order, to many symbol sequences at once."""
        none = len(self.joined)
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        rank = np.full(len(symbols), none)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = [(owner[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            over = best == none
            done.append((owner[over], symbols[over]))
            take = (rank == best) & ~over
            if (take[1:] & take[:-1]).any():
                # In a run of overlapping matches, as in "aaaa", every second one counts.
                index = np.arange(len(symbols))
                take &= (index - np.maximum.accumulate(np.where(take, -1, index))) % 2 == 1
            symbols[take] = self.joined[rank[take]]
            stay = ~over
            stay[1:] &= ~take[:-1]
            changed = take.copy()
            changed[:-1] |= take[1:]  # a pair whose right side is new; a merged-away left side leaves anyway
            symbols, owner, rank, changed = symbols[stay], owner[stay], rank[stay], changed[stay]
            changed = np.flatnonzero(changed)
            inner = changed[changed < len(symbols) - 1]
            inner = inner[owner[inner] == owner[inner + 1]]
            rank[changed] = none
            rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        flat = symbols[np.argsort(owner, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(lengths))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Ids for the bytes of one word of any length, emitted once no later byte can change them."""
        held: list[int] = []
        size = self.buffer
        for byte in data:
            held.append(byte)
            if len(held) <= size:
                continue
            # The last byte may still turn out to end the word, so borders lie before it.
            ends = np.arange(len(held) - self.lookahead - 1, len(held))
            symbols = self.inner[np.array(held)]
            paths = self.merge(np.concatenate([symbols[:end] for end in ends]), ends)
            shortest = min(map(len, paths))
            differ = (k for k, ids in enumerate(zip(*paths)) if len(set(ids)) > 1)
            stable = min(next(differ, shortest), shortest - 1)
            if stable > 0:
                yield from paths[0][:stable]
                held = held[sum(len(self.names[i]) for i in paths[0][:stable]):]
                size = self.buffer
            else:
                size *= 2
        if held:
            symbols = np.append(self.inner[np.array(held[:-1], int)], self.final[held[-1]])
            yield from self.merge(symbols, np.array([len(held)]))[0]

    def encode_words(self, words: list[str]) -> list[Iterable[int]]:
        """Ids of each word; those that fit the buffer are merged together, longer ones are streamed."""
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        short = np.flatnonzero(lengths <= self.buffer)
        out: list[Iterable[int]] = [()] * len(words)
        if len(short):
            joined = np.frombuffer(b"".join([data[i] for i in short]), np.uint8)
            symbols = self.inner[joined]
            last = np.cumsum(lengths[short]) - 1
            symbols[last] = self.final[joined[last]]
            merged = self.merge(symbols, lengths[short])
            if len(short) == len(words):
                return merged
            for i, ids in zip(short, merged):
                out[i] = ids
        for i in np.flatnonzero(lengths > self.buffer):
            out[i] = self.stream(data[i])
        return out

    def learn(self, chunks: set[str]) -> None:
        """Make the ids of white-space separated chunks known."""
        if len(self.young) >= self.remembered:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        new = []
        for chunk in chunks:
            if chunk not in young:
                if chunk in old:
                    young[chunk] = old[chunk]
                else:
                    new.append(chunk)
        numbers = self.numbers
        whole = [c for c in new if c.isalpha()]
        for chunk, ids in zip(whole, self.encode_words(whole)):
            young[chunk] = " ".join([numbers[i] for i in ids])
        mixed = [(c, self.words(c)) for c in new if c not in young]
        found = iter(self.encode_words([w for _, own in mixed for w in own]))
        for chunk, own in mixed:
            young[chunk] = " ".join([numbers[i] for _ in own for i in next(found)])

    def normalized(self, text: str) -> list[str]:
        """Chunks of a text without control tokens: composed, lower case, split at white space."""
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        if SEPARATORS.search(text):  # these count as white space for split() only
            return WHITE.split(text)
        return text.split()

    def encode_texts(self, texts: list[str]) -> list[tuple[str, str]]:
        """Ids of each text, and the text decoded from them, both joined by single spaces."""
        parts: list[list[str]] = []
        for text in texts:
            own: list[str] = []
            for piece in self.controls.split(text) if self.controls and "<" in text else [text]:
                own += [piece] if piece in self.special else self.normalized(piece)
            parts.append(own)
        self.learn(set().union(*parts) - self.special.keys())
        self.young.update((t, str(i)) for t, i in self.special.items())
        encoded = [" ".join(filter(None, map(self.young.__getitem__, own))) for own in parts]
        return [(ids, self.decode(map(int, ids.split()))) for ids in encoded]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return [int(i) for i in self.encode_texts([text])[0][0].split()]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' names joined by spaces, as a tokenizer file without a decoder asks for."""
        return " ".join(self.names[i] for i in ids)

    def read_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text for a stream of ids, given out as the bytes of each character complete."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            name = self.names[i]
            if name in self.special:
                yield characters.decode(b"", True) + name
                characters.reset()
                continue
            ends = bool(self.suffix) and name.endswith(self.suffix)
            name = name.removesuffix(self.suffix)
            yield characters.decode(bytes(self.plain[c] for c in name)) + (" " if ends else "")
        yield characters.decode(b"", True)


_LOADED: dict[str, Transducer] = {}


def transducer(spec: str) -> Transducer:
    """One transducer for each tokenizer and Python process."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Transducer(spec)
    return _LOADED[key]


def tokenize_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Every document's token count, its ``ids`` and the text ``decoded`` from them.

    ``spec`` is the tokenizer file's JSON text.  Ids are decimal numbers joined
    by single spaces.  A null or empty text has no tokens and empty columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        machine = transducer(shared.value)
        for rows, _, _ in text_blocks(batches):
            found = machine.encode_texts([t or "" for t in rows.column(1).to_pylist()])
            ids, decoded = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([i.count(" ") + bool(i) for i in ids], pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids string, decoded string")
