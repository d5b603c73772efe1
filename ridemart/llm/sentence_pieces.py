"""SentencePiece BPE encoding and decoding of a text column.

Texts are cut into words where no piece of the vocabulary can cross. Words that a worker hasn't met are encoded
together: their symbols lie in flat arrays, and in each round every word merges its best-ranked pair, the leftmost
of equal ones, until no pair is left. That is the order in which the SentencePiece library merges, so the IDs are
the same. Documents then only look their words up.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.int64(1) << 62
CACHED_WORDS = 400_000
#: Words of more symbols are merged one pair at a time from a queue: rounds over them would take quadratic time.
LONG_WORD = 256
ROWS = 512
PROBE = "A  probe,\n\twith   ﬁgures 0123 and 梦\x00 of all kinds "


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and plain text (no normalisation)."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        self.size, self.end = library.get_piece_size(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(self.size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(self.size)]
        pieces = {name: i for i, name in enumerate(names) if not special[i]}
        self.bytes_at = np.zeros(256, np.int32)
        self.controls = set(filter(library.is_control, range(self.size)))
        self.surfaces = [library.decode([i]).encode() for i in range(self.size)]
        for i in filter(library.is_byte, range(self.size)):
            value = int(names[i][1:-1], 16)
            self.bytes_at[value], self.surfaces[i] = i, bytes([value])
        for name, i in pieces.items():
            self.surfaces[i] = name.replace(SPACE, " ").encode()
        self.spaced = {i for name, i in pieces.items() if name.startswith(SPACE)}

        # Characters start as their piece, or as size + code point if they have none. Pieces with equal scores rank equal.
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in pieces.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        ranks = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in pieces.values()}, reverse=True))}
        pairs = {}
        for name, i in pieces.items():
            for cut in range(1, len(name)):
                if name[:cut] in pieces and name[cut:] in pieces:
                    pairs[self.key(pieces[name[:cut]], pieces[name[cut:]])] = (ranks[library.get_score(i)], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[key] for key in self.keys.tolist()], np.int64).reshape(-1, 2).T

        # No piece holds a space after another character, or one of the breaks, so none crosses the words found here.
        breaks = "".join(c for c in "\n\t\r" if not any(c in name for name in pieces))
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in pieces)
        self.words = re.compile(r"(?s).+" if crossing else rf"[{breaks}]|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" if breaks else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cache: dict[str, bytes] = {}
        if self.encode([PROBE]) != [np.array(library.encode(PROBE), np.int32).tobytes()]:
            raise ValueError(f"{path} isn't a BPE model with byte fallback and without normalisation")

    def key(self, left, right):
        return left * (self.size + 0x110000) + right

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; the rank is NONE where the two don't merge."""
        key = self.key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def merge_rounds(self, words: list[str]) -> list[bytes]:
        """The IDs of each word, merged until no pair is left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], merged[inner] = self.lookup(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            open_word = best < NONE
            if not open_word.all():
                keep = np.repeat(open_word, lengths)
                done.append((word[~keep], symbols[~keep]))
                symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
                best, lengths = best[open_word], lengths[open_word]
                starts = np.cumsum(lengths) - lengths
                if not len(symbols):
                    break
            candidates = np.flatnonzero(rank == np.repeat(best, lengths))
            at = candidates[np.diff(word[candidates], prepend=-1) > 0]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            at -= np.arange(len(at))
            rank[at] = NONE
            for left in (at[at < len(word) - 1], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                rank[left], merged[left] = self.lookup(symbols[left], symbols[left + 1])
        word, symbols = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        bare = set(word[symbols >= self.size].tolist())
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        coded = symbols.astype(np.int32).tobytes()
        spans = zip([0, *ends], ends, strict=False)
        return [self.ids(symbols[a:b]) if i in bare else coded[4 * a : 4 * b] for i, (a, b) in enumerate(spans)]

    def merge_queue(self, word: str) -> bytes:
        """The same for one long word, with its pairs in a queue by rank and place."""
        symbols = self.symbol_of[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        following, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (right := following[left]) < len(symbols):
                if pair := self.pairs.get(self.key(symbols[left], symbols[right])):
                    heapq.heappush(queue, (pair[0], left, symbols[left], symbols[right], pair[1]))

        for place in range(len(symbols)):
            offer(place)
        while queue:
            _, left, first, second, merged = heapq.heappop(queue)
            right = following[left]
            if symbols[left] != first or right >= len(symbols) or symbols[right] != second:
                continue
            symbols[left], symbols[right], following[left] = merged, -1, following[right]
            if following[right] < len(symbols):
                before[following[right]] = left
            offer(left)
            offer(before[left])
        return self.ids(np.array([symbol for symbol in symbols if symbol >= 0], np.int64))

    def ids(self, symbols: np.ndarray) -> bytes:
        """Piece IDs, with characters that have no piece as their UTF-8 bytes."""
        if symbols.max(initial=0) >= self.size:
            parts = [[s] if s < self.size else self.bytes_at[list(chr(s - self.size).encode())] for s in symbols.tolist()]
            symbols = np.concatenate(parts)
        return symbols.astype(np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The IDs of each text as 32-bit integers, without an end ID; new words of all texts are merged together."""
        words = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set(chain.from_iterable(words)).difference(self.cache))
        short = [word for word in new if len(word) <= LONG_WORD]
        if short:
            self.cache.update(zip(short, self.merge_rounds(short), strict=True))
        self.cache.update((word, self.merge_queue(word)) for word in new if len(word) > LONG_WORD)
        return [b"".join(map(self.cache.__getitem__, found)) for found in words]

    def decode(self, ids: list[int]) -> str:
        """The text of the IDs; each byte that isn't part of a character becomes U+FFFD."""
        stretches = [b"".join(map(self.surfaces.__getitem__, part)) for control, part in groupby(ids, self.controls.__contains__) if not control]
        first = next((i for i in ids if i not in self.controls), None)
        if first in self.spaced:
            stretches[0] = stretches[0][1:]
        return "".join(map(characters, stretches))


def characters(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", text.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def load_model(name: str) -> PieceModel:
    """The model from a file that Spark has sent to this worker."""
    return PieceModel(SparkFiles.get(name))


def encode_texts(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", add_end: bool = True) -> DataFrame:
    """One row per document: its ID as `doc_id`, and `ids`, the IDs of the whole text's pieces (and the end ID).

    The IDs are those of the SentencePiece library. A null or empty text has no pieces. Repeated rows each give a row,
    and an empty table an empty result. Other columns of the input play no part.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(name)
        tail = np.array([model.end] if add_end else [], np.int32).tobytes()
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            coded = [ids + tail for ids in model.encode(batch.column("text").to_pylist())]
            offsets = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of the input: its ID as `doc_id`, `ids`, and `text`, what the library decodes them to.

    Null IDs give an empty text. Begin and end IDs leave no trace. An ID outside the vocabulary fails the job.
    """
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(name)
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            column = batch.column("ids")
            ids, ends = column.flatten().to_numpy().tolist(), np.cumsum(pc.list_value_length(column).fill_null(0)).tolist()
            texts = [model.decode(ids[start:end]) for start, end in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
