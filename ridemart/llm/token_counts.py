"""Token counts of a text column under a byte-level BPE tokenizer.

A byte-level BPE splits a text into pieces and encodes each piece by itself, so a text's count is the sum over
its pieces. Counts come from two tiers inside the map tasks: a broadcast table of the corpus's frequent pieces,
bounded in size, and a cache per worker for the rest, which the tokenizer fills. Pieces are never shuffled;
only each task's bounded list of frequent ones is merged.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters, numbers and white space whose class every Unicode version agrees on. Texts with characters beyond
#: these and common punctuation go to the tokenizer whole.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я", "0-9²³¹¼-¾", r"\t\n\r "
SETTLED = re.compile(r"[\t\n\r\x20-\x7e¡-ɏΑ-ΡΣ-ωА-я‐-‧]*")
#: How a byte-level BPE splits a text into the pieces that it encodes one by one.
PIECES = re.compile(
    rf" ?[{LETTERS}]+| ?[{NUMBERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
CACHED_PIECES = 600_000


@lru_cache(maxsize=2)
def load_tokenizer(name: str):
    """The tokenizer from a file that Spark has sent to this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(SparkFiles.get(name))


@lru_cache(maxsize=2)
def worker_cache(name: str) -> dict[str, int]:
    """Piece lengths that this worker has met so far, over all its tasks."""
    return {}


class PieceCounter:
    """Counts tokens from the frequent table, then from a bounded cache that the tokenizer fills."""

    def __init__(self, tokenizer, frequent: dict[str, int], cache: dict[str, int]):
        self.tokenizer, self.frequent, self.cache = tokenizer, frequent, cache
        self.cache.update(frequent)
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        if not SETTLED.fullmatch(text) or any(token in text for token in self.special):
            return self.whole(text)
        pieces = PIECES.findall(text)
        try:
            return sum(map(self.cache.__getitem__, pieces))
        except KeyError:
            if len(self.cache) > len(self.frequent) + CACHED_PIECES:
                self.cache.clear()
                self.cache.update(self.frequent)
            missing = list(set(pieces).difference(self.cache))
            encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self.cache.update(zip(missing, map(len, encoded), strict=True))
            return sum(map(self.cache.__getitem__, pieces))


def frequent_pieces(texts: DataFrame, size: int) -> DataFrame:
    """(piece, seen): each task's frequent pieces over all its texts, merged.

    A task holds at most a few times `size` counters. When they are full it subtracts the count of the first one
    beyond `size` from all and drops those left without any, which loses no piece that is frequent in the task.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if value := text.as_py():
                    seen.update(PIECES.findall(value))
                if len(seen) > 16 * size:
                    floor = sorted(seen.values(), reverse=True)[size]
                    seen = Counter({piece: n - floor for piece, n in seen.items() if n > floor})
        top = seen.most_common(size)
        yield pa.RecordBatch.from_pydict({"piece": [p for p, _ in top], "seen": pa.array([n for _, n in top], pa.int64())})

    found = texts.mapInArrow(summarise, "piece string, seen bigint")
    return found.groupBy("piece").agg(F.sum("seen").alias("seen"))


def count_tokens(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    limit: int = 1024, frequent: int = 8192,
) -> DataFrame:
    """One row per document: its ID, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens).

    The whole text counts, without begin or end tokens; special tokens written in a text count as the tokenizer
    takes them by default. A null or empty text has 0 bytes and 0 tokens. Repeated rows each give a row, and an
    empty table gives an empty result. Other columns of the input play no part.
    """
    context = documents.sparkSession.sparkContext
    context.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    top = frequent_pieces(texts.select("text"), frequent).orderBy(F.desc("seen"), "piece").limit(frequent)
    pieces = [row.piece for row in top.collect()]
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(pieces, add_special_tokens=False)
    table = context.broadcast(dict(zip(pieces, map(len, encoded), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(load_tokenizer(name), table.value, worker_cache(name))
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    sized = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
