"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A token never spans the place where white space follows another character, and
what follows that place doesn't depend on what came before. Ordinary texts are
cut there, and each distinct piece is encoded once as long as the worker remembers it. Encoding a very
long text that way, or at once, takes memory in proportion to its length.
Such a text is encoded in chunks that overlap. Inside an overlap both
neighbours have a token that begins where white space follows a letter or a
digit, so the two encodings can be spliced there without changing the count. An
overlap without such a place is widened.

This holds for byte-level vocabularies whose pre-tokens take white space only
in front, and whose special strings contain none.
"""

from __future__ import annotations

import os
import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import map_arrow, pieces

CHUNK_CHARS = 30_000
OVERLAP_CHARS = 500
REMEMBERED_PIECES = 1_000_000

# Python counts the separators 28 to 31 as white space, the vocabulary doesn't.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


@cache
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCounts(dict):
    """Tokens of each distinct piece between places where an encoding can be cut.

    Pieces used since the last clearing are kept apart from earlier ones. When half of the
    room is used up, the earlier ones go, so that rare pieces are forgotten and frequent ones stay.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.earlier: dict[str, int] = {}

    def of(self, texts: list[str]) -> list[int]:
        cut = [PIECE.findall(text) for text in texts]
        missing = {piece for pieces_ in cut for piece in pieces_ if piece not in self}
        known = {piece: self.earlier[piece] for piece in missing if piece in self.earlier}
        self.update(known)
        new = list(missing - known.keys())
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        counts = [sum(map(self.__getitem__, pieces_)) for pieces_ in cut]
        if len(self) > REMEMBERED_PIECES // 2:
            self.earlier = dict(self)
            self.clear()
        return counts


@cache
def _known_pieces(definition: str) -> PieceCounts:
    """One memory for all tasks that a Python worker runs."""
    return PieceCounts(_tokenizer(definition))


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoded at most about ``chunk`` characters at a time."""
    total, begin = 0, 0
    left = _token_starts(tokenizer, text, 0, chunk + overlap)
    taken = 0  # the place from which ``left`` counts
    while begin + chunk + overlap < len(text):
        after = begin + chunk
        width = overlap
        while True:
            right = _token_starts(tokenizer, text, after, after + chunk + width)
            place = _splice(text, left, right, after + 1, min(after + width, len(text)))
            if place is not None:
                break
            width *= 2
            left = _token_starts(tokenizer, text, taken, after + width)
            if after + width >= len(text):
                return total + sum(n for at, n in left.items() if at >= taken)
        total += sum(n for at, n in left.items() if taken <= at < place)
        left, taken, begin, overlap = right, place, after, width
    return total + sum(n for at, n in left.items() if at >= taken)


def _token_starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> dict[int, int]:
    """How many tokens begin at each character of a part of the text."""
    starts: dict[int, int] = {}
    for at, _ in tokenizer.encode(text[begin:end], add_special_tokens=False).offsets:
        starts[begin + at] = starts.get(begin + at, 0) + 1
    return starts


def _splice(text: str, left: dict[int, int], right: dict[int, int], begin: int, end: int) -> int | None:
    for place in range(begin, end):
        if text[place] in " \n" and text[place - 1].isalnum() and place in left and place in right:
            return place
    return None


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count bytes and tokens of every text; needs doc_id and text, ignores other columns.

    ``tokenizer_file`` is a ``.json`` definition, read once on the driver and
    broadcast. Special strings in a text count as the definition says; no
    begin, end or padding tokens are added. A null text counts as empty (0 tokens).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        tokenizer, known = _tokenizer(definition.value), _known_pieces(definition.value)
        for batch in pieces(batches, "text", 1 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = iter(known.of([text for text in texts if len(text) <= CHUNK_CHARS]))
            n = [next(counts) if len(text) <= CHUNK_CHARS else count_tokens(tokenizer, text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return map_arrow(rows, count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50,000-entry byte-level vocabulary in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
