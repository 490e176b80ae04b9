"""Token ids of whole texts in compact files, in the order of the texts' keys, for training jobs to read by position.

Every id is replaced by its rank by frequency in the corpus, so common ids become small numbers. A rank takes one to
four whole bytes. How many is told by two bits a rank, which stand apart in control bytes, four ranks to each. Reading
looks up the four lengths of each control byte in a table, so a whole text is decoded with a few array operations.

A folder of token files holds ``texts``, a row per text with its control and data bytes, and ``ranks``, the ids by rank.
Each file covers a range of keys in order and numbers its tokens from 0.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.bpe import byte_of_character
from homeledger.llm.tables import stored
from homeledger.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A task remembers the ids of this many words at most, and of words up to this length.
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64
#: Letters whose lower case depends on the letters around them or is more than one character.
ODD_CASE = re.compile("[\u03a3\u0130]")
#: Those letters, and characters that str.split takes for white space but tokenizers don't.
ODD_CASE_OR_SPACE = "\u03a3\u0130\x1c\x1d\x1e\x1f"
#: Characters that are never one token with the letters before them, nor the end of a special token.
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"

#: The byte lengths of the four ranks that a control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of ranks below 2 to the 32nd."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    fours[: len(ranks)] = more
    a, b, c, d = fours.reshape(-1, 4).T
    used = np.arange(4, dtype=np.uint8) <= more[:, None]
    return (a | b << 2 | c << 4 | d << 6).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    values = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    ranks = values[starts].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > i, values[starts + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return ranks


@lru_cache(maxsize=1)
def load_tokenizer(definition: str):
    """The tokenizer of a definition, and its special tokens in lower case; a worker loads it once for all its tasks."""
    from tokenizers import Tokenizer

    content = json.loads(definition)
    if content["model"].get("end_of_word_suffix") is None:
        raise ValueError("only tokenizers that mark the ends of words can be used")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [t["content"].lower() for t in content["added_tokens"]]


class WordIds(dict):
    """The ids of single words as bytes, from a tokenizer that lower-cases and drops white space.

    Such a tokenizer encodes every word for itself, so a text's ids are those of its words, and each word is encoded once.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer, special = load_tokenizer(definition)
        self.pieces = self.tokenizer.model.tokenize
        self.apart = [*ODD_CASE_OR_SPACE, *special]
        self.character_of_byte = {byte: character for character, byte in byte_of_character().items()}

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, which is lower-cased and split at once where that can't change them."""
        lower = text.lower()
        simple = is_normalized("NFC", text) and is_normalized("NFC", lower) and not any(x in text or x in lower for x in self.apart)
        return b"".join(map(self.__getitem__, lower.split() if simple else WORD.findall(text)))

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower != word and ODD_CASE.search(word):
            ids = self.encode(word)
        elif word.isalpha() and is_normalized("NFC", word):
            ids = self[lower] if lower != word else array("I", [t.id for t in self.pieces(self.as_bytes(word))]).tobytes()
        elif (letters := word.rstrip(PUNCTUATION)) != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        else:
            ids = self.encode(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def as_bytes(self, word: str) -> str:
        """A character for each byte of the word, as the tokenizer's vocabulary writes them."""
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.character_of_byte)


def id_type(definition: str, end_id: int | None) -> str:
    """The narrowest type of unsigned integers that holds every id of a tokenizer; most need half of 32 bits."""
    content = json.loads(definition)
    known = [*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"]), end_id or 0]
    return np.min_scalar_type(max(known)).newbyteorder("<").str


def _encode(definition: str, end_id: int | None, dtype: str):
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = WordIds(definition)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids.of_text(text or "") + end, dtype="<u4").astype(dtype).tobytes() for text in texts], dtype=object)

    return F.pandas_udf(encode, "binary")


def _count(dtype: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=dtype), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "count": total[seen]})

    return count


def _pack_in_order(rank_of: np.ndarray, dtype: str):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), dtype=dtype) for x in batch["ids"]]
            counts = np.array([len(x) for x in ids], dtype=np.int64)
            starts = first + np.cumsum(counts) - counts
            first += int(counts.sum())
            control, data = zip(*[pack(rank_of[x]) for x in ids], strict=True) if ids else ((), ())
            columns = [batch["key"], pa.array(counts), pa.array(control, pa.binary()), pa.array(data, pa.binary()), pa.array([file] * len(ids), pa.int32()), pa.array(starts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "control", "data", "file", "first"])

    return packed


def write_token_files(df: DataFrame, path: str, definition: str, end_id: int | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them to token files in the new folder ``path``, by ascending key.

    ``definition`` is the content of a tokenizer file; ``end_id`` is put after the ids of every text. A missing text has
    no other ids. Rows without a key come first. Rows that share a key are all written, in no set order.
    """
    dtype = id_type(definition, end_id)
    ids = df.select(F.col(f"`{key}`").alias("key"), _encode(definition, end_id, dtype)(F.col(f"`{text}`")).alias("ids"))
    ids = stored(ids, "token_ids", compression="zstd")
    # at most one row for each id that the tokenizer knows
    counts = ids.select("ids").mapInPandas(_count(dtype), "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    by_rank = [r["id"] for r in counts.orderBy(F.desc("count"), "id").collect()]
    df.sparkSession.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, dtype="<u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    # Spark reads the rows twice to find the ranges of keys, so they are packed only after that
    texts = ids.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("key", "row").sortWithinPartitions("key", "row").drop("row")
    schema = f"key {ids.schema['key'].dataType.simpleString()}, n_tokens long, control binary, data binary, file int, first long"
    texts.mapInArrow(_pack_in_order(rank_of, dtype), schema).write.option("compression", "zstd").parquet(f"{path}/texts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every text of a folder of token files: ``key``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all texts before it. ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    texts = spark.read.parquet(f"{path}/texts")
    id_of = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")

    def ids(control: pd.Series, data: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([id_of[unpack(*row)].tobytes() for row in zip(control, data, count, strict=True)], dtype=object)

    # one row for each file, so neither the window nor the broadcast grows with the texts
    files = texts.groupBy("file").agg(F.sum("n_tokens").alias("in file"))
    before = F.sum("in file").over(Window.orderBy("file")) - F.col("in file")
    return texts.join(F.broadcast(files.select("file", before.alias("before"))), "file").select(
        "key",
        (F.col("before") + F.col("first")).alias("start"),
        "n_tokens",
        F.pandas_udf(ids, "binary")("control", "data", "n_tokens").alias("token_ids"),
    )


def word_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files with an end id each, read them back, and give each one's place and checksum."""
    path = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path, word_tokenizer(), end_id=1)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
