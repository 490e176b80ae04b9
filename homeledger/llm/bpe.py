"""Byte-level BPE encoding and decoding of whole texts, with long texts encoded as a tree.

A long text is halved until its pieces are short. The pieces are encoded in parallel, each as if it stood alone, and
neighbours are joined up the tree. Only the tokens near a join can be wrong, so a window around it is encoded again and
grown until it agrees with both sides at a word boundary; the result equals encoding the text in one go.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.tables import carried

PIECE_CHARS = 16384
#: Characters that the tokenizer may look ahead to decide where a word ends; special tokens are the longest case.
LOOK_AHEAD = 32


#: How a byte-level tokenizer splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """A byte-level BPE tokenizer read from a tokenizer file; its ids are the order in which byte pairs merge."""

    def __init__(self, definition: str):
        import regex
        import tiktoken

        held = json.loads(definition)
        before = held["pre_tokenizer"]
        if before["type"] != "ByteLevel" or before["add_prefix_space"] or held["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizers can be used")
        special = {x["content"]: x["id"] for x in held["added_tokens"]}
        values = byte_of_character()
        ranks = {bytes(values[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        lengths = {i: len(token) for token, i in ranks.items()} | {i: len(t.encode()) for t, i in special.items()}
        self.lengths = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)], dtype=np.int64)
        self.word = regex.compile(WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode(text, allowed_special="all"), dtype="<u4")

    def text(self, ids: bytes) -> str:
        return self.coder.decode(np.frombuffer(ids, dtype="<u4").tolist(), errors="replace")

    def word_starts(self, text: str) -> list[int]:
        """Where words start, counted in characters; a special token is a word."""
        starts, at = [], 0
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            starts += [at] if i % 2 else [at + m.start() for m in self.word.finditer(part)]
            at += len(part)
        return starts


def byte_of_character() -> dict[str, int]:
    """Tokenizer files write a byte as its Latin-1 character if that is visible, else as the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


class Encoded(NamedTuple):
    """A text with its token ids; ``chars`` and ``tokens`` say where each of its words starts."""

    text: str
    ids: np.ndarray
    chars: np.ndarray
    tokens: np.ndarray


def encode_piece(definition: str, text: str) -> Encoded:
    """Encode a text on its own, keeping the word boundaries that joins need."""
    held = tokenizer(definition)
    ids, chars = held.ids(text), np.array(held.word_starts(text), dtype=np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    bytes_before = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
    token_ends = np.cumsum(held.lengths[ids])
    return Encoded(text, ids, chars, np.searchsorted(token_ends, bytes_before[chars], side="right"))


def join_pieces(definition: str, left: Encoded, right: Encoded) -> Encoded:
    """The encoding of ``left.text + right.text``, from the two encodings and a window around the join."""
    if not left.text or not right.text:
        return left if left.text else right
    cut, reach = len(left.text), 2 * LOOK_AHEAD
    while True:
        a = max(0, int(np.searchsorted(left.chars, cut - reach, side="right")) - 1)
        start = int(left.chars[a]) if cut > reach else 0
        a = a if cut > reach else 0
        end = min(len(right.text), reach)
        window = encode_piece(definition, left.text[start:] + right.text[:end])
        at = window.chars + start - cut  # as positions in the right text
        sure = at >= 0 if end == len(right.text) else (at >= 0) & (at <= end - LOOK_AHEAD)
        agreed, in_window, in_right = np.intersect1d(at[sure], right.chars, return_indices=True)
        if len(agreed) and end > LOOK_AHEAD and agreed[-1] > 0:
            w, r = int(np.flatnonzero(sure)[in_window[-1]]), int(in_right[-1])
            break
        if end == len(right.text):
            w, r = len(window.chars), len(right.chars)
            break
        reach *= 2
    kept_tokens = int(left.tokens[a])
    window_tokens = int(window.tokens[w]) if w < len(window.tokens) else len(window.ids)
    right_tokens = int(right.tokens[r]) if r < len(right.tokens) else len(right.ids)
    return Encoded(
        left.text + right.text,
        np.concatenate([left.ids[:kept_tokens], window.ids[:window_tokens], right.ids[right_tokens:]]),
        np.concatenate([left.chars[:a], window.chars[:w] + start, right.chars[r:] + cut]),
        np.concatenate([left.tokens[:a], window.tokens[:w] + kept_tokens, right.tokens[r:] - right_tokens + kept_tokens + window_tokens]),
    )


def join_tree(definition: str, pieces: list[Encoded]) -> Encoded:
    """Join neighbours until one encoding is left."""
    while len(pieces) > 1:
        pairs = [join_pieces(definition, *pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0]


def _finished(definition: str, ids: list[bytes], back: bool) -> pd.DataFrame:
    """Ids with the texts they stand for, if wanted; decoding in the same worker keeps one tokenizer per task."""
    held = tokenizer(definition)
    return pd.DataFrame({"ids": ids, "text": [held.text(x) if back else None for x in ids]}, dtype=object)


def _encode_short(definition: str, back: bool):
    @F.pandas_udf("ids binary, text string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        held = tokenizer(definition)
        return _finished(definition, [held.ids(text or "").tobytes() for text in texts], back)

    return encode


def _steps(positions: np.ndarray) -> bytes:
    """Rising positions as their differences, small numbers that shuffles compress well."""
    return np.diff(positions, prepend=0).astype("<u4").tobytes()


def _positions(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, dtype="<u4"), dtype=np.int64)


def _encode_pieces(definition: str):
    @F.pandas_udf("ids binary, chars binary, tokens binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [[x.ids.tobytes(), _steps(x.chars), _steps(x.tokens)] for x in (encode_piece(definition, t) for t in texts)],
            columns=["ids", "chars", "tokens"],
        )

    return encode


def _join_texts(definition: str, back: bool):
    @F.pandas_udf("ids binary, text string")
    def join(texts: pd.Series, ids: pd.Series, chars: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        found = []
        for row in zip(texts, ids, chars, tokens, strict=True):
            pieces = [Encoded(t, np.frombuffer(i, dtype="<u4"), _positions(c), _positions(k)) for t, i, c, k in zip(*row, strict=True)]
            found.append(join_tree(definition, pieces).ids.astype("<u4").tobytes())
        return _finished(definition, found, back)

    return join


def encode(df: DataFrame, definition: str, text: str = "text", piece_chars: int = PIECE_CHARS, decoded: str | None = None) -> DataFrame:
    """Add ``token_ids``, the ids as little-endian unsigned 32-bit integers, and ``n_tokens``, replacing such columns.

    A column named by ``decoded`` gets the text that the ids decode to, to compare with the original.

    ``definition`` is the content of a tokenizer file. Special tokens are not added; their strings in a text become
    the special ids. A missing text counts as empty and has no tokens. Repeated rows stay repeated.
    """
    rows = carried(df, *{"token_ids", "n_tokens", decoded or "token_ids"} - {text.lower()})
    back = decoded is not None
    long = F.char_length(text) > piece_chars
    short = rows.where(F.coalesce(~long, F.lit(True))).withColumn("encoded text", _encode_short(definition, back)(F.col(text)))

    def cut(i: Column) -> Column:
        return F.floor(i * F.col("n") / F.col("count")).cast("int")

    # the text travels as its pieces only, and is put together again with its row
    others = [F.col(f"`{c}`") for c in rows.columns if c.lower() != text.lower()]
    pieces = (
        rows.where(long)
        .select(F.struct(F.lit(True).alias("first piece"), *others).alias("row"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("id"))
        .withColumn("n", F.char_length("text").cast("long"))
        .withColumn("count", F.pow(F.lit(2), F.ceil(F.log2(F.col("n") / piece_chars))).cast("int"))
        .select("row", "text", "id", "n", "count", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("piece"))
        .select(
            "id",
            "piece",
            F.when(F.col("piece") == 0, F.col("row")).alias("row"),
            F.substring("text", cut(F.col("piece")) + 1, cut(F.col("piece") + 1) - cut(F.col("piece"))).alias("text"),
        )
        .repartition("id", "piece")
        .withColumn("encoded", _encode_pieces(definition)(F.col("text")))
    )
    parts = F.array_sort(F.collect_list(F.struct("piece", "text", "encoded")))
    whole = pieces.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), parts.alias("parts"))
    joined = whole.select(
        *[F.array_join("parts.text", "").alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`") for c in rows.columns],
        _join_texts(definition, back)(*[F.col(f"parts.{c}") for c in ("text", "encoded.ids", "encoded.chars", "encoded.tokens")]).alias("encoded text"),
    )
    ids = F.col("encoded text.ids")
    found = short.unionByName(joined).withColumn("n_tokens", (F.octet_length(ids) / 4).cast("long")).withColumn("token_ids", ids)
    return (found.withColumn(decoded, F.col("encoded text.text")) if decoded else found).drop("encoded text")


def decode(token_ids: Column, definition: str) -> Column:
    """The text of binary token ids, special tokens included."""

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        held = tokenizer(definition)
        return pd.Series([held.text(x or b"") for x in ids], dtype=object)

    return text_of(token_ids)


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document, to verify a tokenized corpus."""
    definition = tokenizer_definition()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, definition, decoded="decoded").select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
