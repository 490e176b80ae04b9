"""Language identification by compression.

Each language has a zstandard raw-content dictionary made of sample passages. A text is compressed with every
dictionary, in pieces short enough for the dictionary to matter all the way through; the language whose dictionary
gives the fewest bytes wins. The margin to the second best is the score, and a narrow margin marks a text as rejected.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Passages per language, characters of each: together they bound what training brings to the driver.
PASSAGES, PASSAGE_CHARS = 64, 1500
PIECE_BYTES = 2048
COMPRESSION_LEVEL = 6
#: Texts with a narrower margin are rejected. Sizes are whole bytes, so a margin counts as one byte wider than measured.
MIN_SCORE = 0.002


def letters_only(text: Column) -> Column:
    """Words in lower case with single spaces between them: case, digits and marks say little about the language."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def train_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One dictionary per language in ``labelled``, from at most ``PASSAGES`` passages of ``PASSAGE_CHARS`` characters.

    The passages are chosen by a hash of the key, so the same rows always give the same dictionaries. Rows without a
    language or with text without a letter teach nothing.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = F.xxhash64(key)
    chosen = rows.groupBy(F.col(lang).alias("lang"), F.pmod(order, F.lit(PASSAGES)).alias("slot")).agg(F.min(order).alias("order"))
    wanted = [r["order"] for r in chosen.collect()]
    passages = (
        rows.where(order.isin(wanted))
        .groupBy(F.col(lang).alias("lang"), order.alias("order"))
        .agg(F.min(F.substring(letters_only(F.col(text)), 1, PASSAGE_CHARS)).alias("passage"))
    )
    found: dict[str, list[tuple[int, str]]] = {}
    for r in passages.collect():
        found.setdefault(r["lang"], []).append((r["order"], r["passage"]))
    return {name: "\n".join(p for _, p in sorted(of)).encode("utf-8", "replace") for name, of in sorted(found.items())}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    made = []
    for _, content in dictionaries:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=COMPRESSION_LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
    return made


def compressed_sizes(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> list[int]:
    """Bytes that the whole text takes with each dictionary."""
    data = text.encode("utf-8", "replace")
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return [sum(len(c.compress(p)) for p in pieces) for c in _compressors(dictionaries)]


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of the smallest dictionary's language, the relative margin to the second smallest, and its widest value."""
    held = tuple(sorted(dictionaries.items()))
    names = [name for name, _ in held]

    @F.pandas_udf("lang string, score double, at_most double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            if not t or not names:
                found.append((UNDETERMINED, 0.0, 0.0))
                continue
            (least, name), *others = sorted(zip(compressed_sizes(t, held), names, strict=True))
            found.append((name, 1 - least / others[0][0], 1 - (least - 1) / others[0][0]) if others else (name, 1.0, 1.0))
        return pd.DataFrame(found, columns=["lang", "score", "at_most"])

    return identify(letters_only(text))


def identify_languages(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row; columns of these names are replaced.

    A missing text or one without a letter gets ``und``, score 0 and is rejected, as does every text when there are no
    dictionaries. Equal sizes go to the alphabetically first language with score 0.
    """
    found = df.withColumn("language found", language_of(F.col(text), dictionaries))
    lang, score = F.col("language found.lang"), F.col("language found.score")
    return (
        found.withColumn("lang_pred", lang)
        .withColumn("score", score)
        .withColumn("rejected", (lang == UNDETERMINED) | (F.col("language found.at_most") < min_score))
        .drop("language found")
    )


def in_training(key: Column) -> Column:
    """Whether a document belongs to the four fifths that dictionaries are learnt from."""
    return F.crc32(key.cast("string")) % 5 != 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training to measure accuracy."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    dictionaries = train_dictionaries(docs.where(in_training(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "rejected"
    )
