"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its vocabulary. The most frequent
words come last, where back-references are cheapest. A text is assigned the language whose
dictionary compresses it best. Only lowercased words are compressed, so case, digits and markup
do not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.arrays import shards, make_struct_array
from timepoint.llm.rows import expand_struct, pack_rows, unpack_rows
from timepoint.operators.joins import Lookup
from timepoint.storage.workspace import checkpoint_with_metrics

UNDETERMINED = "und"

SAMPLE_CHARS = 2_000_000
DICTIONARY_BYTES = 256 * 1024
MODEL_BYTES = 64 * 1024**2
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 6

# Compress in chunks, or a long text would mostly reference itself instead of the dictionary.
_CHUNK_BYTES = 4096

# Zstandard stores a short chunk raw unless compression saves enough. This padding ensures it does.
_PADDING = bytes(64)


def fit_dictionaries(
    labelled_docs: DataFrame,
    *,
    sample_chars: int = SAMPLE_CHARS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from ``text``, ordered by descending text volume.

    Each language uses a sample of whole texts with an expected size of at most ``sample_chars``
    characters, plus one text. Words are ranked by document frequency over distinct texts, so
    duplicate texts and repeated words add no weight. Each dictionary is limited to
    ``dictionary_bytes``, and their combined size to ``model_bytes``.

    Rows with a null language or no letters are ignored. Returns an empty dict if no rows remain.
    """
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").filter(
        F.col("text").rlike(r"\p{L}")
    )
    labelled_docs = labelled_docs.select("lang", "text", sample_key.alias("draw"))
    language_stats, metrics = checkpoint_with_metrics(
        labelled_docs.groupBy("lang").agg(
            F.sum(F.length("text")).alias("chars"), F.min("draw").alias("lowest")
        ),
        count=F.count("*"),
    )
    max_bytes = min(dictionary_bytes, model_bytes // max(metrics["count"], 1))
    words = F.array_distinct(F.split(F.trim(_normalize_text(F.col("text"))), " "))
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word")
    )
    words_by_freq = F.sort_array(F.collect_list(F.struct("bytes", "word")), asc=False)[
        "word"
    ]
    dictionaries = (
        Lookup(language_stats, ["lang"])
        .join(labelled_docs)
        .filter(F.col("draw") <= F.greatest("lowest", sample_chars / F.col("chars")))
        .dropDuplicates(["lang", "draw"])
        .select("lang", "chars", F.explode(words).alias("word"))
        .filter(F.octet_length("word") + 1 < max_bytes)
        .groupBy("lang", "chars", "word")
        .count()
        .withColumn("bytes", F.sum(F.octet_length("word") + 1).over(rank_window))
        .filter(F.col("bytes") < max_bytes)
        .groupBy("lang", "chars")
        .agg(F.array_join(words_by_freq, " ").alias("content"))
        .collect()
    )
    dictionaries.sort(key=lambda row: (-row["chars"], row["lang"]))
    return {row["lang"]: f" {row['content']} ".encode() for row in dictionaries}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], *, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language from its full ``text``; no other column is used.

    Returns every input row with these columns added or replaced:

    * ``lang_pred``: the language with the smallest compressed size. Ties go to the first.
    * ``score``: the margin from 0 to 1, as the fraction of bytes saved over the runner-up,
      which may be the no-dictionary baseline.
    * ``rejected``: true if the margin is below ``min_margin``. This flags texts that are
      multilingual, too short to classify, or in a language not seen in training.

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected, as are all
    texts if ``dictionaries`` is empty. Duplicate rows get the same result, and empty input produces
    empty output.
    """
    languages = pa.array([*dictionaries, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double, has_letters boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorers = [
            _CompressionScorer(content) for content in (*dictionaries.values(), b"")
        ]
        for texts in shards(batches):
            is_scorable = np.array([bool(text and dictionaries) for text in texts])
            best_idx = np.full(len(texts), len(dictionaries))
            margin = np.zeros(len(texts))
            if is_scorable.any():
                # Score with one dictionary at a time so that it stays in the CPU cache.
                sizes = np.array(
                    [[scorer.size(text) for text in texts] for scorer in scorers]
                )
                sizes = sizes[:, is_scorable]
                best_idx[is_scorable] = sizes[:-1].argmin(0)
                margin[is_scorable] = 1 - sizes[:-1].min(0) / np.sort(sizes, 0)[1]
            yield make_struct_array(
                lang_pred=languages.take(best_idx),
                score=margin,
                has_letters=is_scorable,
            )

    text = F.col("row.text")
    normalized = (
        F.when(text.rlike(r"\p{L}"), _normalize_text(text)).otherwise("").cast("binary")
    )
    return unpack_rows(
        pack_rows(docs).select("row", expand_struct(classify(normalized))),
        lang_pred=F.col("lang_pred"),
        score=F.col("score"),
        rejected=~F.col("has_letters") | (F.col("score") < min_margin),
    )


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words of a text, separated and surrounded by single spaces."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")


class _CompressionScorer:
    """Measures the compressed size of texts using a single dictionary."""

    def __init__(self, content: bytes):
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_CHUNK_BYTES,
            dict_size=DICTIONARY_BYTES,
            write_content_size=False,
        )
        dictionary = None
        if content:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._compress = compressor.compress
        self._overhead = len(self._compress(_PADDING))

    def size(self, text: bytes) -> int:
        """Return the compressed size in bytes, excluding overhead, with a minimum of 1."""
        chunks = (text[i : i + _CHUNK_BYTES] for i in range(0, len(text), _CHUNK_BYTES))
        sizes = (
            len(self._compress(chunk + _PADDING)) - self._overhead for chunk in chunks
        )
        return max(sum(sizes), 1)
