"""Exact token counts without materializing token ids.

A tokenizer first splits a text into pre-tokens (roughly words), then encodes each one independently
into subword pieces. A text's token count is therefore the sum of frequency times piece count over
its pre-tokens, and the expensive encoding step is needed only once per distinct pre-token.

Frequencies are joined to piece counts in two ways. Common pre-tokens, which account for most rows
and all hot keys, use a map-side join against a lookup table of bounded size. Rare pre-tokens are
shuffled once and sorted, so that equal ones are adjacent and can share a piece count. Sampling only
decides which path a pre-token takes and never affects the counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from timepoint.llm.arrays import group_into_lists, shards, make_struct_array
from timepoint.llm.pre_tokens import PreTokenSplitter, SentencePieceSplitter
from timepoint.llm.rows import expand_struct
from timepoint.operators.partitioning import repartition_across_cores
from timepoint.storage.workspace import tidies_up, materialize

SAMPLE_DOCS = 10_000
COMMON_PRE_TOKENS = 2**18

_MAX_COMMON_PRE_TOKEN_BYTES = 256

# Serialized protobuf normalizer_spec { add_dummy_prefix: false }. Append to a model to override it.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@tidies_up
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    sample_docs: int = SAMPLE_DOCS,
    common_pre_tokens: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model`` with byte
    fallback, and is only needed on the driver. Counts match the library's ``encode`` without added
    special tokens, truncation or padding. A special token that appears literally in a text counts
    as one token with ``tokenizers``, and as plain text with SentencePiece.

    At most ``common_pre_tokens`` pre-tokens, chosen from a sample of up to about ``sample_docs``
    documents, are sent to all tasks. Neither parameter affects the result.

    Null and empty texts have zero bytes and zero tokens, and invalid UTF-8 is read as U+FFFD. Rows
    with null or duplicate ids are counted separately. Other columns are not read. Empty input
    produces empty output.
    """
    load_tokenizer = (
        _load_sentencepiece_model
        if tokenizer_file.endswith(".model")
        else _load_json_tokenizer
    )
    tokenizer, splitter = load_tokenizer(tokenizer_file)
    # Broadcast the tokenizer so it is loaded once per worker rather than once per task.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    empty_lookup = pa.schema(
        {"pre_token": pa.string(), "pieces": pa.int64()}
    ).empty_table()
    top_pre_tokens = (
        texts.sample(min(0.1, sample_docs / max(texts.count(), 1)), seed=0)
        .select(F.inline(_count_common_tokens(splitter, empty_lookup)["rare"]))
        .filter(F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(common_pre_tokens)
    )
    common_lookup = _encode_pre_tokens(
        repartition_across_cores(top_pre_tokens, "pre_token"), broadcast_tokenizer
    ).toArrow()

    partial_counts = texts.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        expand_struct(_count_common_tokens(splitter, common_lookup)),
    )
    partial_counts = materialize(
        partial_counts.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_pre_tokens = partial_counts.select("row_no", F.inline("rare")).hint(
        "rebalance", "pre_token"
    )
    rare_token_counts = (
        _encode_pre_tokens(rare_pre_tokens, broadcast_tokenizer)
        .groupBy("row_no")
        .agg(F.expr("sum(frequency * pieces) AS rare_tokens"))
    )
    return partial_counts.join(rare_token_counts, "row_no", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _load_json_tokenizer(path: str) -> tuple[Tokenizer, PreTokenSplitter]:
    tokenizer = Tokenizer.from_file(path)
    if getattr(tokenizer.model, "dropout", None):
        raise ValueError("a tokenizer with dropout has no fixed counts")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, PreTokenSplitter(tokenizer)


def _load_sentencepiece_model(
    path: str,
) -> tuple[SentencePieceProcessor, PreTokenSplitter]:
    model = SentencePieceProcessor(model_file=path)
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(
            "without byte fallback, unknown characters merge across pre-tokens"
        )
    # If the model prepends a space to every input, disable that and let the splitter add it.
    adds_dummy_prefix = model.normalize(" x") == "▁▁x"
    if adds_dummy_prefix:
        model = SentencePieceProcessor(
            model_proto=model.serialized_model_proto() + _NO_DUMMY_PREFIX_PROTO
        )
    return model, SentencePieceSplitter(model, b" " if adds_dummy_prefix else b"")


def _count_common_tokens(splitter: PreTokenSplitter, common_lookup: pa.Table) -> Column:
    """Count the ``common_tokens`` in ``text`` by lookup, listing other pre-tokens as ``rare``."""
    lookup_keys = common_lookup["pre_token"].combine_chunks()
    piece_counts = np.append(common_lookup["pieces"].to_numpy(), 0)

    def count_shard(texts: list[bytes]) -> pa.Array:
        vocabulary, text_idx, vocab_idx, frequency = splitter.frequencies(texts)
        lookup_idx = (
            pc.index_in(vocabulary, lookup_keys).fill_null(-1).to_numpy()[vocab_idx]
        )
        token_counts = np.bincount(
            text_idx, frequency * piece_counts[lookup_idx], len(texts)
        )
        is_rare = lookup_idx < 0
        rare_pre_tokens = make_struct_array(
            pre_token=vocabulary.take(vocab_idx[is_rare]), frequency=frequency[is_rare]
        )
        return make_struct_array(
            common_tokens=token_counts.astype(np.int64),
            rare=group_into_lists(rare_pre_tokens, text_idx[is_rare], len(texts)),
        )

    @F.arrow_udf(
        "common_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    )
    def count_pre_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(count_shard, shards(batches))

    return count_pre_tokens(F.make_valid_utf8("text").cast("binary"))


def _encode_pre_tokens(df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Add ``pieces``, the token count of each ``pre_token``, encoding each run of equals once."""

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.value.encode
        if isinstance(tokenizer.value, Tokenizer):
            encode = partial(encode, add_special_tokens=False)
        for batch in batches:
            dict_encoded = batch["pre_token"].dictionary_encode()
            pre_tokens = dict_encoded.dictionary.to_pylist()
            piece_counts = [len(encode(pre_token)) for pre_token in pre_tokens]
            yield batch.append_column(
                "pieces", pa.array(piece_counts, pa.int64()).take(dict_encoded.indices)
            )

    schema = f"{df.schema.toDDL()}, pieces bigint"
    return df.sortWithinPartitions("pre_token").mapInArrow(add_piece_counts, schema)
