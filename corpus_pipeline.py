"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. See the operator docstrings for how nulls, empty
texts and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.decontamination import decontaminate
from timepoint.llm.jaccard_join import drop_near_duplicates
from timepoint.llm.language_id import fit_dictionaries, identify_languages
from timepoint.llm.line_dedup import dedup_lines
from timepoint.llm.mixing import mix_sources
from timepoint.llm.rows import pack_rows, unpack_rows
from timepoint.llm.tables import prepare_for_python_udf, read_corpus_table
from timepoint.storage.workspace import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous and fill null ``lang`` with the prediction.

    Language dictionaries are fitted on the input's existing labels. Texts without letters are
    dropped. If no document is labelled, the result is empty.
    """
    packed_df = pack_rows(prepare_for_python_udf(docs), text=F.col("text"))
    accepted_df = identify_languages(packed_df, fit_dictionaries(docs)).filter(
        ~F.col("rejected")
    )
    return unpack_rows(accepted_df, lang=F.coalesce("row.lang", "lang_pred"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents left blank as a result."""
    deduped_df = dedup_lines(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_rows(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(prepare_for_python_udf(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the benchmark table."""
    return decontaminate(
        prepare_for_python_udf(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediates to shared Parquet storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
