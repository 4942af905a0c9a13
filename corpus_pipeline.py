"""Pipeline from raw documents to packed training sequences, materializing each stage's output.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return only the columns of the documents table. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.jaccard_join import drop_near_duplicates
from meterlake.llm.packing import pack_documents
from meterlake.llm.queries import standard_mix
from meterlake.llm.substring_dedup import remove_duplicate_substrings
from meterlake.llm.tables import DOCUMENTS, LABELS
from meterlake.llm.toxicity import fit_toxicity, score_toxicity
from meterlake.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    docs = _select_document_columns(docs)
    model = fit_toxicity(docs, LABELS.read(spark, sf_dir))
    is_blank = F.coalesce("text", F.lit("")) == ""
    return _select_document_columns(
        score_toxicity(docs, model).filter(is_blank | (F.col("predicted") == 0))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first of each group and all documents with no words.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _select_document_columns(
        drop_near_duplicates(_select_document_columns(docs))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document. Every id is kept, even if no text remains."""
    return _recompute_n_chars(
        remove_duplicate_substrings(_select_document_columns(docs))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix. A document may appear up to three times or be truncated.

    Documents with no words are dropped. A null source is treated as its own source.
    """
    docs = _select_document_columns(docs)
    return _recompute_n_chars(standard_mix(docs).resampled(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences that each follow the mix."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed output.

    Each stage's result is written as Parquet under ``spark.checkpoint.dir`` and read back.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(DOCUMENTS.schema.names)


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )
