"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve the input columns, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from tickdock.functions.binding import bind
from tickdock.llm.datasets import read_corpus
from tickdock.llm.decontamination import Decontaminator
from tickdock.llm.jaccard.join import JaccardJoin
from tickdock.llm.language import LanguageModel
from tickdock.llm.packing import Packer
from tickdock.llm.reports import build_packing_manifest
from tickdock.llm.secrets import SecretScanner

MIN_LANGUAGE_SCORE = 0.5


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or a language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels but predicts from text alone. A null label
    therefore does not exclude a document, but a script absent from the labelled documents does.
    If no document has a label, only those without letters are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        model.prediction(spark, col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated. Texts without words match no other text, so all are kept.
    """
    return JaccardJoin(docs).keep_one()


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``data_dir``. Null and empty texts are kept."""
    return Decontaminator(read_corpus(spark, data_dir, "benchmark")).drop_documents(
        docs
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, and update ``n_chars`` where the text changes.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    row = col("row")

    def with_text(redacted_text: Column) -> Column:
        updated_row = row.withField("text", redacted_text)
        if "n_chars" in docs.columns:
            length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
            updated_row = updated_row.withField("n_chars", length)
        return when(redacted_text != row["text"], updated_row).otherwise(row)

    redacted_row = bind(SecretScanner().redacted(row["text"]), with_text)
    return docs.select(struct("*").alias("row")).select(inline(array(redacted_row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the pieces with their token ``ids``."""
    return build_packing_manifest(Packer().pack(docs))
