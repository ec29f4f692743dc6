"""Draw a size-limited sample of labelled documents for training the quality models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.expressions import sanitize_text
from matchcast.llm.tasks import stored


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
    *extra_cols: Column
) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash, returning ``id``, ``label``, ``text`` and ``extra_cols``.

    The sampled labels are broadcast, so the corpus is scanned once without a shuffle. Null ids, labels other than 0
    and 1, and ids with conflicting labels are dropped. Documents are deduplicated by id, keeping the text that sorts first.
    """
    typed_labels_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels_df = (
        typed_labels_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    nested_df = docs_df.select(
        F.col(id_col).alias("id"),
        F.struct(sanitize_text(text_col).alias("text"), *extra_cols).alias("row"),
    )
    sampled_labels_df = stored(
        valid_labels_df.join(nested_df.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    deduplicated_df = (
        nested_df.join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.min("row").alias("row"))
    )
    return deduplicated_df.select("id", "label", "row.*")
