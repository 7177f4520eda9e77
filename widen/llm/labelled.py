"""Bounded samples of labelled texts, on which the classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text, label) of at most `most` labelled texts, in one partition and a fixed order.

    The ids are those with the smallest hash. If they repeat and have more texts than `most`, the
    texts are chosen by hash too; copies count once. Choices are made on hashes and are few enough to
    broadcast, so the texts of other rows are read but never sent anywhere.
    """
    order = F.xxhash64(id_column)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"), order.alias("order"))
              .distinct().orderBy("order", "id", "label").limit(most))
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .withColumn("mark", F.xxhash64("text")))
    picked = (texts.join(F.broadcast(chosen), "id").select("id", "mark", "label", "order").distinct()
              .orderBy(F.xxhash64("id", "mark"), "id", "mark", "label").limit(most))
    return (texts.join(F.broadcast(picked), ["id", "mark"]).select("order", "id", "label", "text").distinct()
            .repartition(1).sortWithinPartitions("order", "id", "label", "text").select("text", "label"))


def held_out(id_column: str, share: int = 5) -> F.Column:
    """True for one row in `share`, told by the id's CRC-32; NULL ids are held out too."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % share == 0, F.lit(True))
