"""The text collection: documents, pages, embeddings, labels and benchmark items.

* ``documents``: doc_id, text, lang, source, n_chars
* ``pages``: page_id, url, html
* ``embeddings``: vec_id, embedding
* ``labels``: doc_id, toxic (1 or 0) of some documents
* ``benchmark``: item_id, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
