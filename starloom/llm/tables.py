"""Tables in a corpus directory, each stored as ``<name>.parquet``.

documents       doc_id, text, lang, source, n_chars
pages           page_id, url, html
benchmark       item_id, text
conversations   conv_id, turn, role, text
embeddings      vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
