"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept, as a stored table, and
returns those it keeps; the last one returns pieces of sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dwellgrid.llm import jobs
from dwellgrid.session import work_dir
from dwellgrid.sources.tables import read_table

STAGES = [
    ("quality rules", jobs.keep_quality),
    ("toxicity", jobs.keep_civil),
    ("near duplicates", jobs.keep_distinct),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
