"""A training corpus from raw documents: filtered, free of near duplicates, redacted, mixed and packed.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
works on all rows that the step before kept; ``run`` applies them one after
the other to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.llm.corpus import mix_corpus, pack_corpus, reject_low_quality, remove_near_duplicates, remove_personal_data
from tapline.llm.stages import stored
from tapline.sources.tables import read_table

STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", remove_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``; each result is written and read again as the next one's input."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
