"""Five-stage preprocessing pipeline that turns raw documents into token IDs.

Each stage takes `(spark, docs, data_dir)`, where `docs` is the previous stage's output. All but the
last preserve the input schema and recompute `n_chars` when the text changes. Null, empty and
duplicate rows are handled as documented in `offermill.llm`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from offermill.llm import stages
from offermill.llm.queries import read_table
from offermill.workspace import stored

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_passages),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
