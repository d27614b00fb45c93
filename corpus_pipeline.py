"""From raw documents to packed training sequences.

    spark-submit --py-files crosspaths.zip corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet``. Each stage's result is written as Parquet under
``OUTPUT`` and read back as the next stage's input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crosspaths.llm import stages
from crosspaths.llm.queries import read_table
from crosspaths.session import build_session
from crosspaths.sources.scratch import new_scratch_path

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("pii", stages.replace_personal_data),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences.

    Persisting a corpus to ``output`` requires a configured pseudonymization secret. Without
    ``output``, this is a trial run in the scratch directory and may use a public placeholder.
    """
    if output is not None and not spark.conf.get(stages.SECRET_CONFIG_KEY, None):
        raise ValueError(
            f"set {stages.SECRET_CONFIG_KEY} before writing a corpus to keep"
        )
    docs = read_table(spark, sf_dir, "documents")
    return stages.run_stages(
        STAGES, docs, sf_dir, output or new_scratch_path(spark, "corpus")
    )


def main() -> None:
    """Run the pipeline from the command line. Requires a configured pseudonymization secret."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder in which each stage makes a new subfolder"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
