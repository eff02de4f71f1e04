"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Each stage's operator defines how it handles nulls, empty text, duplicate rows and empty
tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from quaymark.llm import stages
from quaymark.llm.documents import stored
from quaymark.llm.queries import read_table
from quaymark.session import start_session
from quaymark.sources.scratch import Scratch

STAGES = [
    ("quality_filter", stages.keep_good_documents),
    ("line_dedup", stages.cut_boilerplate),
    ("near_dedup", stages.drop_near_copies),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in the shared scratch directory."""
    scratch = Scratch(spark)
    docs_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = stored(stage(spark, docs_df, sf_dir), scratch)
    return docs_df


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
