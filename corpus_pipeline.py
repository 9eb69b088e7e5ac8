"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing
`documents`, `labels` and `benchmark`, and processes the full output of the previous stage. All
stages preserve their input columns, and the last adds `epoch`. Null text is treated as empty,
other nulls and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm import mixing
from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.markov import build_training_samples, fit_markov
from threadmill.llm.quality import drop_low_quality
from threadmill.llm.queries import SOURCE_WEIGHTS, train_quality_model, read_table
from threadmill.llm.secrets import mask_secrets
from threadmill.llm.simhash import drop_near_duplicates
from threadmill.runtime import new_scratch_path, scratch_scope
from threadmill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return mask_secrets(docs, fit_markov(build_training_samples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, preserving the total word count."""
    sizes_df = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes_df, mixing.repeating_weights(sizes_df, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        # Delete a stage's temporary tables, such as its index, once its output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn a corpus folder into a training mix.")
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
