"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables,
and processes the previous stage's full output. All but the last return the columns of ``docs``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesprep.llm import jobs
from salesprep.llm.exact_dedup import drop_exact_duplicates
from salesprep.llm.mixing import mix_sources
from salesprep.llm.simhash import drop_near_duplicates
from salesprep.storage.runs import open_run


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return jobs.fit_quality_classifier(docs, sf_dir).keep(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target share of the word count."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and its position in a packed sequence."""
    return jobs.with_checksums(jobs.pack_corpus(docs), "ids")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    If ``output`` is set, tables are retained and a rerun resumes after the last completed stage.
    """
    out = open_run(spark, output, "corpus_pipeline", sf_dir)
    docs = jobs.load_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = out.table(name, partial(stage, spark, docs, sf_dir))
    return docs
