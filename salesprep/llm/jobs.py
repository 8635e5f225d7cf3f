"""Jobs that apply each operator to a full table in a source folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm.exact_dedup import deduplicate_files
from salesprep.llm.language import LanguageIdentifier
from salesprep.llm.lattice import PieceModel
from salesprep.llm.license_templates import NAMING_PHRASES
from salesprep.llm.licenses import scan_licenses
from salesprep.llm.likelihood import score_likelihood
from salesprep.llm.mixing import mix_sources
from salesprep.llm.neighbours import MultiIndex
from salesprep.llm.packing import pack_documents
from salesprep.llm.pii import PiiTagger
from salesprep.llm.pii_patterns import PATTERN_KINDS
from salesprep.llm.quality import KEEP_THRESHOLD, QualityClassifier
from salesprep.llm.simhash import cluster_near_duplicates
from salesprep.llm.tokenizing import WordEncoder, read_vocabulary

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2


def load_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the documents."""
    docs = load_corpus_table(spark, source)
    held_out = _in_fold(0, of=5)
    predicted = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def nearest_neighbours(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` cosine neighbours of embeddings with ids divisible by ``query_every``."""
    embeddings = load_corpus_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return MultiIndex.build(embeddings).search(queries, k)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clustered = cluster_near_duplicates(load_corpus_table(spark, source))
    return clustered.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """List the licences detected in each document.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only ``NAMING_PHRASES`` matches.
    ``labels`` and the maximum ``score`` cover all templates.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAMING_PHRASES)
    )
    return (
        scan_licenses(load_corpus_table(spark, source))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels(F.col("base")).alias("base_labels"),
            format_labels(F.col("matches")).alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 75% of the labels."""
    docs = load_corpus_table(spark, source)
    scored = fit_quality_classifier(docs, source).score(docs)
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_quality_holdout().alias("held_out"), "score", predicted
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """List the PII spans in each document, formatted as kind:start:end.

    The counts and ``base_sha256`` cover only pattern matches; ``spans`` covers all detections.
    """

    def format_spans(column: str) -> Column:
        formatted = F.transform(
            column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    docs = load_corpus_table(spark, source)
    tagged = PiiTagger.fit(docs).find(docs)
    return tagged.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_duplicate_groups(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map each document to the one kept from its duplicate group. Rerun to ingest new files."""
    return deduplicate_files(spark, f"{source}/documents.parquet", output).drop(
        "file", "row"
    )


def likelihood_scores(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute every document's log probability with a model trained on 90% of the documents."""
    vocabulary = read_vocabulary(spark, SCORING_VOCABULARY, tokenizer_dir)
    model = PieceModel.from_sentencepiece(vocabulary)
    return score_likelihood(load_corpus_table(spark, source), model, _in_fold(0, of=10))


def packed_sequences(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, replacing each chunk's ids with a checksum."""
    return with_checksums(pack_corpus(load_corpus_table(spark, source), tokenizer_dir))


def source_mix(spark: SparkSession, source: str, *, seed: int = 0) -> DataFrame:
    """Report the word count sampled per document, with source weights cycling through 1, 2, 3."""
    report = mix_sources(
        load_corpus_table(spark, source), SOURCE_WEIGHTS, seed=seed
    ).report()
    columns = ["size", "source_size", "target", "taken", "copies", "source"]
    return report.select(F.col("id").alias("doc_id"), *columns)


def fit_quality_classifier(docs: DataFrame, source: str) -> QualityClassifier:
    """Fit a quality classifier on ``docs`` using the source folder's training labels."""
    labels = load_corpus_table(docs.sparkSession, source, "labels")
    return QualityClassifier.fit(docs, labels.filter(~_in_quality_holdout()))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` using the corpus tokenizer and return the chunks with their token ids."""
    definition = read_vocabulary(docs.sparkSession, PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, WordEncoder(definition), END_ID)


def with_checksums(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each chunk's placement and the CRC-32 of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_columns = ["doc_tokens", "sequence_id", "offset", "padded_length"]
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_columns, *extra_columns
    )


def _in_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given holdout fold. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))
