"""Test that every pipeline stage is applied and that an interrupted run resumes."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesprep.llm import jobs
from tests.helpers import get_data_file_mtimes, stopped_before
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    write_documents,
    read_parquet_rows,
)
from tests.llm.test_simhash import brute_force_near_duplicates


def ids(docs: list[dict]) -> list[int]:
    return sorted(doc["doc_id"] for doc in docs)


@pytest.fixture
def source(medium_source, tmp_path_factory) -> str:
    """Write the sample corpus plus near-duplicates of its ten longest documents."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = read_parquet_rows(medium_source)
    longest = sorted(docs, key=lambda doc: len(doc["text"]))[-10:]
    docs += [
        doc | {"doc_id": doc["doc_id"] + 10**6, "text": doc["text"] + " a"}
        for doc in longest
    ]
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{medium_source}/labels.parquet"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_resumes_and_each_stage_consumes_previous_output(
    spark, source, tmp_path
):
    with stopped_before("simhash_near_dedup"):
        corpus_pipeline.run(spark, source, str(tmp_path))
    mtimes_before_resume = get_data_file_mtimes(tmp_path)
    pieces = corpus_pipeline.run(spark, source, str(tmp_path)).collect()
    assert mtimes_before_resume.items() <= get_data_file_mtimes(tmp_path).items()

    stage_outputs = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    filtered, exact_deduped, near_deduped, mixed = stage_outputs
    originals = {doc["doc_id"]: doc for doc in read_parquet_rows(source)}
    assert all(
        doc == originals[doc["doc_id"]] for output in stage_outputs for doc in output
    )
    assert len(originals) > len(filtered) > len(exact_deduped) > len(near_deduped)

    assert ids(filtered) == ids(
        jobs.quality_scores(spark, source).filter("predicted = 1").collect()
    )
    by_ascending_priority = sorted(
        filtered, key=lambda doc: (len(doc["text"]), -doc["doc_id"])
    )
    assert ids(exact_deduped) == ids(
        {"".join(doc["text"].split()): doc for doc in by_ascending_priority}.values()
    )
    components = brute_force_near_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in exact_deduped]
    )
    assert ids(near_deduped) == sorted({component for _, _, component in components})

    copy_counts = Counter(ids(mixed))
    assert (
        set(copy_counts) < set(ids(near_deduped)) and 1 < max(copy_counts.values()) <= 3
    )
    words_before, words_after = (
        sum(len(doc["text"].split()) for doc in docs) for docs in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, tmp_path, rows):
    nulls = pa.nulls(len(rows), pa.string())
    extra_columns = dict.fromkeys(["source", *CONFLICTING_COLUMN_NAMES.split()], nulls)
    write_documents(tmp_path / "documents.parquet", rows, **extra_columns)
    labels = pa.table({"doc_id": [5, 7, None], "quality": [None, 1, 0]})
    pq.write_table(labels.slice(0, len(rows)), tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in set(rows[3:])
    )
