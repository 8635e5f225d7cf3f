"""Prepare text corpora for training language models.

The operators below work on any DataFrame. ``salesprep.llm.jobs`` applies them to stored tables.
"""

from pyspark import cloudpickle

import salesprep
from salesprep.llm.exact_dedup import deduplicate_files, drop_exact_duplicates
from salesprep.llm.language import LanguageIdentifier
from salesprep.llm.lattice import PieceModel
from salesprep.llm.license_templates import Template
from salesprep.llm.licenses import scan_licenses
from salesprep.llm.likelihood import score_likelihood
from salesprep.llm.mixing import mix_sources
from salesprep.llm.neighbours import MultiIndex
from salesprep.llm.packing import assemble_sequences, pack_documents
from salesprep.llm.pii import PiiTagger
from salesprep.llm.quality import QualityClassifier
from salesprep.llm.simhash import cluster_near_duplicates, drop_near_duplicates
from salesprep.llm.tokenizing import Encoder, WordEncoder, read_vocabulary

# Pickle UDF code by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(salesprep)

__all__ = [
    "Encoder",
    "LanguageIdentifier",
    "MultiIndex",
    "PieceModel",
    "PiiTagger",
    "QualityClassifier",
    "Template",
    "WordEncoder",
    "assemble_sequences",
    "cluster_near_duplicates",
    "deduplicate_files",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "mix_sources",
    "pack_documents",
    "read_vocabulary",
    "scan_licenses",
    "score_likelihood",
]
