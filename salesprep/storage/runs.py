"""Run metadata that ties an output folder to one run and prevents reuse by another.

Completed tables are never recomputed. This lets an interrupted job resume, but would return
stale results if the job, its parameters or its input had changed in the meantime.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from salesprep.storage.folders import Folder, as_pattern
from salesprep.storage.outputs import Output

RUN_METADATA_FILE = "_run.json"


class StaleOutputError(ValueError):
    """Raised when an output folder holds results for a different job, parameters or input."""


def open_run(
    spark: SparkSession, output: str | None, job: str, source: str, **parameters: object
) -> Output:
    """Open a batch job's output folder, tied to its parameters and to the files in ``source``."""
    output_folder = Output.at(spark, output)
    if output is not None:
        _register_run(
            output_folder,
            {
                "job": job,
                **parameters,
                "input": _summary(Folder(spark, source), output_folder),
            },
        )
    return output_folder


def open_incremental_run(
    spark: SparkSession, output: str | None, job: str, **parameters: object
) -> Output:
    """Open an incremental job's output folder, tied to its parameters but not to its input."""
    output_folder = Output.at(spark, output)
    if output is not None:
        _register_run(output_folder, {"job": job, **parameters})
    return output_folder


def _register_run(output_folder: Output, metadata: dict) -> None:
    metadata = json.loads(json.dumps(metadata, default=list))
    output_folder.write_json(RUN_METADATA_FILE, metadata)
    stored = output_folder.read_json(RUN_METADATA_FILE)
    if changed_keys := [key for key in metadata if stored.get(key) != metadata[key]]:
        diff = ", ".join(
            f"{key} was {stored.get(key)!r}, not {metadata[key]!r}"
            for key in changed_keys
        )
        raise StaleOutputError(
            f"{output_folder.path} belongs to another run ({diff}): take a new folder"
        )


def _summary(source: Folder, output_folder: Output) -> dict:
    """Fingerprint the input files without opening them.

    Returns the file count, total size and a checksum of paths, sizes and modification times.
    """
    files = source.spark.read.load(
        as_pattern(source.path), "binaryFile", recursiveFileLookup=True
    )
    if output_folder.path.startswith(f"{source.path}/"):
        files = files.filter(~F.col("path").startswith(f"{output_folder.path}/"))
    checksum = "bit_xor(xxhash64(path, length, modificationTime)) AS checksum"
    return (
        files.selectExpr("count(*) AS files", "sum(length) AS bytes", checksum)
        .first()
        .asDict()
    )
