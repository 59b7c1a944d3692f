"""Versioned datasets that are replaced atomically on any file system or object store.

Each attempt writes a new ``version=<number>`` directory, followed by a commit marker that records its provenance.
Directories without a marker are ignored, so commits do not rely on renames. Readers of earlier versions are
unaffected; the dataset's owner is responsible for expiring old versions.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chainsieve.sources.files import Folder

FINISHED_MARKER = "_FINISHED"


@contextmanager
def new_version(
    spark: SparkSession, dataset: str, made_from: Mapping | None = None
) -> Iterator[str]:
    """Yield the path of a new dataset version and commit it if the block succeeds."""
    folder = Folder(spark, dataset)
    with folder.attempt(
        f"version={max(folder.numbers('version'), default=0) + 1}"
    ) as path:
        yield path
        Folder(spark, path).write_note(FINISHED_MARKER, made_from or {})


def _find_latest_finished_version(folder: Folder) -> tuple[str | None, dict | None]:
    for version in reversed(folder.numbers("version")):
        if (
            made_from := folder.read_note(f"version={version}/{FINISHED_MARKER}")
        ) is not None:
            return folder / f"version={version}", made_from
    return None, None


def is_versioned(spark: SparkSession, dataset: str) -> bool:
    """Return whether the dataset has any version directory, committed or not."""
    return bool(Folder(spark, dataset).numbers("version"))


def resolve_current_version(spark: SparkSession, dataset: str) -> str:
    """Return the path of the latest committed version, or the dataset path if it is unversioned."""
    if not is_versioned(spark, dataset):
        return str(dataset)
    path, _ = _find_latest_finished_version(Folder(spark, dataset))
    if path is None:
        raise FileNotFoundError(f"{dataset} has no finished version")
    return path


def ensure_version(
    spark: SparkSession, dataset: str, made_from: Mapping, write: Callable[[str], None]
) -> str:
    """Return the current version's path, first calling ``write`` to create a new one unless ``made_from`` matches.

    ``made_from`` holds the inputs and parameters that the content depends on, as plain JSON values.
    """
    path, stored_provenance = _find_latest_finished_version(Folder(spark, dataset))
    if stored_provenance != made_from:
        with new_version(spark, dataset, made_from) as path:
            write(path)
    return path
