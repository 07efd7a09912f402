"""Versioned outputs: an overwrite commits a new numbered directory and never deletes older ones.

``path/v000001``, ``path/v000002`` and so on each hold one write attempt, and readers use the latest
with a success marker. A job that fails midway therefore leaves the previous output readable, and a
job can read the table it is overwriting. Concurrent writers to the same path are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from reelcast.sources.filesystem import create_file, exists, glob_names, glob_paths

_VERSION_DIGITS = 6
_SUCCESS_MARKER = "_SUCCESS"
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS + "*"


def _is_version_name(name: str) -> bool:
    return name[0] == "v" and len(name) > _VERSION_DIGITS and name[1:].isdigit()


def _parse_version_number(name: str) -> int:
    return int(name[1:])


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        map(
            _parse_version_number,
            filter(_is_version_name, glob_names(spark, path, _VERSION_GLOB)),
        )
    )


def _version_path(path: str, version: int) -> str:
    return f"{path}/v{version:0{_VERSION_DIGITS}d}"


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of all committed versions, oldest first."""
    markers = glob_paths(spark, f"{path}/{_VERSION_GLOB}/{_SUCCESS_MARKER}")
    names = (marker.split("/")[-2] for marker in markers)
    return [
        _version_path(path, version)
        for version in sorted(
            map(_parse_version_number, filter(_is_version_name, names))
        )
    ]


def get_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or ``None`` if there is none."""
    version_dirs = (
        _version_path(path, version)
        for version in reversed(_list_version_numbers(spark, path))
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/{_SUCCESS_MARKER}")
        ),
        None,
    )


def has_unversioned_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains anything besides version directories and hidden files."""
    return not all(map(_is_version_name, glob_names(spark, path, "[^._]*")))


def list_child_versions(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the committed versions of every output in a directory, using a single glob."""
    markers = glob_paths(spark, f"{parent_dir}/*/{_VERSION_GLOB}/{_SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version of ``path``, or ``path`` itself if there is none."""
    return get_latest_version(spark, path) or path


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of the next version, and commit it if the block exits without an error."""
    version_dir = _version_path(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    if not exists(spark, f"{version_dir}/{_SUCCESS_MARKER}"):
        create_file(spark, f"{version_dir}/{_SUCCESS_MARKER}")
