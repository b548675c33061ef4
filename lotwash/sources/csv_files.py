"""Discover the CSV files in a folder, map them to datasets and report skipped files.

The dataset name is the first token of a file's relative path: ``train`` for ``train/a.csv`` and
``sample`` for ``sample_submission.csv.gz``.
"""

import logging
import re
from collections.abc import Mapping

from lotwash.sources.files import Folder, escape_glob

log = logging.getLogger(__name__)

# Matched case-insensitively.
CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2", ".csv.zst")

FILE_PATTERN = "*{%s}" % re.sub(
    "[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", ",".join(CSV_EXTENSIONS)
)
DATASET_NAME_REGEX = "^[^/._-]*"

_SUCCESS_MARKER = "_SUCCESS"


def get_dataset_name(file_name: str) -> str:
    """Return the name of the dataset that a file belongs to."""
    return re.match(DATASET_NAME_REGEX, file_name)[0]


def get_dataset_glob(folder: Folder, dataset: str | None) -> str:
    """Return a glob for one dataset's files, or for the whole folder if ``dataset`` is None."""
    root_glob = escape_glob(folder.path)
    return (
        root_glob
        if dataset is None
        else f"{root_glob}/{escape_glob(dataset)}{{,[._-]*}}"
    )


def list_files(folder: Folder, dataset: str | None = None) -> dict[str, str | None]:
    """Map each file name to the reason it is skipped, or to None if it is read.

    The reasons are 'not_csv', 'unknown_compression' and 'hidden'. The last also applies to folders.
    """

    def get_skip_reason(name: str) -> str | None:
        if name.lower().endswith(CSV_EXTENSIONS):
            return None
        return (
            "unknown_compression"
            if re.search(r"(?i)\.csv\.[^/]+$", name)
            else "not_csv"
        )

    files = {name: get_skip_reason(name) for name in folder.find("*")}
    files |= dict.fromkeys(folder.hidden(), "hidden")
    return {
        name: files[name]
        for name in sorted(files)
        if dataset in (None, get_dataset_name(name))
    }


def log_skipped_files(folder: Folder, files: Mapping[str, str | None]) -> None:
    """Log a warning for each skipped file from ``list_files``, except ``_SUCCESS`` markers."""
    for name, skip_reason in files.items():
        if skip_reason and name.rpartition("/")[2] != _SUCCESS_MARKER:
            log.warning("%s/%s is not read: %s.", folder.path, name, skip_reason)
