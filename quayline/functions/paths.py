"""Column expressions for source file paths: `<root>/<year>/<year><subject>.txt`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, regexp_extract, split_part

from quayline.functions.values import matches, parse_year
from quayline.schemas import SUBJECTS


def path_segment(path: Column | str, position: int) -> Column:
    """Return the path segment at a 1-based position, or an empty string if out of range."""
    return split_part(path, lit("/"), lit(position))


def extract_root(path: Column | str) -> Column:
    """Extract the first path segment, which identifies the publishing site."""
    return path_segment(path, 1)


def year_of(path: Column | str) -> Column:
    """Extract the year for a file at any depth under a year directory; null for other files."""
    return parse_year(regexp_extract(path, r"\A[^/]*/([^/]*)/", 1))


def extract_subject(path: Column | str) -> Column:
    """Extract the subject name from a subject file's path."""
    return regexp_extract(path, r"/[0-9]{4}([^/]+)[.]txt\z", 1)


def is_subject_file(path: Column | str, subjects: Sequence[str] = SUBJECTS) -> Column:
    """Check whether a path exactly matches the expected layout for one of `subjects`."""
    unknown = sorted(set(subjects) - set(SUBJECTS))
    if unknown:
        raise ValueError(f"unknown subjects: {', '.join(unknown)}")
    return matches(path, rf"[^/]*/([0-9]{{4}})/\1(?:{'|'.join(subjects)})[.]txt")


def subject_path(
    root: Column | str, year: Column | str, subject: Column | str
) -> Column:
    """Build the expected file path for a subject and year."""
    return format_string("%s/%04d/%04d%s.txt", root, year, year, subject)


def is_part_file(path: Column | str) -> Column:
    """Check whether a path exactly matches `<root>/<dataset>/<name>.csv`."""
    return matches(path, "[^/]*/[^/]*/[^/]*[.]csv")
