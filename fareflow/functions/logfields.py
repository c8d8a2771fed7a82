"""Fields of benchmark log lines.

A run appends lines such as ``Time: 10.90 seconds, RAM: 40.39 Mb.``.  A value
counts only when written as digits, a point and digits right after its label,
so ``Time: 11 seconds`` is not a reading.  The fields may come in either order
and the line may carry other text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the two readings: the label, a space, then digits.digits.
TIME_PATTERN = r"Time: (\d+\.\d+)"
RAM_PATTERN = r"RAM: (\d+\.\d+)"
# File name without folders and without the .txt extension.
TXT_STEM_PATTERN = r"([^/]*)\.txt$"


def _first(line: Column, pattern: str) -> Column:
    hit = F.regexp_extract(line, pattern, 1)
    return F.when(hit != "", hit.try_cast("double"))


def time_reading(line) -> Column:
    return _first(F.col(line) if isinstance(line, str) else line, TIME_PATTERN)


def ram_reading(line) -> Column:
    return _first(F.col(line) if isinstance(line, str) else line, RAM_PATTERN)


def txt_stem(path) -> Column:
    """Experiment name of a ``.txt`` log file; null for other files."""
    p = F.col(path) if isinstance(path, str) else path
    stem = F.regexp_extract(p, TXT_STEM_PATTERN, 1)
    return F.when(p.rlike(r"\.txt$"), stem)


def format_log_line(seconds: float, ram_mb: float) -> str:
    """The line a benchmark run appends to its log."""
    return f"Time: {seconds} seconds, RAM: {ram_mb} Mb.\n"
