"""Read inputs specified as comma-separated lists of glob patterns.

Patterns use Hadoop glob syntax: ``*``, ``?``, ``[set]`` and ``{either,or}``, none of which matches
a slash. A backslash escapes the next character. A pattern selects matching files and all files
under matching directories, each once; a file selected by two patterns is read twice.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit

from ludorec.operators.joins import union_all
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources import text

PATTERN_COLUMNS = ["input_name", "pattern_no", "pattern"]

_TOKEN = re.compile(r"\\.|\[[!^]?[^\]]+\]|.", re.DOTALL)
_WILDCARDS = {"*": "[^/]*", "?": "[^/]", "{": "(?:"}
_IN_BRACES = {",": "|", "}": ")"}


def scan_patterns(
    root: Location, inputs: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Scan named inputs, tagging each line with ``input_name``, ``pattern_no`` and ``pattern``.

    Each pattern is a full URI or a path relative to ``root``. If ``root`` is an export, patterns
    are matched against each file's ``input_path/file_name``. Patterns with no matches are reported.
    """
    schema = f"{text.SCAN_SCHEMA}, input_name STRING, pattern_no INT, pattern STRING"
    scans = [create_local_relation(root.spark, [], schema)]
    for name, pattern_list in inputs.items():
        for pattern_no, pattern in enumerate(split_patterns(pattern_list)):
            if (scan := _scan_pattern(root, pattern, strict)) is None:
                text.report_incomplete(
                    f"{pattern} of input {name} matches nothing", strict
                )
            else:
                labels = map(lit, (name, pattern_no, pattern))
                scans.append(scan.withColumns(dict(zip(PATTERN_COLUMNS, labels))))
    return union_all(scans)


def to_input_scan(scan: DataFrame) -> DataFrame:
    """Convert a pattern scan to a plain input scan whose file names sort in pattern order."""
    file_name = format_string("%04d:%s/%s", "pattern_no", *text.FILE)
    renamed = scan.withColumns(
        {"input_path": col("input_name"), "file_name": file_name}
    )
    return renamed.drop(*PATTERN_COLUMNS)


def split_patterns(pattern_list: str) -> list[str]:
    """Split a comma-separated pattern list, ignoring commas inside braces or brackets."""
    patterns, depth = [""], 0
    for token in _TOKEN.findall(pattern_list):
        depth = max(depth + (token == "{") - (token == "}"), 0)
        if token == "," and not depth:
            patterns.append("")
        else:
            patterns[-1] += token
    return list(filter(None, patterns))


def glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regex matching the paths of the files it selects."""
    parts, depth = [], 0
    for token in _TOKEN.findall(pattern.rstrip("/")):
        if token[0] == "[" and len(token) > 1:
            char_class = re.sub(r"[\[&]", r"\\\g<0>", re.sub("^!", "^", token[1:-1]))
            parts.append(f"(?!/)[{char_class}]")
        else:
            replacements = _WILDCARDS | _IN_BRACES if depth else _WILDCARDS
            parts.append(replacements.get(token) or re.escape(token[-1]))
        depth = max(depth + (token == "{") - (token == "}"), 0)
    if depth:
        raise ValueError(f"{pattern} lacks a closing brace")
    return f"^{''.join(parts)}(?![^/])"


def _scan_pattern(root: Location, pattern: str, strict: bool) -> DataFrame | None:
    if text.is_export(root):
        scan = text.scan_export(
            root, concat_ws("/", *text.FILE).rlike(glob_to_regex(pattern))
        )
        return None if scan.isEmpty() else scan
    matches = root.glob(pattern)
    return text.scan_tree(root, matches, strict) if matches else None
