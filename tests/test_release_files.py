"""The raw file loader on small files with odd lines, made up for the tests."""

from __future__ import annotations

import os
import tempfile

from loanlens.catalog import PERFORMANCE_COLUMNS
from loanlens.sources.files import read_pipe_lines
from loanlens.sources.typed import load_performance


def _line(columns, **values) -> str:
    return "|".join(str(values.get(c, "")) for c in columns)


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_a_line_is_split_once_for_all_its_fields(spark, capsys):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(folder, "historical_data_time_2019Q1.txt", [_line(PERFORMANCE_COLUMNS, LOAN_SEQUENCE_NUMBER="F19Q100000001")])
    load_performance(read_pipe_lines(spark, folder, PERFORMANCE_COLUMNS)).explain("formatted")
    assert capsys.readouterr().out.count("split(") == 1


def test_file_names_come_from_files_and_from_folders_of_parts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for folder, name in (("", "a_2019Q1.txt"), ("b 2_2019Q2.txt", "part-0.txt"), ("FILE=c_2019Q3.txt", "part-0"), ("d", "part-1")):
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        _write(os.path.join(root, folder), name, ["line"])
    files = {r.SOURCE_FILE for r in read_pipe_lines(spark, root, PERFORMANCE_COLUMNS).collect()}
    assert files == {"a_2019Q1.txt", "b 2_2019Q2.txt", "c_2019Q3.txt", "part-1"}
