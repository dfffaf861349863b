"""CSV readers on malformed lines, empty text and NULLs, and the single-file sink."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T
from crashlens.sources.sinks import save_single_csv

# Made-up lines: well-formed, short, long, empty, quoted, badly escaped.
LINES = [
    "k,u,v",
    "1,1,ok",
    "2,1",
    "3,1,x,extra",
    "4,1,",
    '5,1,""',
    "z,1,badkey",
    '6,1,"a, b"',
    '7,1,"say ""hi"", ok"',
]


def _write(tmp_path, lines, name="in.csv"):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_single_file_sink_empty_input_writes_header(spark, tmp_path):
    out = str(tmp_path / "empty")
    save_single_csv(spark.createDataFrame([], "id int, s string"), out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["id,s"]
