"""The command-line entry point lists jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, timeout=600):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "shopstream", *args], capture_output=True, text=True,
                          timeout=timeout, env=env, cwd=ROOT)


def test_job_writes_parquet(small_dir, work_dir):
    out = os.path.join(work_dir, "sizes")
    done = _run("job", "category_sizes", "--tables", small_dir, "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["category_name", "product_count"]
    assert table.num_rows > 0


def test_compact_on_an_empty_folder(work_dir):
    done = _run("compact", "--log", os.path.join(work_dir, "missing"), "--keys", "productid")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "nothing to compact" in done.stdout
