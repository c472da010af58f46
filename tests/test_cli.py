import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    out = subprocess.run(
        [sys.executable, "-m", "spendlens", *args], cwd=ROOT, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    return json.loads([line for line in out.stdout.splitlines() if line.startswith("{")][-1])


def test_simulate_then_report_from_the_command_line(small_dir, tmp_path):
    facts = str(tmp_path / "facts")
    first = run(
        "simulate", "--campaigns", os.path.join(small_dir, "campaigns.parquet"), "--output", facts,
        "--rows", "5000", "--seed", "3", "--end-date", "2025-01-01",
        "--prefix", str(tmp_path / "rep") + "/", "--run-id", "a",
    )
    assert first["total"] == 5000 and first["report"].endswith("/rep/a")
    again = run("report", "--input", facts, "--prefix", str(tmp_path / "rep") + "/", "--run-id", "b")
    assert {k: again[k] for k in ("total", "inefficient", "alert")} == {
        k: first[k] for k in ("total", "inefficient", "alert")
    }
