"""Jobs give the same output when task attempts are lost part-way and retried.

The run needs a session that retries failed tasks, which the shared test
session does not, so it happens in a separate Python process.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent


def test_text_jobs_survive_failed_task_attempts(odd_dir):
    scratch = tempfile.mkdtemp(prefix="run-")
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), env.get("PYTHONPATH")) if p)
    done = subprocess.run(
        [sys.executable, str(Path(__file__).with_name("retry_runs.py")), odd_dir, scratch],
        capture_output=True,
        text=True,
        env=env,
        timeout=900,
    )
    assert done.returncode == 0, done.stderr[-4000:]
    report = json.loads(done.stdout.strip().splitlines()[-1])
    assert report["failed_attempts"] >= 3, report
    assert all(n > 0 for n in report["rows"].values()), report
    for output in ("left", "left_quarantine", "inner", "positioned"):
        assert report[output], f"{output} differs after retries: {report}"
