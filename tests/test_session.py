"""The folder for intermediate tables, in sessions with and without the setting."""

from __future__ import annotations

import subprocess
import sys
import textwrap


def _run(body: str, tmp_path) -> str:
    script = "from leaguecast.session import *\n" + textwrap.dedent(body)
    done = subprocess.run([sys.executable, "-c", script, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout.strip().splitlines()[-1]


def test_session_without_the_setting_still_cuts_lineage(tmp_path):
    out = _run("print(cut_lineage(build_session('local[1]').range(3)).count())", tmp_path)
    assert out == "3"


def test_folder_set_on_the_context_is_used(tmp_path):
    body = """
        import sys
        spark = build_session('local[1]')
        spark.sparkContext.setCheckpointDir(sys.argv[1])
        first = checkpoint_dir(spark)
        print(sys.argv[1] in first and checkpoint_dir(spark) == first)
    """
    assert _run(body, tmp_path) == "True"
