"""Every module imports without a running Spark session."""

from __future__ import annotations

import os
import subprocess
import sys

import lakeloom


def test_all_modules_import_without_a_session():
    code = (
        "import importlib, pkgutil, lakeloom\n"
        "for m in pkgutil.walk_packages(lakeloom.__path__, 'lakeloom.'):\n"
        "    importlib.import_module(m.name)\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(lakeloom.__file__)))
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr
