"""The library imports on its own, without anything else in the repository."""

import os
import subprocess
import sys

import tillbook

IMPORT_ALL = """
import importlib, pkgutil, sys, tillbook
for module in pkgutil.walk_packages(tillbook.__path__, "tillbook."):
    importlib.import_module(module.name)
assert not [name for name in sys.modules if name.split(".")[0] == "_checks"]
"""


def test_library_modules_import_alone():
    root = os.path.dirname(os.path.dirname(tillbook.__file__))
    done = subprocess.run(
        [sys.executable, "-c", IMPORT_ALL], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
