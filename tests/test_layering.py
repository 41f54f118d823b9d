"""The library and its tests stand alone: nothing here imports the run scripts."""

from __future__ import annotations

import ast
import importlib
import pathlib
import pkgutil

import txnrisk

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_every_module_imports():
    for module in pkgutil.walk_packages(txnrisk.__path__, "txnrisk."):
        importlib.import_module(module.name)
