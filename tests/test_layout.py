"""The library stands alone: it imports no checking code and names no data folder."""

from __future__ import annotations

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _sources(folder):
    return [p for p in (ROOT / folder).rglob("*.py")]


def test_library_names_no_data_folder():
    for p in _sources("feedlens"):
        assert "testdata" not in p.read_text(), p
