"""Stored tables follow their inputs."""

from __future__ import annotations

import os

from shipwise.plans.store import fingerprint


def test_a_changed_file_inside_a_folder_changes_the_fingerprint(spark, tmp_path):
    folder = tmp_path / "order_items.parquet" / "day=1"
    folder.mkdir(parents=True)
    (folder / "part.parquet").write_bytes(b"1234")
    before = fingerprint(spark, str(tmp_path), ["order_items"])
    assert fingerprint(spark, str(tmp_path), ["order_items"]) == before
    (folder / "part.parquet").write_bytes(b"4321")
    os.utime(folder / "part.parquet", (1, 1))
    assert fingerprint(spark, str(tmp_path), ["order_items"]) != before
