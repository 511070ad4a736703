"""Fault injection helpers that fail a job just before or after it publishes a table manifest."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from walletgrade.storage import files


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Fail every write to ``table`` just before its manifest is published."""
    original_create_file = files.create_file

    def fail_before_manifest(spark, path, content):
        if f"/{table}/_manifests/" in path:
            raise Stopped(table)
        original_create_file(spark, path, content)

    with patch.object(files, "create_file", fail_before_manifest):
        yield


@contextmanager
def stop_after_publishing(table: str) -> Iterator[None]:
    """Fail every write to ``table`` just after its manifest is published."""
    original_create_file = files.create_file

    def fail_after_manifest(spark, path, content):
        original_create_file(spark, path, content)
        if f"/{table}/_manifests/" in path:
            raise Stopped(table)

    with patch.object(files, "create_file", fail_after_manifest):
        yield
