"""Tests for the command-line interface."""

import pytest

from hearthmark.cli import JOBS, build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
