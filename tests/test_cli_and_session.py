"""Command-line arguments and the shared working folder."""

from __future__ import annotations

from postpulse import cli
from postpulse.operators.posts import HEALTH_TERMS
from postpulse.session import new_run_dir, shared_dir


def test_cli_parses_terms_and_formats():
    args = cli._parser().parse_args(["trends", "--posts", "p", "--out", "o", "--checkpoint", "c", "food", "healthy food"])
    assert args.job == "trends" and args.terms == ["food", "healthy food"] and not args.once
    args = cli._parser().parse_args(["archive", "--posts", "p", "--out", "o", "--checkpoint", "c",
                                     "--format", "csv", "--once"])
    assert args.format == "csv" and args.once and args.terms == []
    assert len(HEALTH_TERMS) == 6


def test_run_folders_live_under_the_session_checkpoint_dir(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(base + "/") and second.startswith(base + "/") and first != second
