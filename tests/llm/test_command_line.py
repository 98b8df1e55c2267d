"""Tests for running corpus jobs from the command line."""

from __future__ import annotations

from quayflow.llm.__main__ import build_parser, run_job
from tests.compare import collect_rows
from tests.llm.test_fixity import ARCHIVE


def test_runs_job_on_input_tables(spark, port, data_root):
    argv = [
        "document_secrets",
        "--input",
        str(data_root / "sf0.001"),
        "--output",
        str(port.output / "secrets"),
    ]
    run_job(spark, build_parser().parse_args(argv))
    assert port.read("secrets").count() == 200


def test_runs_fixity_audit_on_replica_directories(spark, port):
    replica_dirs = [port.source / name for name in "ab"]
    for replica_dir, content in zip(replica_dirs, (ARCHIVE, ARCHIVE[:-1]), strict=True):
        replica_dir.mkdir(parents=True)
        (replica_dir / "crawl.warc").write_bytes(content)
    argv = [
        "archive_fixity",
        *replica_dirs,
        "--trusted",
        replica_dirs[0],
        "--output",
        port.output / "audit",
    ]
    run_job(spark, build_parser().parse_args(map(str, argv)))
    report = collect_rows(port.read("audit"), "replica", "status")
    assert report == [
        (str(replica_dirs[0]), "intact"),
        (str(replica_dirs[1]), "altered"),
    ]
