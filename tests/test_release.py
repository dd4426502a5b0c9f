"""The daily run against the jobs it publishes the results of."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import archives as A
from ballotlens.plans import release
from ballotlens.sources.tables import log_archives
from tests.helpers import rows_of, write_table
from tests.test_archives import ARCHIVE_SCHEMA, ARCHIVES

JOBS = {
    "log_lines": A.archive_log_lines, "vote_sessions": A.vote_sessions_from_archives, "fast_votes": A.fast_vote_report_from_archives,
    "registry": A.zone_registry_from_archives, "quarantine": A.archive_quarantine,
}


def test_a_release_holds_the_results_of_all_jobs(spark, tmp_path, monkeypatch):
    folder = write_table(str(tmp_path / "in"), "log_archives", ARCHIVES, ARCHIVE_SCHEMA)
    archives, root = log_archives(spark, folder), str(tmp_path / "out")
    first = release.publish_release(archives.where("archive_id < 3"), root)
    small = rows_of(first)

    # A run that stops half-way changes nothing for readers.
    with monkeypatch.context() as patch:
        patch.setattr(release, "distinct_assignments", lambda rows: rows.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            release.publish_release(archives, root)
    assert rows_of(release.current_manifest(spark, root)) == small

    manifest = release.publish_release(archives.orderBy(F.desc("archive_id")), root)
    tables = release.read_release(spark, root)
    assert set(tables) == set(JOBS)
    for name, job in JOBS.items():
        assert rows_of(tables[name]) == rows_of(job(spark, folder)), name
    counts = {(r.table_name, r.part): r.row_count for r in manifest.collect()}
    assert counts["fast_votes", None] == 0 and counts["vote_sessions", "2024_2t_CE"] == tables["vote_sessions"].count()
    assert counts["registry", "AC"] == 1 and counts["registry", None] == 1
    assert sum(n for (name, _), n in counts.items() if name == "log_lines") == tables["log_lines"].count()
    again = release.publish_release(archives, root)
    assert rows_of(again.drop("location")) == rows_of(manifest.drop("location"))
