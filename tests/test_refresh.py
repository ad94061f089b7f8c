"""Reports refreshed file by file equal full runs, and earlier files are never needed again."""

from __future__ import annotations

from fractions import Fraction

import pytest
from contrail import session
from contrail.plans import bundle, jobs, refresh
from contrail.sources.flights import type_flights

FILES = [f"{year}.csv.bz2" for year in (1999, 2000, 2001, 2004)]


def full_run(raw):
    """Each report over all rows, as a dictionary from its key."""
    typed = type_flights(raw).cache()
    found = {}
    for report in bundle.REPORTS:
        rows = report.build(typed).collect()
        found[report.name] = {tuple(str(row[c]) for c in report.keys): row[report.value] for row in rows}
    return found


def published(spark, out):
    found = {report.name: {} for report in bundle.REPORTS}
    exact = {report.name: {} for report in bundle.REPORTS}
    for row in refresh.current_reports(spark, out).collect():
        found[row.report][tuple(row.key)] = row.value
        exact[row.report][tuple(row.key)] = Fraction(row.top, row.bottom)
    return found, exact


def test_each_file_brings_the_reports_up_to_date(spark, odd_dir, scratch, monkeypatch):
    raw, out = jobs.raw_flights(spark, odd_dir), f"{scratch}/refresh"
    before = {report.name: {} for report in bundle.REPORTS}
    for number, name in enumerate(FILES):
        arrived = raw.where(raw.source_file == name)  # the earlier files are gone
        if number == 2:
            move = session._move
            monkeypatch.setattr(session, "_move", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):  # a stop just before the results appear
                refresh.refresh_reports(arrived, out)
            monkeypatch.setattr(session, "_move", move)
        changes = {(r.source_file, r.report): tuple(r)[2:] for r in refresh.refresh_reports(arrived, out).collect()}
        assert len(changes) == 5 * (number + 1)
        found, exact = published(spark, out)
        for report, rows in full_run(raw.where(raw.source_file.isin(FILES[: number + 1]))).items():
            assert found[report] == pytest.approx(rows), (name, report)
            old, new = before[report], exact[report]
            changed = sum(new[key] != old[key] for key in new.keys() & old.keys())
            assert changes[name, report] == (len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed)
        before = exact


def test_nothing_to_take_in(spark, odd_dir, scratch):
    assert refresh.refresh_reports(jobs.raw_flights(spark, odd_dir).where("false"), f"{scratch}/none").count() == 0
