"""The command-line runner lists every job of the catalogue."""

from __future__ import annotations

from velomart import jobs
from velomart.__main__ import job_names, main


def test_every_catalogue_job_is_listed(capsys):
    names = job_names()
    assert "sales_by_store" in names and "warehouse_refresh" in names
    assert all(callable(getattr(jobs, n)) for n in names)
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == names
