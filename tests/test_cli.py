"""The command-line entry lists every job of the catalog."""

from reelrank.__main__ import main
from reelrank.plans.catalog import JOBS


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
