"""CLI tests for the batch jobs, covering exit codes and exact output files."""

import datetime as dt
import itertools
import subprocess
import sys
from pathlib import Path

import pytest

from tallyworks import cli
from tallyworks.jobs.ingest import current_readings
from tallyworks.sources.tables import read_table
from tests.helpers import write_text

# All input data, including the addresses, is synthetic.
BOOK = ["The whale, the  ocean", "", "Death of the whale. of the"]

ADDRESSES = [
    "1,Ann,Ely, West",
    "2,Bo,Ely,West,9",
    "3,Cy,Ely,East",
    "4,Di,Ely,East",
    "5,Ed,,N",
    "x",
]

READINGS = [
    "Region,Country,State,City,Month,Day,Year,AvgTemperature",
    "Asia,Jordan,,Port,3,1,2011,60",
    "ASIA,Jordan,,Port,03,2,2012,70.25",
    "Asia,Jordan,,Port,11,1,2012,-99",
    "Asia,Jordan,,Dune,11,1,2012,80",
    "Europe,aland,,Hill,1,1,2001,2.675",
    "Europe,aland,,Vale,1,1,2000,30",
    "Africa,Bland,,Bay,1,1,2000,90",
    "America,US,One,Twin,1,1,2000,40",
    "America,US,Two,Twin,1,1,2000,50",
    "America,US,Two,Yard,1,1,2000,70",
]

CAPITALS = [
    "country,capital,kind",
    "Jordan,Port,seat",
    "aland,Hill,seat",
    "aland,VALE,second",
]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def files(tmp_path):
    return lambda *inputs: [
        write_text(tmp_path / f"in{n}", lines) for n, lines in enumerate(inputs)
    ]


def make_reading(city, day, temp, received_day, region="Asia", state=None):
    return (
        region,
        "Aland",
        state,
        city,
        1,
        day,
        2012,
        temp,
        dt.datetime(2012, 2, received_day),
    )


NEW_FOLDER_JOBS = {
    "word-count": (
        [BOOK],
        [
            "\t2",
            "Death\t1",
            "The\t1",
            "ocean\t1",
            "of\t2",
            "the\t3",
            "whale,\t1",
            "whale.\t1",
        ],
    ),
    "keyword-count": ([BOOK], ["ocean\t1", "whale\t2"]),
    "initial-letters": ([BOOK], ["d\t1", "o\t3", "t\t4", "w\t2"]),
    "state-count": ([ADDRESSES], ["East\t2", "N\t1", "West\t2"]),
    "top-state": ([ADDRESSES[:3]], ["West\t2"]),
    "monthly-temperature": ([READINGS], ["Jordan\t03\t65.125", "Jordan\t11\t80.0"]),
    "capital-max-last-listed": (
        [READINGS, CAPITALS],
        ["Jordan\tPort\t70.25", "aland\tVale\t30.0"],
    ),
    "capital-max-all-listed": (
        [READINGS, CAPITALS],
        ["aland\tHill\t2.675", "aland\tVALE\t30.0", "Jordan\tPort\t70.25"],
    ),
}


@pytest.mark.parametrize("arguments", [[], ["word-count", "only-one"], ["no-such-job"]])
def test_invalid_arguments_exit_with_code_two(arguments):
    command = [sys.executable, "-m", "tallyworks", *arguments]
    result = subprocess.run(
        command, cwd=Path(cli.__file__).parents[1], capture_output=True
    )
    assert result.returncode == 2 and b"usage" in result.stderr


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "usage" in capsys.readouterr().out
