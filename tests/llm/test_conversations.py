"""Repair of conversations against a plain search over all ways to repair them."""

from __future__ import annotations

import random

import pytest

from tidepool.llm import conversations

from . import plain

TURNS = "conv_id long, turn long, role string, text string, edit string"


def made_up():
    """Short invented turns in every disorder, and one long conversation that needs many batches."""
    draw = random.Random(11)
    said = ["Yes.", "Yes", "No!", "", " \t", None, "why?\n", "é. x"]
    rows = [(conv, turn, draw.choice(["user", "assistant", "system", "tool", "", None, "umpire"]),
             draw.choice([*said, f"{conv} {turn}.", f"{turn} of {conv}!", f"So {turn}?"]))
            for conv in range(150) for turn in draw.sample([*range(9), None, 2**53 + 1, 2**53], draw.randint(1, 9))]
    rows += [(-5, turn, draw.choice(["user", "assistant"]), f"Turn {turn}{draw.choice('..! ')}") for turn in range(700)]
    return [*rows, rows[3], rows[3], (None, 1, "user", "Anyone?")]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture()
def turns(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield spark.createDataFrame([(*row, "x") for row in rows], TURNS).repartition(3)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reports(turns, rows):
    own = {conv: [row[1:] for row in rows if row[0] == conv] for conv in {row[0] for row in rows}}
    found = {row.conversation: tuple(row) for row in conversations.repair_reports(turns).collect()}
    assert found == {conv: plain.repair_report(conv, own[conv]) for conv in own}


def test_turns_are_the_reported_ones(turns):
    reports = {row.conversation: row for row in conversations.repair_reports(turns).collect()}
    kept = {}
    for row in sorted(conversations.repaired_turns(turns).collect(), key=lambda row: row.position):
        own = kept.setdefault(row.conversation, [])
        assert row.position == len(own) and (row.edit != "I" or (row.turn, row.text) == (None, ""))
        own.append(f"{row.role}:{row.text}")
    for conv, report in reports.items():
        assert plain.sha256("\n".join(kept.get(conv, []))) == report.repaired_sha256
        assert len(kept.get(conv, [])) == len(report.audit.replace("D", ""))


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.repair_reports(none).count() == conversations.repaired_turns(none).count() == 0
