"""Windowed streams give the rows of the batch jobs, however the input is cut."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tests.builders import at_ms, feed, kafka
from tests.reference import normalized
from tidepool.plans import chat, corrections, orders, readings, sales
from tidepool.sinks.keyed import KeyedTable
from tidepool.sources.tables import read_folder_stream
from tidepool.streaming import jobs
from tidepool.streaming.windows import windowed_stream, write_open_windows

ORDERS = ("seq long, order_id long, place_time timestamp, addr_lon float, addr_lat float, pizza_type smallint, "
          "status string")


def reading_lines(count=160):
    """Made-up readings that run ahead, fall back by seconds, repeat and break."""
    draw = random.Random(4)
    times = [100_000 + 400 * n + draw.choice([0, 0, 50, -900, -2600, -7000, -30_000, 3000]) for n in range(count)]
    return [f"{ms},{draw.randint(-5, 40)}" if draw.random() < 0.95 else draw.choice(["", "x,1", f"{ms}"]) for ms in times]


def placed_orders(count=120):
    draw = random.Random(9)
    return [(n, draw.randrange(70), at_ms(7000 * n - draw.choice([0, 0, 80_000, 300_000])), None, None,
             draw.randint(1, 3), "Shipped") for n in range(count)]


def sale_lines(count=80):
    draw = random.Random(3)
    return [f"x,{draw.choice(['June', 'May'])},C{n},P{n},{n}" if n % 9 else "broken" for n in range(count)]


def landed(table, files, folder):
    """``table`` as so many files, of consecutive rows by its first column."""
    rows = table.orderBy(table.columns[0]).collect()
    names = []
    for n in range(files):
        own = rows[len(rows) * n // files:len(rows) * (n + 1) // files]
        path = os.path.join(folder, "made", str(n))
        table.sparkSession.createDataFrame(own, table.schema).coalesce(1).write.parquet(path)
        names += [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")]
    return names


def streamed(table, files, start, at_end=lambda: None):
    """Stream the files one per micro-batch, with a stop and a restart half way."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    os.mkdir(landing)
    names = landed(table, files, folder)
    for part in (names[:files // 2], names[files // 2:]):
        for name in part:
            os.symlink(name, os.path.join(landing, f"{names.index(name):03d}.parquet"))
            os.utime(name, (1000 + names.index(name),) * 2)
        if part:
            start(read_folder_stream(table.sparkSession, landing, table.schema, max_files_per_trigger=1)).awaitTermination()
            at_end()


CASES = {
    "tumbling": (lambda spark: feed(spark, reading_lines()), jobs.reading_windows(), readings.reading_tumbling_sum_from),
    "delayed": (lambda spark: feed(spark, reading_lines()), jobs.reading_windows(delay="2 seconds"),
                lambda table: readings.reading_tumbling_sum_from(table, delay="2 seconds")),
    "sliding": (lambda spark: feed(spark, reading_lines()), jobs.reading_windows("4 seconds", "2 seconds"),
                readings.reading_sliding_sum_from),
    "sessions": (lambda spark: feed(spark, reading_lines()), jobs.reading_sessions(), readings.reading_session_sum_from),
    "orders": (lambda spark: spark.createDataFrame(placed_orders(), ORDERS), jobs.order_windows(),
               orders.orders_per_minute_from),
    "profit": (lambda spark: feed(spark, sale_lines()), jobs.profit_windows(), sales.profit_by_arrival_window_from),
}


@pytest.mark.parametrize("name, files", [*[(name, 3) for name in CASES], ("tumbling", 1), ("tumbling", 10), ("sessions", 10)])
def test_windows(spark, name, files):
    made, job, batch = CASES[name]
    table, root = made(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, state = f"{root}/out", f"{root}/state"
    # the windows that are open at the stop are written too, and replaced when the stream goes on
    streamed(table, files, lambda stream: windowed_stream(stream, job, out, state, f"{root}/checkpoint"),
             lambda: write_open_windows(spark, job, out, state))
    want = batch(table)
    assert want.count() > 5
    assert normalized(spark.read.parquet(out).select(want.columns).collect()) == normalized(want.collect())


@pytest.mark.parametrize("files", [1, 4])
def test_corrected_windows(spark, files):
    table, root = feed(spark, reading_lines()), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = corrections.window_table(spark, f"{root}/table", parts=4)
    streamed(table, files, lambda stream: corrections.window_figures_stream(stream, stored, f"{root}/checkpoint"))
    assert normalized(corrections.published(stored.read()).collect()) == normalized(
        readings.reading_tumbling_sum_from(table).collect())
    want = corrections.corrections(corrections.window_figures(table))
    assert want.count() > 5
    assert normalized(corrections.corrections(stored.read()).collect()) == normalized(want.collect())
    assert corrections.corrected(stored.read()).agg({"rows": "sum"}).first()[0] == readings.valid_from(table).count()


def test_late_reading_by_hand(spark):
    figures = corrections.window_figures(feed(spark, ["1000,5", "6000,7", "2000,1", "4999,2", "11000,3", "12000,x"]))
    assert [tuple(row)[2:] for row in corrections.corrections(figures).collect()] == [(5, 1, 8, 3)]


@pytest.mark.parametrize("files", [1, 4])
def test_word_windows_take_in_late_messages(spark, files):
    draw = random.Random(8)
    table = kafka(spark, [draw.choice(["a b", "b", "", " a", None]) for _ in range(60)],
                  seconds=[draw.randrange(40) + 7200 * (n % 2) for n in range(60)]).orderBy("offset")
    table = table.select("offset", *[name for name in table.columns if name != "offset"])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = KeyedTable(spark, f"{root}/table", jobs.WINDOW_HOUR, parts=4)
    streamed(table, files, lambda stream: jobs.windowed_word_count_stream(stream, stored, f"{root}/checkpoint"))
    assert normalized(stored.read().collect()) == normalized(chat.windowed_word_count_from(table).collect())
