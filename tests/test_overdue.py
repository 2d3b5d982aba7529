"""Overdue requests in every order of arrival, on requests and responses made up for the tests."""

import datetime as dt
import random

from tallyhall.streaming.overdue import REQUESTS, RESPONSES, run_overdue_requests

START = dt.datetime(2025, 1, 1)


def test_order_portions_and_restarts_change_nothing(spark, tmp_path):
    random.seed(4)
    requests = [(i, "playerindex", 2024, None, START + dt.timedelta(hours=i)) for i in range(100)]
    answers = [(i, START + dt.timedelta(hours=i + random.choice([0, 1, 24, 25, 60]))) for i in range(100) if i % 4] + [(999, START + dt.timedelta(hours=110))]
    latest = max(t for *_, t in requests + answers)
    day = dt.timedelta(hours=24)
    in_time = {i for i, t in answers if i < 100 and t <= requests[i][-1] + day}
    expected = sorted((*r, r[-1] + day) for r in requests if r[0] not in in_time and r[-1] + day <= latest)

    for trial in range(2):
        root = tmp_path / str(trial)

        def run():
            folders = [str(root / name) for name in ("requests", "responses", "seen", "checkpoint")]
            return sorted(map(tuple, run_overdue_requests(spark, *folders, files_per_batch=1 + trial).collect()))

        rows = {"requests": (requests + requests[:9], REQUESTS), "responses": (answers + answers[:9], RESPONSES)}
        for table, _ in rows.values():
            random.shuffle(table)
        for half in (0, 1):
            for name, (table, schema) in rows.items():
                spark.createDataFrame(table[half::2], schema).coalesce(1 + trial).write.mode("append").parquet(str(root / name))
            found = run()
        assert found == expected
        assert run() == expected
