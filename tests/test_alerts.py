"""The alert stream over made-up landed records, in one piece and in many."""

import random
import time
from datetime import datetime, timedelta

import pytest

from keywatch.schemas import LEXICON_SCHEMA
from keywatch.session import new_run_dir
from keywatch.streaming.alerts import close_windows, open_closing_folder, run_alerts
from tests.rows import LANDED, raw_frame, raw_row


def landed_records():
    chance = random.Random(2)
    rows = []
    for at in range(120):
        created = LANDED + timedelta(hours=chance.uniform(0, 200))
        delay = timedelta(hours=chance.choice([0, 1, 20, 48, 48.1, -1]))
        text = chance.choice(["botnet", "skimmer", "calm"])
        rows.append(raw_row(f"a__{at % 90}", "a", created.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), text, created + delay))
    return sorted(rows, key=lambda row: row["landed_at"])


@pytest.mark.parametrize("parts", [1, 6])
def test_alerts_do_not_depend_on_the_split(spark, parts):
    run, rows = new_run_dir(spark, "test_alerts"), landed_records()
    lexicon = spark.createDataFrame([("net", "botnet", "high"), ("fraud", "skimmer", None)], LEXICON_SCHEMA)
    open_closing_folder(spark, f"{run}/closing")
    size = len(rows) // parts
    for part in range(parts):
        raw_frame(spark, rows[part * size : (part + 1) * size]).coalesce(1).write.mode("append").parquet(f"{run}/landed")
        arguments = (f"{run}/landed", f"{run}/closing", f"{run}/alerts", f"{run}/checkpoint", lexicon)
        if part % 3 == 2 or parts == 1:  # stops and goes on from its checkpoint
            run_alerts(spark, *arguments, max_files_per_trigger=1)
        time.sleep(0.01)  # files are taken in the order of their times
    close_windows(spark, f"{run}/closing")
    run_alerts(spark, *arguments, max_files_per_trigger=1)

    windows = {}
    for row in rows:
        created = datetime.fromisoformat(row["created_at_utc"]).replace(tzinfo=None)
        category = {"botnet": "net", "skimmer": "fraud"}.get(row["content"])
        if category and timedelta() <= row["landed_at"] - created <= timedelta(hours=48):
            start = created.replace(hour=created.hour // 6 * 6, minute=0, second=0, microsecond=0)
            for back in range(4):
                windows.setdefault((category, start - timedelta(hours=6 * back)), set()).add(row["id"])
    expected = sorted((*key, len(ids)) for key, ids in windows.items() if len(ids) >= 3)
    alerts = spark.read.parquet(f"{run}/alerts").collect()
    assert sorted((row.category, row.window_start, row.posts) for row in alerts) == expected and expected
