"""Reading landed JSON files and lexicon files (contents made up for the tests)."""

import json
import os
from keywatch.session import shared_dir
from keywatch.sources.chunks import read_landed_json


def folder(spark, name):
    path = f"{shared_dir(spark)}/test-files/{name}"
    os.makedirs(path, exist_ok=True)
    return path


def test_truncated_landed_file_is_flagged_not_lost(spark):
    path = folder(spark, "landed")
    good = [{"id": "s__1", "source": "s", "content": "x", "tags": [], "created_at_utc": "2026-06-30T00:00:00Z"},
            {"id": "s__2", "source": "s", "content": None}]
    with open(f"{path}/good.json", "w", encoding="utf-8") as f:
        json.dump(good, f)
    with open(f"{path}/cut.json", "w", encoding="utf-8") as f:
        f.write(json.dumps(good)[:40])
    rows = read_landed_json(spark, f"{path}/*.json").collect()
    corrupt = [r for r in rows if r["corrupt"]]
    assert len(corrupt) == 1 and corrupt[0]["chunk_file"].endswith("cut.json") and corrupt[0]["id"] is None
    assert sorted(r["id"] for r in rows if not r["corrupt"]) == ["s__1", "s__2"]
