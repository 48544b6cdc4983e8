import json
import os
from datetime import datetime, timezone

import pytest

from creditlake import schemas
from creditlake.plans import loads
from creditlake.sources import partner_api

FETCHER = "tests.recorded_api:fetch"


def _pages(folder, n_pages, per_page):
    # Made-up score pages for the test.
    for p in range(1, n_pages + 1):
        scores = [{"customer_id": f"CU{p:03d}{i}", "score": 600 + i, "bureau": "North", "as_of": "2023-10-01"}
                  for i in range(per_page)]
        if p == 3:
            scores.append({"customer_id": "CUX", "score": "high", "bureau": None, "as_of": "not a date"})
        with open(os.path.join(folder, f"page-{p}.json"), "w") as f:
            json.dump({"page": p, "page_size": per_page, "scores": scores}, f)


def test_paged_source_reads_every_page_and_retries(spark, scratch_dir):
    partner_api.register(spark)
    _pages(scratch_dir, 37, 3)
    open(os.path.join(scratch_dir, "page-5.fail"), "w").close()
    df = (spark.read.format("paged_api").option("url", scratch_dir).option("fetcher", FETCHER)
          .option("pages_per_task", "4").option("backoff_seconds", "0").load())
    rows = df.collect()
    assert len(rows) == 37 * 3 + 1
    assert {r.page for r in rows} == set(range(1, 38))
    odd = [r for r in rows if r.customer_id == "CUX"][0]
    assert odd.score is None and odd.as_of is None and odd.position == 3


def test_paged_source_with_no_pages(spark, scratch_dir):
    partner_api.register(spark)
    df = spark.read.format("paged_api").option("url", scratch_dir).option("fetcher", FETCHER).load()
    assert df.count() == 0


def test_the_scan_ends_at_the_first_empty_page(spark, scratch_dir):
    _pages(scratch_dir, 9, 2)
    with open(os.path.join(scratch_dir, "page-3.json"), "w") as f:
        json.dump({"page": 3, "scores": []}, f)
    for per_task in ("1", "2", "50"):
        options = {"url": scratch_dir, "fetcher": FETCHER, "pages_per_task": per_task}
        found = loads.historic_score_backfill(spark, "", api=options).collect()
        assert sorted((row.page, row.position) for row in found) == [(1, 0), (1, 1), (2, 0), (2, 1)]


def _record(customer, stamp):
    # Made-up risk change record for the test.
    return {"customer_id": customer, "risk_score": 0.4, "risk_category": "low", "risk_score_timestamp": stamp}


def _write(api, records):
    os.makedirs(api, exist_ok=True)
    with open(os.path.join(api, "records.json"), "w") as f:
        json.dump(records, f)


def test_risk_load_from_the_api_keeps_its_cursor_between_runs(spark, scratch_dir):
    api = os.path.join(scratch_dir, "api")
    # The second record is later than the cursor by half a second only.
    records = [_record("CU1", "2024-01-01T00:00:00Z"), _record("CU2", "2024-01-01T12:00:00.500Z"),
               _record("CU3", "2024-01-01T12:00:00Z"), _record("CU4", "2024-06-01T02:00:00+02:00")]
    _write(api, records)
    options = {"url": api, "fetcher": FETCHER, "updated_since": "2024-01-01T12:00:00Z", "tasks": "3"}

    def run():
        loaded = loads.incremental_risk_load(spark, "", os.path.join(scratch_dir, "lake"), api=options)
        return sorted(r.customer_id for r in loaded.collect())

    def pulls():
        landed = os.path.join(scratch_dir, "lake", "landing", "risk_api")
        return {name: [row.customer_id for row in spark.read.json(os.path.join(landed, name)).collect()]
                for name in sorted(os.listdir(landed)) if name.startswith("pull=")}

    assert run() == ["CU2", "CU4"]
    assert [sorted(found) for found in pulls().values()] == [["CU2", "CU4"]]
    _write(api, records + [_record("CU9", datetime.now(timezone.utc).isoformat())])
    assert run() == ["CU2", "CU4", "CU9"]
    # Each pull is kept under its own time, and a pull without changes leaves none.
    assert run() == ["CU2", "CU4", "CU9"]
    assert [sorted(found) for found in pulls().values()] == [["CU2", "CU4"], ["CU9"]]


def test_changes_are_split_without_gaps_or_overlap(scratch_dir):
    stamps = [f"2024-01-01T{hour:02d}:00:00Z" for hour in range(24)]
    _write(scratch_dir, [_record(f"CU{i}", stamp) for i, stamp in enumerate(stamps)])
    reader = partner_api.ApiChangesReader({"url": scratch_dir, "fetcher": FETCHER, "tasks": "4"}, schemas.RISK)
    parts = reader.partitions({"cursor": stamps[0]}, {"cursor": stamps[20]})
    assert len(parts) == 4
    read = [name for part in parts for batch in reader.read(part) for name in batch.column(0).to_pylist()]
    assert sorted(read) == sorted(f"CU{i}" for i in range(1, 21))


def test_a_reply_without_a_list_is_an_error(scratch_dir):
    _write(scratch_dir, {"message": "try again"})
    options = {"url": scratch_dir, "fetcher": FETCHER, "retries": "1", "backoff_seconds": "0"}
    part = partner_api.CursorRange("2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z")
    with pytest.raises(RuntimeError, match="no list"):
        list(partner_api.ApiChangesReader(options, schemas.RISK).read(part))
    with open(os.path.join(scratch_dir, "page-1.json"), "w") as f:
        f.write('{"page": 1}')
    with pytest.raises(RuntimeError, match="no list"):
        partner_api.PagedApiReader(options, partner_api.PAGE_ENTRY).last_page()
