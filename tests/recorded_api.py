"""Recorded API responses served from a folder, standing in for a live partner API.

``url`` is the folder.  ``page-<n>.json`` holds page n; a ``page-<n>.fail``
marker makes the next request for that page fail once (503).
``records.json`` holds every change record for the changes endpoint.
"""

import json
import os
from datetime import datetime


def fetch(url, params, token=None):
    if "page" in params:
        page = params["page"]
        marker = os.path.join(url, f"page-{page}.fail")
        if os.path.exists(marker):
            os.remove(marker)
            return 503, "service unavailable"
        path = os.path.join(url, f"page-{page}.json")
        if not os.path.exists(path):
            return 200, json.dumps({"page": page, "scores": []})
        with open(path) as f:
            return 200, f.read()
    with open(os.path.join(url, "records.json")) as f:
        records = json.load(f)
    if not isinstance(records, list):
        return 200, json.dumps(records)
    since, until = (datetime.fromisoformat(params[name]) for name in ("updated_since", "updated_until"))
    found = [r for r in records if since < datetime.fromisoformat(r["risk_score_timestamp"]) <= until]
    return 200, json.dumps({"records": found})
