"""Live lookups with a made-up transport: no network is used."""

from __future__ import annotations

import json

from meteolake.operators.lookup import acquire_observations, lookup_batch
from meteolake.sources.weather_service import fetch_replies

# Made up for the test: a fake access key that must never surface.
FAKE_KEY = "k3y-made-up-for-tests"


def test_fetch_replies_with_fake_transport(spark):
    # Defined inside the test so that it travels to the Python workers by value.
    def _fake_transport_factory():
        calls = {}

        def send(url, timeout):
            assert "appid=" + FAKE_KEY in url and timeout == 2.0
            query = url.split("?", 1)[1]
            calls[query] = calls.get(query, 0) + 1
            if "Nowhere" in query:
                return 404, json.dumps({"cod": "404", "message": "city not found"})
            if "Slowtown" in query:
                raise TimeoutError(f"read timed out for {url}")
            if "Flaky" in query and calls[query] == 1:
                return 503, json.dumps({"cod": 503, "message": "busy"})
            name = query.split("q=")[1].split("&")[0] if "q=" in query else "Coordsville"
            body = {"dt": 1700000000, "name": name.replace("+", " "),
                    "main": {"temp": 1.5, "temp_max": 2.5, "temp_min": 0.5},
                    "coord": {"lat": 10.0, "lon": 20.0}}
            return 200, json.dumps(body)

        return send

    requests = spark.createDataFrame(
        [(1, "city", "Alder", None, None), (2, "city", " Nowhere ", None, None),
         (3, "city", "Slowtown", None, None), (4, "CITY", "Flaky", None, None),
         (5, " location", None, 10.0, 20.0), (6, "zip", "Alder", None, None),
         (7, "city", "Saint Mary", None, None)],
        "request_id bigint, mode string, city string, latitude double, longitude double",
    )
    log = fetch_replies(requests, "https://weather.invalid/data", key_provider=lambda: FAKE_KEY,
                        transport_factory=_fake_transport_factory, parallelism=3, timeout=2.0,
                        max_attempts=3, backoff=0.0).cache()
    rows = log.collect()
    assert all(FAKE_KEY not in str(r) for r in rows)
    attempts = {}
    for r in rows:
        attempts.setdefault(r.request_id, []).append(r)
    assert 6 not in attempts
    assert [r.status for r in attempts[2]] == [404]
    assert [r.status for r in attempts[3]] == [None, None, None]
    assert "TimeoutError" in attempts[3][0].error
    assert [r.status for r in sorted(attempts[4], key=lambda r: r.attempt)] == [503, 200]

    outcomes = {r.request_id: r for r in lookup_batch(requests, log).collect()}
    assert outcomes[6].error == "unknown mode" and outcomes[6].attempts == 0
    assert outcomes[4].status == 200 and outcomes[4].attempts == 2
    assert outcomes[3].status is None and outcomes[3].attempts == 3

    obs = {r.request_id: r for r in acquire_observations(requests, log).collect()}
    assert set(obs) == {1, 4, 5, 7}
    assert obs[7].city == "Saint Mary" and obs[5].mode == "location"
