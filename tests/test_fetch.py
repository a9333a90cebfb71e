"""Tests for fetching, using fake sources that run inside the Spark tasks. No network connections are opened."""

import json
import sys
from collections import Counter
from dataclasses import dataclass, field
from functools import partial

import pytest
import requests
from pyspark import TaskContext, cloudpickle

from hazemark import cli
from hazemark.defaults import RUN_TIME
from hazemark.plans.outcomes import RUN_OUTCOMES
from hazemark.schema import MEASUREMENT_PAGES, PAGE_TABLES
from hazemark.sources import fetch
from hazemark.sources.dataset import Dataset, Warehouse
from hazemark.sources.fetch import Fetcher, FetchPolicy
from hazemark.sources.http import HttpTransport, SourceError
from tests.builders import (
    at,
    make_df,
    make_location_record,
    make_reading_record,
    collect_sorted_rows,
    make_sensor_list,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy API key and base URL for testing.
API_KEY = "made-up-key"
ADDRESS = "https://source.invalid/"


@dataclass
class CountingSource:
    """Fake source where sensor n has n readings. Page 2 of sensor 777 always fails; each page of 401 fails twice."""

    attempts: Counter = field(default_factory=Counter)

    def get(self, path, parameters, timeout_s):
        sensor_id = int(path.split("/")[3])
        page = int(parameters["page"])
        limit = int(parameters["limit"])
        self.attempts[sensor_id, page] += 1
        if (sensor_id, page) == (777, 2) or (
            sensor_id == 401 and self.attempts[sensor_id, page] < 3
        ):
            raise SourceError("HTTP 503")
        return json.dumps(
            {"results": list(range(sensor_id))[(page - 1) * limit : page * limit]}
        )


class TaskFailureSource(CountingSource):
    """Fake source that simulates executor loss by failing the first attempt of any task that requests page 2."""

    def get(self, path, parameters, timeout_s):
        if parameters["page"] == "2" and TaskContext.get().attemptNumber() == 0:
            raise MemoryError("made-up loss of a task")
        return super().get(path, parameters, timeout_s)


class TwoStationSource:
    """Fake source with one country and two stations in different localities. Responses echo the query parameters."""

    def __init__(self, base_url: str, api_key: str):
        self.base_url, self.api_key = base_url, api_key

    def get(self, path, parameters, timeout_s):
        assert (self.base_url, self.api_key) == (ADDRESS, API_KEY)
        results = {
            "/v3/countries": [{"id": 3, "code": "AV", "name": "Avalon"}],
            "/v3/locations": [
                make_location_record(31, "Newport"),
                make_location_record(32, "Elsewhere"),
            ],
            "/v3/locations/31": make_sensor_list((311, 2), (319, 99)),
            "/v3/sensors/311/measurements": [
                make_reading_record("2024-01-30T06:00:00Z", 30)
            ],
        }[path]
        return json.dumps({"asked": dict(parameters), "results": results})


class PartialOutageSource(TwoStationSource):
    """Fake source that fails with HTTP 401 for every path prefixed with `down`."""

    def __init__(self, base_url: str, api_key: str, down: str):
        super().__init__(base_url, api_key)
        self.down = down

    def get(self, path, parameters, timeout_s):
        if path.startswith(self.down):
            raise SourceError("HTTP 401")
        return super().get(path, parameters, timeout_s)


def fetch_and_collect_pages(
    spark, folder, sensor_ids: list[int], source_cls=CountingSource, **policy
) -> list[tuple]:
    ranges = [(sensor_id, "2024-01-24", RUN_TIME) for sensor_id in sensor_ids] + [
        (5, "2024-02-05", RUN_TIME)
    ]
    requests_df = fetch.build_measurement_requests(
        make_df(
            spark,
            "sensor_id bigint, range_start timestamp, range_end timestamp",
            ranges,
        )
    )
    landing = Dataset(spark, str(folder))
    fetcher = Fetcher(source_cls(), landing, FetchPolicy(first_wait_s=0, **policy))
    fetcher.land(requests_df, MEASUREMENT_PAGES, RUN_TIME)
    return collect_sorted_rows(landing.measurement_pages)


def test_paginates_while_pages_are_full_and_writes_each_page_once(spark, tmp_path):
    pages = fetch_and_collect_pages(spark, tmp_path, [0, 199, 200, 401, 401, 777])
    assert {fetched_at for _, fetched_at, *_ in pages} == {RUN_TIME}
    assert [
        (sensor_id, page, error or len(json.loads(body)["results"]))
        for sensor_id, _, page, body, error in pages
    ] == [
        (0, 1, 0),
        (199, 1, 199),
        (200, 1, 200),
        (200, 2, 0),
        (401, 1, 200),
        (401, 2, 200),
        (401, 3, 1),
        (777, 1, 200),
        (777, 2, "HTTP 503"),
    ]


def test_splitting_large_fetch_across_tasks_returns_same_pages(spark, tmp_path):
    sensor_ids = [0, 200, 777, 800, 1950]
    baseline_pages = fetch_and_collect_pages(spark, tmp_path / "alone", sensor_ids)
    assert (
        fetch_and_collect_pages(
            spark, tmp_path / "shared", sensor_ids, pages_per_task=1
        )
        == baseline_pages
    )
    files_df = Dataset(spark, str(tmp_path / "shared")).measurement_pages.select(
        "sensor_id", "_metadata.file_name"
    )
    assert files_df.distinct().count() == len(sensor_ids)


def test_task_retry_does_not_duplicate_pages(spark, tmp_path):
    pages = fetch_and_collect_pages(
        spark, tmp_path, [*range(6, 126), 200], TaskFailureSource, connections=1
    )
    assert [(sensor_id, page) for sensor_id, _, page, *_ in pages] == [
        *[(n, 1) for n in range(6, 126)],
        (200, 1),
        (200, 2),
    ]


def test_request_is_attempted_five_times_with_exponential_backoff(monkeypatch):
    delays, source = [], CountingSource()
    monkeypatch.setattr(fetch, "sleep", delays.append)
    result = fetch.request_with_retries(
        source, "/v3/sensors/777/x", {"page": "2", "limit": "200"}, FetchPolicy()
    )
    assert (result, delays, source.attempts[777, 2]) == (
        (None, "HTTP 503"),
        [1, 2, 4, 8],
        5,
    )


class TestHttpTransport:
    class Adapter(requests.adapters.HTTPAdapter):
        def __init__(self, status: int | None):
            super().__init__()
            self.status = status

        def send(self, request, timeout, **_):
            self.request, self.timeout = request, timeout
            if self.status is None:
                raise requests.ConnectTimeout(f"{request.url} {request.headers}")
            response = requests.Response()
            response.status_code, response._content = (
                self.status,
                '{"units":"µg/m³"}'.encode(),
            )
            return response

    def transport(self, adapter) -> HttpTransport:
        transport = HttpTransport(ADDRESS, API_KEY)
        transport.session.mount("https://", adapter)
        return transport

    def test_request_includes_api_key_parameters_and_timeout(self):
        adapter = self.Adapter(200)
        assert (
            self.transport(adapter).get("/v3/locations", {"page": "2"}, 30)
            == '{"units":"µg/m³"}'
        )
        assert (adapter.request.url, adapter.timeout) == (
            f"{ADDRESS}v3/locations?page=2",
            30,
        )
        assert adapter.request.headers["X-API-Key"] == API_KEY
        assert adapter.request.headers["Authorization"] == f"Bearer {API_KEY}"

    @pytest.mark.parametrize(
        ("status", "message"), [(429, "HTTP 429"), (None, "ConnectTimeout")]
    )
    def test_errors_do_not_leak_api_key(self, status, message):
        transport = self.transport(self.Adapter(status))
        with pytest.raises(SourceError) as exc_info:
            transport.get("/v3/countries", {}, 30)
        assert str(exc_info.value) == message and API_KEY not in repr(transport)


def test_cli_fetches_and_loads_target_then_resumes_from_watermark(
    spark, tmp_path, monkeypatch
):
    def run_cli(*args: str) -> None:
        cli.main([*args, "--warehouse", str(tmp_path / "warehouse")], spark)

    monkeypatch.setattr(cli, "HttpTransport", TwoStationSource)
    monkeypatch.setenv("HAZEMARK_API_KEY", API_KEY)
    landing = Dataset(spark, str(tmp_path / "landing"))
    common_args = ("--landing", landing.folder, "--place", "avalon", "Newport")
    run_cli("init")
    run_cli("fetch", *common_args, "--source-url", ADDRESS, "--run-time", "2024-01-31")
    run_cli(
        "run",
        *common_args,
        "--run-time",
        "2024-01-31",
        "--output",
        str(tmp_path / "report"),
    )
    run_cli("fetch", *common_args, "--source-url", ADDRESS, "--run-time", "2024-02-01")

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")),
        "report",
        "mean_value",
        "day_count",
    ) == [
        ("no2_top_stations", None, None),
        ("pm25_exceedance_summary", None, 1),
        ("pm25_trailing_mean", 30, None),
    ]
    request_params = [
        json.loads(body)["asked"]
        for _, body in collect_sorted_rows(
            landing.measurement_pages, "fetched_at", "body"
        )
    ]
    assert [
        (at(params["datetime_from"]), at(params["datetime_to"]))
        for params in request_params
    ] == [
        (at("2024-01-24"), at("2024-01-31")),
        (at("2024-01-30T06:00"), at("2024-02-01")),
    ]
    assert API_KEY not in str(
        [collect_sorted_rows(landing.read(table)) for table in PAGE_TABLES]
    )


def test_cli_update_reports_failures_and_recovers_on_retry_with_same_run_time(
    spark, tmp_path, monkeypatch
):
    def run_update(down: str) -> None:
        monkeypatch.setattr(
            cli, "HttpTransport", partial(PartialOutageSource, down=down)
        )
        source_args = [
            "--source-url",
            ADDRESS,
            "--attempts",
            "1",
            "--run-time",
            "2024-01-31",
        ]
        cli.main(
            [
                "update",
                *warehouse_args,
                "--landing",
                f"{tmp_path}/landing",
                "--place",
                "Avalon",
                "Newport",
                *source_args,
            ],
            spark,
        )

    monkeypatch.setenv("HAZEMARK_API_KEY", API_KEY)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse_args = ["--warehouse", warehouse.folder]
    cli.main(["init", *warehouse_args], spark)
    with pytest.raises(SystemExit, match="country list: HTTP 401$"):
        run_update(down="/")
    assert warehouse.countries.isEmpty()

    run_update(down="/v3/sensors")
    run_update(down="/nothing")
    outcomes = collect_sorted_rows(
        warehouse.read(RUN_OUTCOMES),
        "fetched_at",
        "station_id",
        "status",
        "value_sum",
        "reports_with_data",
    )
    assert [outcome[1:] for outcome in outcomes] == [
        (31, "fetch_failed", None, 0),
        (31, "ok", 30, 2),
    ]
