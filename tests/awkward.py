"""Synthetic tables covering ties, boundary values, nulls, duplicates and malformed text in a few hundred rows.

Values are sampled from small pools to force collisions. The data is skewed: one job has half of the runs,
and one run has a quarter of the events and records.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from runledger.sources import tables
from runledger.vocabulary import (
    TERMINAL_STATES,
    EVENT_DETAIL_TYPE,
    EVENT_SOURCE,
    ACTIVE_STATES,
)
from tests.support import run, utc

JOBS = ["hot"] * 9 + [
    "Hot",
    " hot",
    "",
    'a,"b"',
    "line\nbreak",
    "￮",
    "\U0001f69a",
    "é" * 255,
    "x/y=1",
]
STATES = (
    ["SUCCEEDED"] * 14
    + ["FAILED"] * 12
    + [*ACTIVE_STATES, *TERMINAL_STATES, "RUNNING", "FAILED ", "succeeded", ""]
)
ERRORS = [
    None,
    None,
    "",
    " ",
    "\n",
    "Disk  12 full\r\nat 7",
    "disk 3\tFULL ",
    'say "hi", \\"',
    "É 1",
    '"\n"\n',
    "a\rb",
]
RUN_IDS = [f"r{index}" for index in range(150)] + ["", " ", "70412", "\U0001f69a", "￮"]
NUMBERS = [
    2.675,
    -2.675,
    0.005,
    1.00005,
    0.0,
    7.0,
    61.5,
    999999.994,
    1e-7,
    None,
    nan,
] * 6
NUMBERS += [inf, -inf, 999999.995, 9999999999.995, 9999999999.994, 1e15]
RAW_NUMBERS = [
    12,
    2.675,
    -4.8,
    "7",
    " 9 ",
    "4.8",
    "1.5e2",
    ".5",
    "+3",
    "5.",
    True,
    False,
    None,
    5e-05,
] * 3
RAW_NUMBERS += [
    "",
    "12s",
    "1,200",
    "1d",
    "NaN",
    "Infinity",
    "true",
    "7\n",
    [1],
    {"a": 1},
    1e10,
    2**31,
]
RAW_TIMESTAMPS = [
    "2024-01-30T10:00:00Z",
    "2024-01-30 10:00:00.120",
    "2024-01-30T10:00:00.000001-08:00",
    None,
] * 6
RAW_TIMESTAMPS += ["2024-02-30T10:00:00Z", "2024", "2024-01-30", "", "now", 1704153600]

_BASE_TIMESTAMPS = [
    "2024-01-01 07:00",
    "2024-01-15 00:00",
    "2024-01-16 00:00",
    "2024-01-17 07:00",
    "2024-01-24 00:00",
]
_BASE_TIMESTAMPS += [
    "2024-01-24 07:00",
    "2024-01-24 07:00",
    "2024-01-30 07:00",
    "2024-01-31 07:00",
]
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[dict]]:
    rng = Random(seed)
    return {
        tables.JOB_RUNS: _runs(rng),
        tables.RUN_RECORDS: _with_duplicates(
            rng, [_generate_record(rng, record_id) for record_id in range(450)]
        ),
        tables.STATE_EVENTS: _generate_events(rng),
        tables.RUN_EXPORTS: _generate_exports(rng),
        tables.EVENT_ARCHIVE: _generate_archive(rng),
        tables.TRIGGER_RULES: _generate_rules(rng),
        tables.REPORT_FIRINGS: [
            {"firing_id": firing_id, "fired_at": _random_timestamp(rng)}
            for firing_id in range(25)
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        minutes=30 * rng.choice([0, 0, 0, 1, 2, 3, 4, 5, -1, -2, -4, 48])
    )
    return (
        utc(rng.choice(_BASE_TIMESTAMPS))
        + offset
        + _ONE_MICROSECOND * rng.choice([0, 0, 0, 1, -1, 120_000])
    )


def _maybe_null(rng: Random, value, null_probability: float = 0.08):
    return None if rng.random() < null_probability else value


def _random_run_id(rng: Random) -> str | None:
    return _maybe_null(rng, "r0" if rng.random() < 0.25 else rng.choice(RUN_IDS), 0.03)


def _random_job_name(rng: Random, run_id: str | None) -> str | None:
    """Return a job name that is usually the same for a given ``run_id``."""
    return (
        rng.choice([*JOBS, None, "n" * 256])
        if rng.random() < 0.1
        else Random(str(run_id)).choice(JOBS)
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _runs(rng: Random) -> list[dict]:
    rows = []
    for index, run_id in enumerate(
        RUN_IDS[40:] + [f"s{index}" for index in range(350)]
    ):
        start = utc("1969-12-31 23:30") if index == 3 else _random_timestamp(rng)
        elapsed_seconds = rng.choice([-60, 0, 1, 1800, 1800, 3600, 5400.5, 200_000])
        execution_time = rng.choice(
            ["0", "1.00", "1.01", "2", "3", "10", "-1.01", "95.55", "4000"]
        )
        rows.append(
            {
                "id": 3 * index + 1,
                "job_name": Random(run_id).choice(JOBS),
                "job_run_id": run_id,
                "job_state": rng.choice(STATES),
                "started_on": _maybe_null(rng, start),
                "completed_on": _maybe_null(
                    rng, start + timedelta(seconds=elapsed_seconds)
                ),
                "execution_time_seconds": _maybe_null(rng, Decimal(execution_time)),
                "error_message": rng.choice(ERRORS),
                "max_capacity": _maybe_null(
                    rng, Decimal(rng.choice(["0.06", "2", "-3", "999999.99"]))
                ),
                "allocated_capacity": _maybe_null(rng, 2),
                "dpu_seconds": _maybe_null(
                    rng, Decimal(rng.choice(["0", "-5", "9999999999.9999", "1.5"])), 0.5
                ),
                "recorded_at": _random_timestamp(rng),
            }
        )
    # Hourly jobs that stopped three hours before the report: one is a microsecond overdue, one exactly at the limit.
    for job, last_start in (
        ("silent", utc("2024-01-31 04:00") - _ONE_MICROSECOND),
        ("quiet", utc("2024-01-31 04:00")),
    ):
        for hours in range(4):
            rows.append(
                run(
                    f"{job}{hours}",
                    job,
                    start=last_start - timedelta(hours=hours),
                    id=3 * len(rows) + 1,
                )
            )
    return rows


def _generate_record(rng: Random, record_id: int) -> dict:
    run_id = _random_run_id(rng)
    upstream_ids = [_random_run_id(rng) for _ in range(rng.choice([0, 0, 1, 1, 2, 4]))]
    upstream = [
        _maybe_null(
            rng,
            {"job_name": _random_job_name(rng, upstream_id), "job_run_id": upstream_id},
        )
        for upstream_id in upstream_ids
    ]
    return {
        "record_id": record_id,
        "observed_at": _random_timestamp(rng),
        "job_name": _random_job_name(rng, run_id),
        "job_run_id": run_id,
        "job_state": rng.choice([*STATES, None, "s" * 50, "s" * 51]),
        "started_on": _maybe_null(rng, _random_timestamp(rng)),
        "completed_on": _maybe_null(rng, _random_timestamp(rng)),
        "execution_time_seconds": rng.choice(NUMBERS),
        "error_message": rng.choice(ERRORS),
        "max_capacity": rng.choice(NUMBERS),
        "allocated_capacity": rng.choice([None, 2, -(2**31), 2**31 - 1] * 5 + [2**31]),
        "dpu_seconds": rng.choice(NUMBERS),
        "attempt": _maybe_null(rng, rng.randrange(12)),
        "previous_run_id": _maybe_null(rng, _random_run_id(rng), 0.4),
        "predecessor_runs": _maybe_null(rng, upstream),
        "worker_type": rng.choice(
            [None, "", "W.2X", "W.0008X", "W.12345X", "W.2X\n", "W.٢X", "w.2x"]
        ),
        "timeout_minutes": rng.choice([None, -1, 0, 30, 1440, 2**31 - 1]),
    }


def _generate_events(rng: Random) -> list[dict]:
    deliveries = {}
    for index in range(500):
        run_id = _random_run_id(rng)
        state = rng.choice([*STATES, *ACTIVE_STATES * 6, None])
        event = {
            "event_id": f"e{index % 480}",
            "event_time": _random_timestamp(rng),
            "account": rng.choice("ab"),
            "source": rng.choice([EVENT_SOURCE] * 20 + [None, "other", "*"]),
            "detail_type": rng.choice([EVENT_DETAIL_TYPE] * 20 + [None, "other"]),
            "detail": _maybe_null(
                rng,
                {
                    "job_name": _random_job_name(rng, run_id),
                    "job_run_id": run_id,
                    "state": state,
                },
            ),
        }
        for delay in rng.choices(
            [0, 0, -5, 300, 301, 1800, 900_000], k=rng.choice([1, 1, 2])
        ):
            received_at = event["event_time"] + timedelta(seconds=delay)
            deliveries[event["event_id"], received_at] = event | {
                "received_at": received_at
            }
    return _with_duplicates(rng, list(deliveries.values()))


def _generate_exports(rng: Random) -> list[dict]:
    payloads = [
        None,
        "",
        "7",
        "[]",
        '{"JobRun":null}',
        '{"JobRun":[]}',
        '{"JobRun":""}',
        '{"JobRun":{}}',
    ]
    payloads += [
        '{"jobrun":{"Id":"r1"}}',
        '{"JobRun":{"Id":"r1"}',
        '{"JobRun":{"Id":"r1"}} x',
        '[{"JobRun":{}}]',
    ]
    for index in range(200):
        job_run = {
            "JobName": rng.choice([*JOBS, None, 17, "n" * 256]),
            "Id": rng.choice([*RUN_IDS[:60], None, 70412]),
            "JobRunState": rng.choice(STATES),
            "StartedOn": rng.choice(RAW_TIMESTAMPS),
            "CompletedOn": rng.choice(RAW_TIMESTAMPS),
            "ErrorMessage": rng.choice([*ERRORS, 137]),
            rng.choice(["executionTime", "Extra", "a.b"]): rng.choice(RAW_NUMBERS),
        }
        for key in ("ExecutionTime", "MaxCapacity", "AllocatedCapacity", "DPUSeconds"):
            job_run[key] = rng.choice(RAW_NUMBERS)
        job_run = {key: value for key, value in job_run.items() if rng.random() > 0.03}
        job_run["QueueClass"] = ["flex", "Gé", 5, None, ["a"]][index % 5]
        job_run["Arguments"] = [{"--mode": "full"}, {"--mode": 1}, {}, "--mode"][
            index % 4
        ]
        job_run["WorkerType"] = [
            "W.2X",
            "W.0250X",
            "W.12345X",
            "w.2x",
            "W.2X\n",
            2,
            None,
        ][index % 7]
        payloads.append(json.dumps({"JobRun": job_run}))
    return [
        {
            "export_id": export_id,
            "exported_at": _random_timestamp(rng),
            "payload": payload,
        }
        for export_id, payload in enumerate(payloads)
    ]


def _generate_archive(rng: Random) -> list[dict]:
    lines = [
        None,
        "",
        "  ",
        "null",
        "504",
        "[]",
        "[{}]",
        "{}",
        "{} {}",
        "{},{}",
        '{"detail":""}',
        '{"detail":[]}',
    ]
    lines += [
        '{"detail":null}',
        '{"id":7,"ID":"x","time":5}',
        "{'id':'x'}",
        '{"id":"cut',
        ' {"id":"\\u00e9 "} ',
    ]
    for run_id in [*rng.choices(RUN_IDS, k=120), 70412, None]:
        detail = {
            "jobName": _random_job_name(rng, str(run_id)),
            "jobRunId": run_id,
            "state": rng.choice([*STATES, True]),
        }
        event = {
            "source": EVENT_SOURCE,
            "detail-type": EVENT_DETAIL_TYPE,
            "time": rng.choice(RAW_TIMESTAMPS),
        }
        lines.append(json.dumps(event | {"id": f"e{run_id}", "detail": detail}))
    return [
        {"line_id": line_id, "archived_on": date(2024, 1, 30), "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_rules(rng: Random) -> list[dict]:
    def sample_allowlist(values: list) -> list | None:
        return _maybe_null(
            rng, rng.choices([*values, None], k=rng.choice([0, 1, 2, 3, 3])), 0.6
        )

    return [
        {
            "rule_id": rule_id,
            "sources": sample_allowlist([EVENT_SOURCE, "other", "*"]),
            "detail_types": sample_allowlist([EVENT_DETAIL_TYPE, "other"]),
            "states": sample_allowlist(STATES),
            "job_names": sample_allowlist(JOBS),
        }
        for rule_id in range(-1, 14)
    ]
