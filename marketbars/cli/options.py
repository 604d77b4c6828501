"""Command-line flags and help text for each command parameter."""

from __future__ import annotations

import datetime as dt
from typing import Any

from marketbars.cli.views import INPUT_SPEC_BY_QUERY, VIEW_NAMES
from marketbars.jobs.daily import RetryPolicy
from marketbars.jobs.load import IncrementalStrategy
from marketbars.jobs.setup import FIRST_DAY, LAST_DAY


def date(text: str) -> dt.date:
    """Parse `yyyy-mm-dd` or `today`. The date is resolved once, so a run can cross midnight."""
    return dt.date.today() if text == "today" else dt.date.fromisoformat(text)


def _option(flag: str, help_text: str, **kwargs: Any) -> tuple[str, dict[str, Any]]:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


_INPUT_QUERY_HELP = ", ".join(
    f"{name} (of {spec.name})" for name, spec in INPUT_SPEC_BY_QUERY.items()
)

_OPTION_SPECS = (
    _option("--responses", "Parquet table of the feed's responses", required=True),
    _option("--raw-folder", "folder of <run date>/<symbol>.json files", required=True),
    _option("--pending", "Parquet table of pending facts", required=True),
    _option("--inbox", "folder in which Parquet files arrive", required=True),
    _option(
        "--tables", "folder of <table>.parquet; without it, the configured database"
    ),
    _option(
        "--unchecked", "folder of the three unchecked_<table>.parquet", required=True
    ),
    _option(
        "--namespace", "name under which other sessions find the tables", required=True
    ),
    _option(
        "--cutoff",
        "first load time to undo",
        type=dt.datetime.fromisoformat,
        required=True,
    ),
    _option("--since", "compare only the facts from this trading day on", type=date),
    _option("--run-date", "day of the fetch", type=date, default="today"),
    _option("--today", "day as of which to report", type=date, default="today"),
    _option("--first-day", "start of the calendar", type=date, default=FIRST_DAY),
    _option("--last-day", "end of the calendar", type=date, default=LAST_DAY),
    _option(
        "--rule",
        "which bars are new",
        type=IncrementalStrategy,
        choices=IncrementalStrategy,
        default="after-mark",
    ),
    _option(
        "--retries",
        "further attempts at a failed stage",
        type=int,
        default=RetryPolicy.count,
    ),
    _option(
        "--pause",
        "seconds between attempts",
        type=float,
        default=RetryPolicy.pause.seconds,
    ),
    _option(
        "--every",
        "keep looking at this interval, such as '1 minute', instead of ending",
    ),
    _option("--symbols", "only these symbols", nargs="+"),
    _option("--rows", "rows to print", type=int, default=20),
    _option(
        "--output",
        "write the whole result to this new Parquet folder instead of printing",
    ),
    _option("view", "one of: %(choices)s", choices=VIEW_NAMES, metavar="view"),
    _option(
        "question",
        f"one of: {_INPUT_QUERY_HELP}",
        choices=INPUT_SPEC_BY_QUERY,
        metavar="question",
    ),
    _option("table", "Parquet table that the question is about"),
    _option("statement", "Spark SQL over any of the warehouse's tables"),
)

OPTIONS = {
    flag.lstrip("-").replace("-", "_"): (flag, kwargs) for flag, kwargs in _OPTION_SPECS
}
