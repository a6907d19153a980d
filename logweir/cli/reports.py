"""Commands that list and run the audits, reports and models."""

from __future__ import annotations

import inspect

from logweir.audits import queries as audits
from logweir.cli.arguments import (
    FEED_OPTIONS,
    OUTPUT_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    hour_range_options,
    option,
    key_value_option,
)
from logweir.inputs import Inputs
from logweir.models import queries as models
from logweir.operators import queries as steps
from logweir.plans.access_logs import ACCESS_LOGS_TABLE, in_hours
from logweir.reports import queries as reports

# Every public function in these modules is a query that takes the Spark session and its inputs.
QUERIES = {
    name: function
    for module in (reports, audits, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _get_report_parameters(name: str) -> dict[str, bool]:
    """Map each report parameter to whether it is required. String defaults are example times and must be overridden."""
    report_parameters = list(inspect.signature(QUERIES[name]).parameters.values())[2:]
    return {
        parameter.name: isinstance(parameter.default, str)
        for parameter in report_parameters
    }


def _build_inputs(call: Call) -> Inputs:
    hours = call.hours()
    table_name = call.options.requests_table
    requests = None
    if table_name:
        requests = (
            call.warehouse()
            .existing_table(ACCESS_LOGS_TABLE, table_name)
            .read()
            .filter(in_hours(hours))
        )
    elif hours is not None:
        raise ValueError(
            "--start and --end choose partitions of --requests-table, which was not given"
        )
    return Inputs(
        call.source(), requests, call.warehouse() if call.options.keep else None
    )


def list_reports(_call: Call) -> None:
    """Print the name, parameters and description of every report."""
    for name, function in QUERIES.items():
        parameter_labels = (
            parameter if required else f"[{parameter}]"
            for parameter, required in _get_report_parameters(name).items()
        )
        print(name, *parameter_labels, "\n   ", function.__doc__)


def report(call: Call) -> None:
    """Run a report, audit or model."""
    name = call.options.name
    parameters = dict(call.options.parameter)
    unknown = sorted(parameters.keys() - _get_report_parameters(name).keys())
    if unknown:
        raise ValueError(f"{name} has no parameter {unknown[0]}")
    missing = [
        parameter
        for parameter, required in _get_report_parameters(name).items()
        if required and parameter not in parameters
    ]
    if missing:
        raise ValueError(f"{name} needs --parameter {missing[0]}=TIME")
    call.emit(QUERIES[name](call.spark, _build_inputs(call), **parameters))


_REPORT_OPTIONS = (
    option(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that list-reports prints",
    ),
    key_value_option("--parameter", "NAME=VALUE", "a parameter of the report"),
    option(
        "--requests-table",
        metavar="TABLE",
        help="read the requests from this table instead of the feeds",
    ),
    option(
        "--keep",
        action="store_true",
        help="store sketches or cluster centres in the warehouse, not in scratch",
    ),
    *OUTPUT_OPTIONS,
)

COMMANDS = (
    (list_reports, ()),
    (
        report,
        (
            *_REPORT_OPTIONS,
            *hour_range_options(required=False),
            *FEED_OPTIONS,
            *WAREHOUSE_OPTIONS,
        ),
    ),
)
