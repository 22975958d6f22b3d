"""Generate CLI options from job function signatures, so each default is defined only once."""

import argparse
import inspect
from collections.abc import Callable, Iterator
from dataclasses import is_dataclass
from datetime import date, datetime
from typing import Any


def day(text: str) -> date | None:
    """Parse an ISO date. Return None for 'today', which must be resolved in the session time zone."""
    return None if text == "today" else date.fromisoformat(text)


def days(text: str) -> list[date]:
    """Parse a comma-separated list of ISO dates."""
    return [date.fromisoformat(date_str) for date_str in text.split(",")]


_PARSERS = {
    date | None: day,
    list[date]: days,
    datetime: datetime.fromisoformat,
    str | None: str,
}

# Each option has the same meaning across jobs. Unlisted options are self-explanatory.
_HELP = {
    "exports": "raw CSV files in ISO-8859-1",
    "cleaned": "the output folder of `clean`",
    "lines": "a Parquet table of uncleaned invoice lines",
    "feed": "the folder in which the live feed's Parquet files arrive",
    "features": "the output folder of `features`, or a Parquet or CSV table of labelled features",
    "scores": "a Parquet or CSV table of scored customers",
    "scenarios": "a Parquet table of hypothetical customers",
    "model": "the folder of a saved model",
    "ledger": "the folder of the stored totals",
    "warehouse": "the folder for the files of catalog tables",
    "output": "the folder under which the job writes its tables",
    "as_of": "the time at which customers are measured, like 2011-12-31 or 2011-12-31T18:00",
    "reporting_date": "the day from which recency counts, like 2012-01-01; by default today",
    "month_ends": "the snapshots to score, like 2011-08-31,2011-09-30",
    "date_format": "how the files write their dates, like 'dd.MM.yyyy HH:mm'; by default inferred for each",
    "table_format": "parquet or csv, for the features or scores that the job writes",
    "load_no": "the number of this load; the history is load 0",
    "catch_up": "stop once the backlog is done",
    "leak_free": "count return rates only up to the cutoff",
    "scale_on_train_only": "fit the scaler without the held-out customers",
    "inverse_penalty": "C of the logistic model; smaller is more regularized",
    "background_rows": "training rows that attributions are measured against",
    "size": "sales per batch",
}


def add_command(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    """Register `job` as a subcommand. Dataclass parameters are expanded into one option per field."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        _to_kebab_case(job.__name__),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(job=job)
    for parameter in _flatten_parameters(job):
        flag = f"--{_to_kebab_case(parameter.name)}"
        arg_type = _PARSERS.get(parameter.annotation, parameter.annotation)
        help_text = _HELP.get(parameter.name, "")
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default in (parameter.empty, None):
            parser.add_argument(
                flag,
                type=arg_type,
                required=parameter.default is not None,
                help=help_text,
            )
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help=f"{help_text} (default: %(default)s)",
            )


def build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build keyword arguments for a job or settings dataclass from parsed CLI arguments."""

    def resolve_value(parameter: inspect.Parameter) -> Any:
        arg_type = parameter.annotation
        return (
            arg_type(**build_kwargs(arg_type, args))
            if is_dataclass(arg_type)
            else getattr(args, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(target)
    }


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _flatten_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    for parameter in _get_parameters(target):
        yield from (
            _flatten_parameters(parameter.annotation)
            if is_dataclass(parameter.annotation)
            else [parameter]
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
