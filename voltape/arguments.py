"""Parse NAME=VALUE job arguments using the job's type annotations."""

import inspect
import json
import re
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from typing import get_origin

from voltape.plans.signal.strategy import Strategy

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def read_time(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def read_duration(text: str) -> timedelta:
    """Parse a duration in seconds, minutes, hours or days, such as ``30s`` or ``1.5h``."""
    if not (match := re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)):
        raise ValueError(f"{text} is not a duration such as 30s, 15m, 24h or 7d")
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


_PARSERS: dict[type, Callable[[str], object]] = {
    datetime: read_time,
    timedelta: read_duration,
    tuple: lambda text: tuple(text.split(",")),
    Mapping: json.loads,
    bool: json.loads,
}


def parse_arguments(
    function: Callable, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse a function's optional arguments, using any extras as fields of its ``strategy``.

    Tuples are comma-separated, and mappings are written as JSON.
    """
    parameters = inspect.signature(function).parameters.values()
    types = {
        param.name: param.annotation
        for param in parameters
        if param.default is not param.empty
    }
    takes_strategy = types.pop("strategy", None) is Strategy
    arguments = {
        name: _read(text, types[name])
        for name, text in raw_args.items()
        if name in types
    }
    if extra_args := {
        name: text for name, text in raw_args.items() if name not in types
    }:
        if not takes_strategy:
            raise ValueError(
                f"{function.__name__} takes {list(types)}, but not {list(extra_args)}"
            )
        arguments["strategy"] = parse_strategy(extra_args)
    return arguments


def parse_strategy(overrides: Mapping[str, str]) -> Strategy:
    """Return the default strategy with the given field overrides applied."""
    return Strategy(**parse_arguments(Strategy, overrides))


def _read(text: str, annotation: type) -> object:
    target_type = get_origin(annotation) or annotation
    return _PARSERS.get(target_type, target_type)(text)
