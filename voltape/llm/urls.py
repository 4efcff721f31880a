"""Allow or block URLs using wildcard rules, all matched in one pass by a single automaton."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

from voltape.llm.shift_and import SEPARATOR, GlobSet
from voltape.llm.texts import map_texts

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``.

    In both patterns, ``*`` matches any sequence of characters and ``?`` any single character; a
    trailing ``$`` anchors the end of the path. Among matching rules, the highest priority wins,
    then the longest pattern, then block over allow, then the first listed.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or SEPARATOR in self.host
        ):
            raise ValueError(f"{self} needs allow or block, and a host without a slash")

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that puts the highest-precedence rule first."""
        return -self.priority, -len(self.name), self.verdict == ALLOW

    def glob(self) -> str:
        """Return the glob for URLs in canonical form: a dot, the host, a separator, the path."""
        path = (
            self.path.removesuffix("$") if self.path.endswith("$") else f"{self.path}*"
        )
        return f"*.{self.host.encode().lower().decode()}{SEPARATOR}{path}"


# Block spam hosts, downloads and account pages, which have no prose. Custom rules take precedence.
JUNK_RULES = (
    *(
        Rule(BLOCK, f"*{word}*", priority=-1)
        for word in ("casino", "-pills", "porn", "viagra")
    ),
    *(
        Rule(BLOCK, "*", f"/*.{ext}$", -1)
        for ext in ("apk", "exe", "gif", "jpg", "png", "zip")
    ),
    *(
        Rule(BLOCK, "*", f"*/{page}/", -1)
        for page in ("cart", "checkout", "login", "wp-admin")
    ),
)


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host follows the first ``://``, with ASCII letters lowercased; ``bare_hosts`` strips the
    user info, port and trailing dot. The query and fragment are ignored. A null URL, or one without
    ``://``, has an empty host and path. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    All rows are kept, including duplicates. Existing columns with these names are overwritten.
    """
    sorted_rules = sorted(rules, key=Rule.precedence)
    automaton = GlobSet([rule.glob() for rule in sorted_rules])
    outcomes = pa.array(
        [(rule.name, rule.verdict) for rule in sorted_rules],
        pa.struct({"name": pa.string(), "verdict": pa.string()}),
    )
    best_match = map_texts(
        concat(lit("."), "host", lit(SEPARATOR), "path"),
        lambda urls: outcomes.take(automaton.first_match(urls)),
        "struct<name: string, verdict: string>",
    )
    labeled_df = df.withColumns(_extract_host_and_path(bare_hosts)).withColumn(
        "rule", best_match
    )
    return labeled_df.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def _extract_host_and_path(bare_hosts: bool) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(host, r"(?s)\A.*@|\.?(:\d*)?\z", "")
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
