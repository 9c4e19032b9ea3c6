"""URL allowlist and blocklist filtering for web pages.

A policy consists of site rules, where the longest match wins, and glob patterns, which block URLs that match no site
rule. Each list is compiled into a single Shift-And automaton, so a URL is scanned once per list regardless of the
number of rules. Only ``page_id`` and ``url`` are read, and no shuffle is needed.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path is the rest up
to ``?`` or ``#``. Site rules match these values directly. Patterns match the canonical URL to defeat common
obfuscation: lowercased, percent-decoded ``host/path`` without userinfo, port, trailing dot, duplicate slashes or dot
segments.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from scenelake.llm.arrays import struct_array
from scenelake.llm.frames import make_text_udf, sanitized_text
from scenelake.llm.globs import GlobAutomaton, escape

# Gambling, adult and pharmacy spam hosts, admin pages, and executable downloads.
BLOCKED_PATTERNS = (
    "*casino*/**",
    "*porn*/**",
    "*.xxx/**",
    "*viagra*/**",
    "*-pills*/**",
    "**/wp-admin/**",
    "**/wp-login.php",
    "*/**.exe",
    "*/**.apk",
)

_HOST_AND_PATH = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_PORT = re.compile(r":\d*$")


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


class UrlPolicy:
    """Compiled URL filter rules. Block takes precedence over allow among matching site rules of equal length."""

    def __init__(
        self,
        site_rules: Sequence[SiteRule] = (),
        blocked: Sequence[str] = BLOCKED_PATTERNS,
    ):
        sorted_rules = sorted(
            site_rules,
            key=lambda rule: (-len(str(rule)), rule.verdict == "allow", str(rule)),
        )
        variants = [
            (rule, subdomain) for rule in sorted_rules for subdomain in ("", "*.")
        ]
        globs = [
            f"{subdomain}{escape(rule.host.lower())}/{escape(rule.path)}**"
            for rule, subdomain in variants
        ]
        self._sites = GlobAutomaton(globs)
        self._site_names = pa.array([str(rule) for rule, _ in variants], pa.string())
        self._site_verdicts = pa.array(
            [rule.verdict for rule, _ in variants], pa.string()
        )
        self._blocked = GlobAutomaton(blocked)
        self._patterns = pa.array(blocked, pa.string())

    def judge(self, urls: pa.Array) -> pa.Array:
        """Return the host, path, best matching site rule, verdict and first matching pattern for each URL."""
        parts = pc.extract_regex(urls, _HOST_AND_PATH)
        hosts, paths = (column.fill_null("") for column in parts.flatten())
        hosts = pc.ascii_lower(hosts)
        host_paths = list(zip(hosts.to_pylist(), paths.to_pylist()))
        rule_ids = self._sites.first_match(
            [f"{host}/{path}" for host, path in host_paths]
        )
        glob_ids = self._blocked.first_match(
            [canonical_url(host, path) for host, path in host_paths]
        )
        rule_ids = pa.array(rule_ids, mask=rule_ids < 0)
        patterns = self._patterns.take(pa.array(glob_ids, mask=glob_ids < 0))
        verdicts = pc.coalesce(
            self._site_verdicts.take(rule_ids),
            pc.if_else(patterns.is_null(), "allow", "block"),
        )
        rules = self._site_names.take(rule_ids)
        return struct_array(
            host=hosts, path=paths, rule=rules, verdict=verdicts, pattern=patterns
        )


def canonical_url(host: str, path: str) -> str:
    """Normalise a host and path into the canonical URL used for glob matching."""
    hostname = _PORT.sub("", unquote(host.rpartition("@")[2])).rstrip(".")
    path = unquote(path)
    resolved_path = posixpath.normpath("/" + path.lstrip("/"))
    return (
        hostname
        + (posixpath.join(resolved_path, "") if path.endswith("/") else resolved_path)
    ).lower()


def judge_urls(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for each row of ``pages``.

    ``rule`` and ``pattern`` are null when there is no match, and pages that match neither are allowed. A URL that is
    null or has no ``://`` gets an empty host and path. URLs are never truncated.
    """
    return pages.select("page_id", _url_verdict(policy).alias("judged")).select(
        "page_id", "judged.*"
    )


def drop_blocked(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Filter ``pages`` to the rows the policy allows, preserving all columns."""
    return pages.where(_url_verdict(policy)["verdict"] == "allow")


def _url_verdict(policy: UrlPolicy) -> Column:
    schema = "host string, path string, rule string, verdict string, pattern string"
    return make_text_udf("judge_urls", policy.judge, schema)(sanitized_text("url"))
