r"""Ordered, data-driven regex rewrite rules.

Dictionary maintainers write rules in Python's ``re.sub`` syntax: ``^(\d)tie$`` -> ``\1tier``. Spark
uses Java's regex engine, so each rule is validated and translated once, before any row is read.
Rules are only ever applied by the Java engine.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer rule lists use F.aggregate, as one nested call per rule would overflow the planner's stack.
MAX_NESTED_RULES = 48

# Treat only \n as a line terminator, and make \d, \s, \w and \b Unicode-aware.
_JAVA_FLAGS = "(?dU)"

_PATTERN_TOKEN = re.compile(
    r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?P<\w+>|\(\?P=\w+\)|\(\?#[^)]*\)|\(\?\(|\(\?[a-zA-Z]+"
    r"|\{(?:\d+|\d*,\d*)\}|\{",
    re.DOTALL,
)
_CLASS_TOKEN = re.compile(r"\\.|[\[&]", re.DOTALL)
_REPLACEMENT_TOKEN = re.compile(
    r"\\g<(\w+)>|\\([1-9][0-9]?)|(\\[0-7]{1,3}|\\.|.)", re.DOTALL
)

# Python-to-Java token translations, outside and inside a character class.
_JAVA_TOKENS = {r"\Z": r"\z", r"\v": r"\x0b", "{": r"\{"}
_JAVA_CLASS_TOKENS = {r"\v": r"\x0b", r"\b": r"\x08", "[": r"\[", "&": r"\&"}


class InvalidRule(ValueError):
    """Raised when a rewrite rule is malformed or uses unsupported syntax."""


@dataclass
class Rule:
    """A regex rewrite rule. Construction raises ``InvalidRule`` with the rule number if invalid."""

    rule_no: int
    regex: str
    replacement: str
    java_regex: str = field(init=False, repr=False)
    java_replacement: str = field(init=False, repr=False)

    def __post_init__(self) -> None:
        try:
            pattern = re.compile(self.regex)
            parts = _parse_replacement(pattern, self.replacement)
            self.java_regex = _to_java_regex(pattern)
        except (re.error, TypeError) as error:
            raise InvalidRule(
                f"Rule {self.rule_no} ({self.regex!r} -> {self.replacement!r}) is invalid: {error}"
            ) from error
        self.java_replacement = "".join(
            (
                f"${part}"
                if isinstance(part, int)
                else re.sub(r"[\\$0-9]", r"\\\g<0>", part)
            )
            for part in parts
        )


def apply_rewrite_rules(
    text: Column, rules: Sequence[Rule], skipped_rule_no: Column | None = None
) -> Column:
    """Apply the rules in order, each replacing all its matches in the previous rule's output.

    ``skipped_rule_no`` optionally gives the number of a rule to skip for each row.
    """

    def apply_rule(text, rule_no, regex, replacement):
        if skipped_rule_no is not None:
            replacement = F.when(skipped_rule_no == rule_no, "$0").otherwise(
                replacement
            )
        return F.regexp_replace(text, regex, replacement)

    def apply_all(text):
        return reduce(lambda acc, step: apply_rule(acc, *step), steps, text)

    steps = [(rule.rule_no, rule.java_regex, rule.java_replacement) for rule in rules]
    if len(steps) <= 1:
        return apply_all(text)
    if len(steps) <= MAX_NESTED_RULES:
        # The lambda keeps the rules out of the whole-stage codegen method. Inlining them would
        # exceed the JIT's method size limit and make every row several times slower.
        return F.transform(F.array(text), apply_all)[0]
    rules_json = json.dumps([dict(zip(("no", "regex", "by"), step)) for step in steps])
    rules_array = F.from_json(
        F.lit(rules_json), "array<struct<no: long, regex: string, by: string>>"
    )
    return F.aggregate(
        rules_array,
        text,
        lambda acc, step: apply_rule(acc, step.no, step.regex, step.by),
    )


def _to_java_regex(pattern: re.Pattern) -> str:
    def translate(match: re.Match) -> str:
        token = match[0]
        if token.startswith("["):
            return "[" + _CLASS_TOKEN.sub(
                lambda m: _JAVA_CLASS_TOKENS.get(m[0], m[0]), token[1:]
            )
        if token.startswith("(?P<"):
            return "("
        if token.startswith("(?P="):
            return f"(?:\\{pattern.groupindex[token[4:-1]]})"
        if token.startswith("(?#"):
            return ""
        if token.startswith("(?") and not set(token[2:]) <= set("ims"):
            raise re.error(f"{token} is not supported")
        return _JAVA_TOKENS.get(token, token.replace("{,", "{0,"))

    return _JAVA_FLAGS + _PATTERN_TOKEN.sub(translate, pattern.pattern)


def _parse_replacement(pattern: re.Pattern, replacement: str) -> list[int | str]:
    """Parse ``replacement`` into a sequence of group numbers and literal text."""
    parts: list[int | str] = []
    for name, digits, literal in _REPLACEMENT_TOKEN.findall(replacement):
        if literal:
            parts.append(re.sub("", literal, ""))
            continue
        if len(digits) == 2 and int(digits) > pattern.groups:
            digits, literal = digits
        group = name or digits
        group_no = int(group) if group.isdecimal() else pattern.groupindex.get(group)
        if group_no is None or group_no > pattern.groups:
            raise re.error(f"the pattern has no group {group}")
        parts += [group_no, literal]
    return parts
