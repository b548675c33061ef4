"""Export key and value columns as a single JSON object, the format dictionary maintainers use."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lotwash.functions.names import literal, quoted
from lotwash.functions.rules import Rule
from lotwash.sources.files import Folder, StagingFolder
from lotwash.workspace import measure


def write_json_object(
    frame: DataFrame,
    key: str,
    value: str,
    path: str,
    order: Sequence[Column | str] = (),
    around: tuple[str, str] = ("", ""),
) -> DataFrame:
    """Overwrite ``path`` with a JSON object that maps the ``key`` column to the ``value`` column.

    Keys must be unique, non-null strings. Members are sorted by ``order`` and then by key.
    ``around`` is a (prefix, suffix) pair that embeds the object in a larger document. Executors
    sort, serialize and write the members in parallel. The part files are then concatenated into
    one file, which replaces ``path`` atomically.

    Returns the written rows, which can be reused without recomputation.
    """
    spark = frame.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(
            f"{path} is a folder, and an export replaces only a file."
        )
    measured = measure(frame)
    sorted_df = measured.frame.orderBy(*order, quoted(key))
    first_key = sorted_df.first()[key] if measured.n_rows else ""
    members = sorted_df.selectExpr(
        f"if({quoted(key)} = {literal(first_key)}, ' ', ',') AS separator",
        f"to_json(map({quoted(key)}, {quoted(value)})) AS member",
    ).selectExpr("concat(separator, substring(member, 2, length(member) - 2))")
    with StagingFolder(spark, path) as staging:
        members.write.text(staging.path, compression="none")
        staging.write_text("opening", around[0] + "{\n")
        staging.write_text("closing", "}" + around[1] + "\n")
        part_files = sorted(
            staging.glob("part-*"), key=lambda name: int(name.split("-")[1])
        )
        staging.concatenate(["opening", *part_files, "closing"], "whole")
        staging.publish("whole", path)
    return measured.frame


def write_ruleset(aliases: DataFrame, rules: Sequence[Rule], path: str) -> DataFrame:
    """Write ``aliases`` (``key`` to ``label``) and ``rules`` as JSON; return the written aliases."""
    rules_json = json.dumps(
        [{"pattern": r.regex, "replace": r.replacement} for r in rules], indent=1
    )
    envelope = (f'{{"regex_rules": {rules_json},\n"aliases": ', "}")
    return write_json_object(aliases, "key", "label", path, ["label"], envelope)
