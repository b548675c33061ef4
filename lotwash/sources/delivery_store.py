"""Incremental, exactly-once ingestion of delivered listing files into typed tables."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import parse_field
from lotwash.functions.names import quote_identifiers, literal, quoted
from lotwash.operators.columns import create_local_frame
from lotwash.sources.csv_lines import LINES_SCHEMA, read_delivery
from lotwash.sources.csv_records import CsvRecords
from lotwash.sources.csv_types import (
    infer_types,
    collect_schema,
    make_unique_column_names,
)
from lotwash.sources.versions import VersionStore

log = logging.getLogger(__name__)


class DeliveryStore:
    """Parquet tables under ``<path>/load=<n>/status=<status>/dataset=<dataset>``.

    The status is 'accepted', 'quarantined' or 'header'. A load parses its lines once and writes all
    three in one job. It is committed only when that job succeeds, so an interrupted load is redone.
    """

    def __init__(self, spark: SparkSession, path: str, column_types: Mapping[str, str]):
        self._spark = spark
        self._path = path
        self._column_types = column_types
        self._loads = VersionStore(spark, path)

    def load(
        self,
        data_dir: str,
        header_names: Mapping[str, str] | None = None,
        whole_records: bool = False,
    ) -> None:
        """Ingest the files in ``data_dir`` that have not been loaded yet.

        ``header_names`` maps column names to the headers used in the files, where they differ. It
        must match the mapping used by previous loads, because their files are not read again. With
        ``whole_records``, quoted fields may span multiple lines.
        """
        header_overrides = {
            name: header
            for name, header in (header_names or {}).items()
            if header != name
        }
        overrides_json = json.dumps(header_overrides, sort_keys=True)
        previous_loads = self._loads.finished()
        loaded_lines = None
        if previous_loads:
            self._require_naming(overrides_json)
            # Every loaded file has a header or quarantined lines; the last load has the highest id.
            loaded_lines = self._stored().where(
                f"status != 'accepted' OR load = {previous_loads[-1].number}"
            )
        delivery = read_delivery(self._spark, data_dir, loaded_lines, whole_records)
        delivery = delivery.where("line_no = 1 OR line_text != ''")
        if previous_loads and delivery.lines.isEmpty():
            return
        records = CsvRecords(delivery)
        rows = records.parse(self._column_types, header_names)
        missing, unknown = records.unmatched_names(
            [header_overrides.get(n, n) for n in self._column_types]
        )
        if unknown or set(missing) & set(header_overrides.values()):
            log.warning(
                "Header names %s match no column, and no header names %s.",
                unknown,
                missing,
            )
        self._loads.write(
            rows.selectExpr(
                "if(outcome IN ('accepted', 'header'), outcome, 'quarantined') AS status",
                "dataset",
                "line_id",
                "file_name",
                "line_no",
                "record.*",
                "if(outcome = 'accepted', extras, NULL) AS extras",
                f"{literal(overrides_json)} AS header_names",
                "if(outcome = 'accepted', NULL, line_text) AS line_text",
                "if(outcome IN ('accepted', 'header'), NULL, outcome) AS reason",
            ),
            "load",
            partition_by=["status", "dataset"],
        )

    def accepted(self) -> DataFrame:
        """Return ``line_id``, ``dataset`` and the declared columns of every accepted line."""
        rows = self._stored().where("status = 'accepted'")
        return rows.select("line_id", "dataset", *quote_identifiers(self._column_types))

    def table(self, dataset: str) -> DataFrame:
        """Return a dataset's ``line_id``, declared columns and extra columns with inferred types."""
        rows = self._stored().where(
            f"status = 'accepted' AND dataset = {literal(dataset)}"
        )
        cells = rows.selectExpr("explode(extras) AS (column_name, text)")
        extra_types = collect_schema(infer_types(cells, ["column_name"]), "column_name")
        declared_columns = ["line_id", *self._column_types]
        return rows.selectExpr(
            *quote_identifiers(declared_columns),
            *(
                f"{parse_field(f'extras[{literal(header)}]', data_type)} AS {quoted(name)}"
                for (header, data_type), name in zip(
                    extra_types.items(),
                    make_unique_column_names(extra_types, declared_columns),
                )
            ),
        )

    def line_counts(self) -> DataFrame:
        """Return the ``n_accepted`` and ``n_quarantined`` line counts for each ``dataset``."""
        statuses = ("accepted", "quarantined")
        count_exprs = (
            f"count_if(status = '{status}') AS n_{status}" for status in statuses
        )
        return self._stored().groupBy("dataset").agg(*map(F.expr, count_exprs))

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines, each with its rejection ``reason``."""
        rows = self._stored().where("status = 'quarantined'")
        return rows.select("file_name", "line_no", "line_text", "reason")

    def _require_naming(self, overrides_json: str) -> None:
        mismatch_sql = (
            f"status = 'header' AND header_names != {literal(overrides_json)}"
        )
        if (
            conflict := self._stored()
            .where(mismatch_sql)
            .select("header_names")
            .first()
        ):
            raise ValueError(
                f"{self._path} was loaded with the header names {conflict[0]}, not {overrides_json}."
                " Load into a new folder to read the files again."
            )

    def _stored(self) -> DataFrame:
        declared_ddl = ", ".join(
            f"{quoted(name)} {data_type}"
            for name, data_type in self._column_types.items()
        )
        schema = (
            f"{LINES_SCHEMA}, load INT, status STRING, reason STRING, header_names STRING,"
            f" extras MAP<STRING, STRING>, {declared_ddl}"
        )
        paths = [load.path for load in self._loads.finished()]
        if not paths:
            return create_local_frame(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
