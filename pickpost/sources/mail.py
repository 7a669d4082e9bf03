"""Parsers for the mailer's three delimited files: recipients, saved searches and job postings.

Lines are split manually because the formats have no quoting and distinguish empty fields from
missing ones. The CSV reader would preserve neither property.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pickpost.functions.frames import union_all, with_columns_evaluated_once
from pickpost.functions.text import is_integer, split_fields
from pickpost.sources.status import HEADER, OK, status_expr, rejected_rows
from pickpost.sources.tables import (
    LINES_SCHEMA,
    POSTING_LINES_SCHEMA,
    SEARCH_LINES_SCHEMA,
    read_lines,
)

# Field names in file order, and the substring that identifies a recipient header line.
LOCATION_FIELDS = ("tdfk_cd", "area1_cd", "area2_cd", "sarea_cd")
RECIPIENT_FIELDS = ("usr_mgr_no", "mail", "mail_management_id")
SEARCH_FIELDS = ("usr_mgr_no", "knsk_mgr_no", "kyub_flg", *LOCATION_FIELDS)
POSTING_FIELDS = ("job_mgr_no", "kyubo_sort", *LOCATION_FIELDS, "gyo_name")
HEADER_MARKER = "management_id"

MEMBER_KEY = "usr_mgr_no"
JOB_KEY = "job_mgr_no"


@dataclass(frozen=True)
class LineFormat:
    """Parsing, validation and casting rules for a delimited format, for batch or streaming input.

    ``faults`` maps rejection reasons to SQL conditions, and the first match is reported.
    Conditions can reference the raw ``line`` and its ``fields`` array.
    """

    schema: str
    separator: str
    names: tuple[str, ...]
    faults: Mapping[str, str]
    integers: tuple[str, ...] = ()

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_lines(spark, path, self.schema)

    def check(self, lines: DataFrame) -> DataFrame:
        """Add a validation ``status`` and the parsed fields, which are null for invalid lines."""
        validated = with_columns_evaluated_once(
            self._split(lines), status=status_expr(**self.faults)
        )
        field_exprs = [
            f"if(status = '{OK}', {self._field(name)}, NULL) AS {name}"
            for name in self.names
        ]
        return validated.selectExpr(*lines.columns, "status", *field_exprs)

    def valid(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines with parsed fields in place of the raw text."""
        valid_lines = self._split(lines).filter(
            f"{status_expr(**self.faults)} = '{OK}'"
        )
        field_exprs = [f"{self._field(name)} AS {name}" for name in self.names]
        return valid_lines.selectExpr("* EXCEPT (line, fields)", *field_exprs)

    def broken(self, lines: DataFrame) -> DataFrame:
        """Return the invalid non-header lines with their raw text and rejection ``reason``."""
        validated = self._split(lines).selectExpr(
            "*", f"{status_expr(**self.faults)} AS status"
        )
        return rejected_rows(validated, "line_id", "line")

    def _split(self, lines: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            lines, fields=split_fields("coalesce(line, '')", self.separator)
        )

    def _field(self, name: str) -> str:
        field_expr = f"get(fields, {self.names.index(name)})"
        return (
            f"try_cast({field_expr} AS BIGINT)" if name in self.integers else field_expr
        )


RECIPIENTS = LineFormat(
    LINES_SCHEMA,
    ",",
    RECIPIENT_FIELDS,
    faults={
        HEADER: f"contains(line, '{HEADER_MARKER}')",
        "short": f"size(fields) < {len(RECIPIENT_FIELDS)}",
        "bad_integer": f"NOT ({is_integer('get(fields, 0)')} AND {is_integer('get(fields, 2)')})",
    },
    integers=(MEMBER_KEY, "mail_management_id"),
)

# A search's member number may be padded with spaces. All other fields are left untrimmed.
SEARCHES = LineFormat(
    SEARCH_LINES_SCHEMA,
    ",",
    SEARCH_FIELDS,
    faults={
        "short": f"size(fields) < {len(SEARCH_FIELDS)}",
        "bad_integer": f"NOT {is_integer('trim(get(fields, 0))')}",
    },
    integers=(MEMBER_KEY,),
)

POSTINGS = LineFormat(
    POSTING_LINES_SCHEMA,
    "\t",
    POSTING_FIELDS,
    faults={"short": f"size(fields) < {len(POSTING_FIELDS)}"},
)


@dataclass(frozen=True)
class MailFiles:
    """The three input paths of a mail run, each read with :func:`read_lines`."""

    spark: SparkSession
    recipients_path: str
    searches_path: str
    postings_path: str

    def recipients(self) -> DataFrame:
        return RECIPIENTS.valid(RECIPIENTS.read(self.spark, self.recipients_path))

    def searches(self) -> DataFrame:
        return SEARCHES.valid(SEARCHES.read(self.spark, self.searches_path))

    def postings(self) -> DataFrame:
        return POSTINGS.valid(POSTINGS.read(self.spark, self.postings_path))

    def read(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the valid recipients, searches and postings."""
        return self.recipients(), self.searches(), self.postings()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines of all three files, each tagged with its source ``file``."""

        def read_rejected(name: str, line_format: LineFormat, path: str) -> DataFrame:
            return line_format.broken(line_format.read(self.spark, path)).selectExpr(
                "*", f"'{name}' AS file"
            )

        return union_all(
            read_rejected("recipients", RECIPIENTS, self.recipients_path),
            read_rejected("searches", SEARCHES, self.searches_path),
            read_rejected("postings", POSTINGS, self.postings_path),
        )
