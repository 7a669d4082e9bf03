"""Finding and redacting credentials, with built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Some parts speak for
themselves. Others, such as a user name or a random-looking word, are weak: they are reported only
if a complementary part lies close by in the same paragraph or configuration section.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.expressions import collect_sorted_list
from pickpost.functions.frames import aggregate
from pickpost.llm.corpus import (
    join_results_by_row_key,
    pack_keyed_rows,
    select_keyed_texts,
)
from pickpost.operators.joins import lookup
from pickpost.storage.scratch import materialize

# Code points that may lie between two parts of one credential.
MAX_PART_DISTANCE = 200

MASK = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A part is a ``value`` of at least ``shortest`` characters. Any ``lead`` before it holds : or =."""

    kind: str
    role: str
    value: str
    lead: str = ""
    shortest: int = 1
    weak: bool = False

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


def assignment_pattern(names: str) -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?"""


VALUE_CHARS = "[A-Za-z0-9+/_.=-]"
BASE64_CHARS = "[A-Za-z0-9+/_-]"
MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={BASE64_CHARS}*[{needed}])" for needed in ("A-Z", "a-z", "0-9")
)
RANDOM_TOKEN_PATTERN = f"(?<!{BASE64_CHARS})(?={BASE64_CHARS}{{32}}){MIXED_CHARS_LOOKAHEAD}{BASE64_CHARS}++={{0,2}}"
SERVICE_SCHEMES = r"amqps?|ftps?|jdbc:\w+|ldaps?|mongodb(?:\+srv)?|mysql|postgres(?:ql)?|rediss?|s3|sftp|smtps?|ssh"
PASSWORD_NAMES = "(?<![a-z])(?:pass(?:code|phrase|wd|word)?|pin|pwd)"
ACCOUNT_NAMES = "user(?:_?name)?|login|account|(?:client|key)_?id"
HOST_NAMES = "endpoint|host(?:name)?|server"
AUTHORIZATION_PREFIX = assignment_pattern("authorization") + r"(?i:basic|bearer)\x20++"

# The signs of the two parts in ://user:password@host. A password in brackets or braces is a placeholder.
URL_USER, URL_PASSWORD = r"""[^\s/?#"':]""", r"""[^\s/?#"'\[<{]"""

RULES = (
    CredentialRule(
        "assign",
        "secret",
        f"{VALUE_CHARS}+",
        assignment_pattern("password|passwd|secret|token|api_?key"),
        shortest=6,
    ),
    CredentialRule("access", "identifier", "AKIA[A-Z0-9]+", shortest=20),
    CredentialRule("hex", "secret", "[0-9a-f]{24,}", shortest=24),
    CredentialRule("random", "secret", RANDOM_TOKEN_PATTERN, shortest=32, weak=True),
    CredentialRule(
        "phrase",
        "secret",
        r"""[^\s"',;\[]+""",
        assignment_pattern(PASSWORD_NAMES),
        shortest=4,
        weak=True,
    ),
    CredentialRule(
        "header",
        "secret",
        f"{VALUE_CHARS}+",
        AUTHORIZATION_PREFIX,
        shortest=12,
        weak=True,
    ),
    CredentialRule(
        "account",
        "identifier",
        r"[\w.@-]+",
        assignment_pattern(ACCOUNT_NAMES),
        weak=True,
    ),
    CredentialRule(
        "url",
        "endpoint",
        rf"""\b(?:(?:{SERVICE_SCHEMES})://|https?://api\.)[^\s"'<>]+""",
        weak=True,
    ),
    CredentialRule(
        "host",
        "endpoint",
        r"[\w.:/-]+",
        assignment_pattern(HOST_NAMES),
        shortest=4,
        weak=True,
    ),
    CredentialRule(
        "url_user", "identifier", f"{URL_USER}++(?=:{URL_PASSWORD}+@)", "://", weak=True
    ),
    CredentialRule(
        "url_password",
        "secret",
        f"{URL_PASSWORD}+(?=@)",
        f"://{URL_USER}*+:",
        weak=True,
    ),
    CredentialRule(
        "url_host",
        "endpoint",
        r"[\w.-]+",
        f"://{URL_USER}*+:{URL_PASSWORD}+@",
        weak=True,
    ),
)

# An empty line or a section header starts a new scope.
SCOPE_BREAK = CredentialRule(
    "break", "break", r"\n[\x20\t\r]*+(?=\n|\[[^\[\]\n]++\][\x20\t\r]*+\n)", weak=True
)


def find_secrets(
    docs: DataFrame, reach: int = MAX_PART_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """For each row its ``doc_id`` and its ``spans`` of ``kind, start, end, weak``.

    Positions count code points from 0, with the end left out. Each kind is matched on its own,
    leftmost first and without overlap, and an assignment's span is its value. With ``whole_matches``
    a strong span is all that its pattern matched, so an assignment starts at its name. Spans are
    ordered by start, then as in ``RULES``. A null or empty text has none.
    """
    start = "if(weak, start, match_start)" if whole_matches else "start"
    listed = collect_sorted_list(
        f"struct(kind, {start} AS start, end, weak)", by=f"struct({start}, rule)"
    )
    found = aggregate(
        _find_reportable_parts(docs, reach), ["row_key"], f"{listed} AS spans"
    )
    rows = lookup(select_keyed_texts(docs).drop("text"), found, ["row_key"], "left")
    return rows.selectExpr(
        "row_key.doc_id AS doc_id", "coalesce(spans, array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame, mask: str = MASK, reach: int = MAX_PART_DISTANCE
) -> DataFrame:
    """All rows, with the mask in ``text`` wherever :func:`find_secrets` reports a span.

    Spans that touch or overlap share one mask. Other texts, null ones included, stay as they are.
    """
    earlier = (
        "ORDER BY byte_start, rule ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    covered = f"max(byte_end) OVER (PARTITION BY row_key {earlier}) AS covered"
    spans = _find_reportable_parts(docs, reach).selectExpr("*", covered)
    gap = "if(covered >= byte_start, NULL, struct(coalesce(covered, 0) AS start, byte_start AS end))"
    gaps = aggregate(
        spans,
        ["row_key"],
        f"sort_array(collect_list({gap})) AS gaps",
        "max(byte_end) AS rest",
    )

    def masked(content: Column) -> Column:
        kept = F.transform(
            "gaps",
            lambda part: F.substr(content, part.start + 1, part.end - part.start),
        )
        kept = F.array_append(kept, F.substr(content, F.col("rest") + 1))
        return F.array_join(kept.cast("array<string>"), mask)

    # Bytes can be sliced without counting characters, and a lambda's argument is not copied for each slice.
    text = F.transform(F.array(F.make_valid_utf8("row.text").cast("binary")), masked)[0]
    row = F.when(F.col("gaps").isNull(), F.col("row")).otherwise(
        F.col("row").withField("text", text)
    )
    return join_results_by_row_key(
        pack_keyed_rows(docs), materialize(gaps), "left"
    ).select(F.inline(F.array(row)))


def _find_reportable_parts(docs: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones with a complementary part within reach.

    The interval join is an equi-join on stretches of ``reach`` code points. A stretch holds few
    parts, so a text full of credentials costs no more than their number.
    """
    parts = materialize(_extract_candidate_parts(docs))
    stretch = max(reach, 1)
    within_reach = (
        f"sequence((start - {reach}) DIV {stretch}, (end + {reach}) DIV {stretch})"
    )
    weak = (
        parts.filter("weak")
        .selectExpr("*", f"explode({within_reach}) AS stretch")
        .alias("part")
    )
    ends = f"array_distinct(array(start DIV {stretch}, end DIV {stretch}))"
    partners = parts.selectExpr("*", f"explode({ends}) AS stretch").alias("other")
    together = f"""
        part.row_key = other.row_key AND part.scope = other.scope AND part.stretch = other.stretch
        AND (part.role = 'secret') != (other.role = 'secret')
        AND greatest(part.start - other.end, other.start - part.end) BETWEEN 0 AND {reach}
    """
    linked = (
        weak.join(partners, F.expr(together), "left_semi").drop("stretch").distinct()
    )
    return parts.filter("NOT weak").union(linked)


def _extract_candidate_parts(docs: DataFrame) -> DataFrame:
    """Every candidate part with its ``scope`` and its place, in code points and in bytes.

    A weak part with the very span of a strong one says nothing new, and is left out.
    """
    rules = (*RULES, SCOPE_BREAK)
    suspects = select_keyed_texts(docs).filter(_may_contain_secret(F.col("text")))
    suspects = suspects.withColumn("text", F.make_valid_utf8("text"))
    found = F.concat(
        *(_find_rule_matches(rule, number) for number, rule in enumerate(rules))
    )
    matches = (
        suspects.select("row_key", F.inline(found)).distinct().repartition("row_key")
    )
    so_far = "OVER (PARTITION BY row_key, rule ORDER BY place)"
    spans = matches.selectExpr(
        *("row_key", "rule", "kind", "role", "weak", "long_enough"),
        f"int(sum(step) {so_far}) AS end",
        f"int(sum(byte_step) {so_far}) AS byte_end",
        "end - length AS start",
        "end - matched AS match_start",
        "byte_end - bytes AS byte_start",
    )
    scoped = spans.filter("long_enough").selectExpr(
        "*",
        "count_if(role = 'break') OVER (PARTITION BY row_key ORDER BY start) AS scope",
        "bool_and(weak) OVER (PARTITION BY row_key, start, end) AS only_weak",
    )
    return scoped.filter("role != 'break' AND weak = only_weak").drop(
        "long_enough", "only_weak"
    )


def _may_contain_secret(text: Column) -> Column:
    """Whether a text has a strong part or a weak secret, without which nothing is reported.

    Such a part needs an assignment sign or a long word, which most prose is quickly seen to lack.
    """
    telling = [rule for rule in RULES if rule.role == "secret" or not rule.weak]
    assigned, bare = (
        [rule for rule in telling if bool(rule.lead) == led] for led in (True, False)
    )
    has_sign = text.contains("=") | text.contains(":")
    has_long_word = F.concat(F.lit(" "), text).rlike(
        f" [^ ]{{{min(rule.shortest for rule in bare)}}}"
    )

    def matches_any(rules: list[CredentialRule]) -> Column:
        return reduce(operator.or_, (text.rlike(rule.pattern) for rule in rules))

    return has_sign & matches_any(assigned) | has_long_word & matches_any(bare)


def _find_rule_matches(rule: CredentialRule, number: int) -> Column:
    """A rule's matches in order, each with the ``step`` from the end of the one before to its own."""
    pattern = F.lit(rule.pattern)
    whole, values = (F.regexp_extract_all("text", pattern, group) for group in (0, 1))
    found = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        whole.alias("whole"),
        values.alias("value"),
    )

    def describe(match: Column, place: Column) -> Column:
        fields = {
            "rule": F.lit(number),
            "kind": F.lit(rule.kind),
            "role": F.lit(rule.role),
            "weak": F.lit(rule.weak),
            "place": place,
            "step": F.length(match.gap) + F.length(match.whole),
            "byte_step": F.octet_length(match.gap) + F.octet_length(match.whole),
            "matched": F.length(match.whole),
            "length": F.length(match.value),
            "bytes": F.octet_length(match.value),
            "long_enough": F.length(match.value) >= rule.shortest,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    described = F.transform(
        F.filter(found, lambda match: match.whole.isNotNull()), describe
    )
    return F.when(F.col("text").rlike(rule.pattern), described).otherwise(F.array())
