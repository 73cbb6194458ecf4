"""Delivered CSV files, read from their text lines.

Each delivered file arrives as rows ``(file_name, line_no, line)``.  The kind
of file comes from its name prefix.  Line 1 is a header (its names are not
trusted; columns bind by position), one trailing carriage return is dropped
(CRLF files) and empty lines are skipped.

Every line is handled independently, so parsing is a narrow, row-wise plan:
no shuffle, all JVM-side expressions, any number of files in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    BAD_CHECKS,
    BYTE_ORDER_MARK,
    PARSERS,
    drop_trailing_cr,
    has_open_quote,
    parse_fields,
    bind,
    split_fields,
    unquote,
)


@dataclass(frozen=True)
class FileKind:
    name: str
    prefix: str
    columns: tuple[tuple[str, str], ...]

    @property
    def header(self) -> str:
        return ",".join(c for c, _ in self.columns)


# The three kinds of delivered files: name prefix and positional columns.
CUSTOMERS = FileKind(
    "customers",
    "customers_",
    (
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("national_id", "string"),
        ("birth_date", "date"),
        ("city", "string"),
    ),
)
ACCOUNTS = FileKind(
    "accounts",
    "accounts_",
    (
        ("account_id", "bigint"),
        ("customer_id", "bigint"),
        ("account_type", "string"),
        ("opened_date", "date"),
        ("balance", "double"),
    ),
)
TRANSACTIONS = FileKind(
    "transactions",
    "transactions_drop_",
    (
        ("transaction_id", "bigint"),
        ("account_id", "bigint"),
        ("transaction_date", "date"),
        ("transaction_type", "string"),
        ("amount", "double"),
    ),
)
KINDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

# Order in which validation failures are reported; the first one wins.
REASONS = (
    "bad_quoting",
    "too_few_fields",
    "too_many_fields",
    "null_key",
    "bad_integer",
    "bad_date",
    "bad_decimal",
)
_REASON_BY_TYPE = {"bigint": "bad_integer", "date": "bad_date", "double": "bad_decimal"}


def kind_of(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = F.lit(None).cast("string")
    for k in reversed(KINDS):
        out = F.when(c.startswith(k.prefix), F.lit(k.name)).otherwise(out)
    return out


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _failure(kind: FileKind, text: Column, fields: Column, n: Column) -> tuple[Column, Column]:
    """(reason, field) of the first failed check of a data line of ``kind``."""
    expected = len(kind.columns)
    checks: list[tuple[Column, str, str | None]] = [
        (has_open_quote(text), "bad_quoting", None),
        (n < expected, "too_few_fields", None),
        (n > expected, "too_many_fields", None),
        (_field(fields, 0).isNull(), "null_key", kind.columns[0][0]),
    ]
    for dtype in ("bigint", "date", "double"):
        for i, (name, t) in enumerate(kind.columns):
            if t == dtype:
                checks.append((BAD_CHECKS[t](_field(fields, i)), _REASON_BY_TYPE[t], name))
    reason = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    for cond, r, f in reversed(checks):
        reason = F.when(cond, F.lit(r)).otherwise(reason)
        field = F.when(cond, F.lit(f).cast("string")).otherwise(field)
    return reason, field


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landing line with its kind, role and first validation failure.

    Adds ``kind``, ``text`` (line without one trailing CR), ``is_header``,
    ``is_blank`` (a non-header line that is empty), ``is_data`` and, for data
    lines of a known kind, ``reason`` and ``field`` (NULL when valid).
    """
    text = drop_trailing_cr("line")
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        kind_of("file_name").alias("kind"),
        text.alias("text"),
        (F.col("line_no") == 1).alias("is_header"),
    ).withColumn("is_blank", ~F.col("is_header") & (F.col("text") == ""))
    base = base.withColumn("is_data", ~F.col("is_header") & ~F.col("is_blank"))

    def checks(raw: Column) -> Column:
        # ``raw`` (the split line) and ``fields`` are bound once per line.
        def with_fields(fields: Column) -> Column:
            reason = F.lit(None).cast("string")
            field = F.lit(None).cast("string")
            for k in reversed(KINDS):
                r, f = _failure(k, F.col("text"), fields, F.size(raw))
                is_k = F.col("kind") == k.name
                reason = F.when(is_k, r).otherwise(reason)
                field = F.when(is_k, f).otherwise(field)
            return F.struct(reason.alias("reason"), field.alias("field"))

        return bind(F.transform(raw, lambda v: F.when(unquote(v) != "", unquote(v))), with_fields)

    outcome = F.when(
        F.col("is_data") & F.col("kind").isNotNull(), bind(split_fields(F.col("text")), checks)
    )
    return (
        base.withColumn("_v", outcome)
        .withColumn("reason", F.col("_v.reason"))
        .withColumn("field", F.col("_v.field"))
        .drop("_v")
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation, with the first reason and field."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "kind", "reason", "field", F.col("text").alias("line")
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that are data lines of a known kind and pass validation."""
    c = classify_lines(lines)
    return c.where(F.col("is_data") & F.col("kind").isNotNull() & F.col("reason").isNull()).select(
        "file_name", "line_no", "line"
    )


def parse_kind(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Typed rows of one kind of file, one per non-empty data line.

    Fields bind by position; missing fields are NULL and extra ones ignored;
    an empty field is NULL; strings keep their text; a field that does not
    parse under its type is NULL and the row is kept.
    """
    text = drop_trailing_cr("line")
    data = lines.where(F.col("file_name").startswith(kind.prefix) & (F.col("line_no") != 1)).select(
        "file_name", "line_no", text.alias("_text")
    ).where(F.col("_text") != "")
    data = data.withColumn("_fields", parse_fields(F.col("_text")))
    fields = F.col("_fields")
    cols = []
    for i, (name, t) in enumerate(kind.columns):
        raw = _field(fields, i)
        cols.append((raw if t == "string" else PARSERS[t](raw)).alias(name))
    return data.select("file_name", "line_no", *cols)


def ingest_customers(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, CUSTOMERS)


def ingest_accounts(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, ACCOUNTS)


def ingest_transactions(lines: DataFrame) -> DataFrame:
    return parse_kind(lines, TRANSACTIONS)


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts, accepted and rejected lines, anomalies."""
    c = classify_lines(lines)
    header = F.regexp_replace(F.col("text"), "^" + BYTE_ORDER_MARK, "")
    standard = F.lit(False)
    for k in KINDS:
        standard = F.when(F.col("kind") == k.name, header == F.lit(k.header)).otherwise(standard)
    agg = c.groupBy("file_name").agg(
        F.first("kind", ignorenulls=True).alias("_kind"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("is_header"), standard)).alias("_std"),
    )
    return agg.select(
        "file_name",
        F.coalesce("_kind", F.lit("unknown")).alias("kind"),
        "lines",
        "blank_lines",
        (F.col("lines") - 1 - F.col("blank_lines") - F.col("rejected_lines")).alias("accepted_lines"),
        "rejected_lines",
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.coalesce("_std", F.lit(False)).alias("header_standard"),
    )


# Type candidates tried by schema inference, narrowest first.
_INFER_ORDER = ("int", "bigint", "double", "date", "boolean")


def _fits(text: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast(dtype).isNotNull()
    if dtype == "double":
        return text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    if dtype == "date":
        return PARSERS["date"](text).isNotNull()
    return F.lower(text).isin("true", "false")


def _header_names(header_line: str) -> list[str]:
    text = header_line.lstrip(BYTE_ORDER_MARK)
    if text.endswith("\r"):
        text = text[:-1]
    names, seen = [], {}
    for i, raw in enumerate(_split_header(text)):
        name = raw.strip() or f"_c{i}"
        if name in seen:
            seen[name] += 1
            name = f"{name}_{seen[name]}"
        else:
            seen[name] = 0
        names.append(name)
    return names


def _split_header(text: str) -> list[str]:
    out, cur, quoted = [], [], False
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            if quoted and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def csv_scan_inferred(lines: DataFrame, file_prefix: str) -> DataFrame:
    """Read the files starting with ``file_prefix`` as one CSV dataset, taking
    column names from the header of the first file and types from the data.

    Like Spark's CSV ``inferSchema``, this makes one pass over the data: a
    single aggregation records, per column, which types every non-empty value
    fits; the narrowest type that fits all of them wins (otherwise STRING).
    Values that do not fit the chosen type are NULL.
    """
    files = lines.where(F.col("file_name").startswith(file_prefix))
    first = files.where(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    if first is None:
        raise ValueError(f"no file starts with {file_prefix!r}")
    names = _header_names(first[0])
    text = drop_trailing_cr("line")
    data = files.where(F.col("line_no") != 1).select(text.alias("_t")).where(F.col("_t") != "")
    data = data.select(parse_fields(F.col("_t")).alias("_f"))
    checks = []
    for i in range(len(names)):
        v = _field(F.col("_f"), i)
        for t in _INFER_ORDER:
            checks.append(F.bool_and(v.isNull() | _fits(v, t)).alias(f"{i}:{t}"))
    outcome = data.agg(*checks).first()
    types = []
    for i in range(len(names)):
        chosen = next((t for t in _INFER_ORDER if outcome[f"{i}:{t}"]), "string")
        types.append(chosen)
    cols = []
    for i, (name, t) in enumerate(zip(names, types)):
        v = _field(F.col("_f"), i)
        if t == "string":
            cols.append(v.alias(name))
        elif t == "date":
            cols.append(PARSERS["date"](v).alias(name))
        elif t == "boolean":
            cols.append(F.lower(v).try_cast("boolean").alias(name))
        else:
            cols.append(v.try_cast(t).alias(name))
    return data.select(*cols)


def kinds_by_name() -> dict[str, FileKind]:
    return {k.name: k for k in KINDS}


__all__: Sequence[str] = [
    "KINDS",
    "classify_lines",
    "quarantine_bad_lines",
    "accepted_lines",
    "parse_kind",
    "ingest_customers",
    "ingest_accounts",
    "ingest_transactions",
    "landing_file_audit",
    "csv_scan_inferred",
]
