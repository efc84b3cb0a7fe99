"""Nightly landing files, one row per text line, parsed into typed raw rows.

CSV chunks: line 1 is a header; fields are comma separated and optionally enclosed in
double quotes, with a doubled quote standing for one. An empty field or an unquoted
``NULL`` is null. JSON chunks: one array, ``[`` and ``]`` on their own lines and one
object per line in between, followed by a comma except the last.

Lines are split, unquoted and typed with built-in regex and cast expressions, so parsing
is a narrow per-row projection that Spark spreads over every partition of the input; no
line ever depends on another, and chunk or line order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ENTITIES, Entity
from .documents import add_typed_doc
from .fields import add_typed, rows_where

# One CSV field: quoted (inner quotes doubled), unquoted (not starting with a quote), or empty.
# Possessive repeats never go back, so a field of any length needs no deep recursion.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
# A whole well-formed CSV line.
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Each field in turn, anchored at the line start or just after a separating comma.
SPLIT_PATTERN = rf"(?<=^|,)({_FIELD})(?=,|\z)"


def is_file_of(file_name: Column, entity: Entity) -> Column:
    """Whether a file brings an entity's rows: ``customers.csv`` or a chunk such as ``customers_20261104_000.csv``.

    The plain search for the name lets Spark skip stored blocks that hold only lines of other entities.
    """
    return file_name.contains(entity.name) & file_name.rlike(rf"(^|/){entity.name}(_[^/]*)?\.(csv|json)\z")


def split_csv(line: Column) -> Column:
    """Array of unquoted field texts (null for empty or unquoted NULL), or null if malformed.

    A line without any quote is well formed and is cut at its commas; only the others need the patterns.
    """
    raw = F.regexp_extract_all(line, F.lit(SPLIT_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        body = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
        return F.when((body == "") | (~quoted & (f == "NULL")), F.lit(None)).otherwise(body)

    plain = F.transform(F.split(line, ",", -1), lambda f: F.when(~f.isin("", "NULL"), f))
    return F.when(~line.contains('"'), plain).when(line.rlike(LINE_PATTERN), F.transform(raw, unquote))


def entity_of(file_name: Column) -> Column:
    expr = None
    for e in ENTITIES:
        cond = is_file_of(file_name, e)
        expr = F.when(cond, F.lit(e.name)) if expr is None else expr.when(cond, F.lit(e.name))
    return expr


def is_data_line(entity: Entity, line_no: Column, line: Column) -> Column:
    """Header lines of CSV chunks and bracket lines of JSON chunks carry no row."""
    if entity.name == "endorsements":
        return ~line.isin("[", "]")
    return line_no != 1


def _add_entity(df: DataFrame, entity: Entity, prefix: str = "", reason: str = "_reason", when: Column | None = None) -> DataFrame:
    """Add one entity's typed columns (``prefix + name``) and failure ``reason`` to data lines."""
    if entity.name == "endorsements":
        doc = F.regexp_replace(F.col("line"), r",$", "")
        staged = df.withColumn(f"_doc_{prefix}", doc if when is None else F.when(when, doc))
        out = add_typed_doc(staged, f"_doc_{prefix}", prefix=prefix, reason=reason, when=when)
        return out.drop(f"_doc_{prefix}")
    n = len(entity.fields)
    split = split_csv(F.col("line"))
    arr = f"_f_{prefix}"
    staged = df.withColumn(arr, split if when is None else F.when(when, split))
    texts = {name: F.try_element_at(F.col(arr), F.lit(i + 1)) for i, (name, _) in enumerate(entity.fields)}
    typed = add_typed(staged, texts, entity.fields, prefix=prefix, reason=f"_r_{prefix}")
    first = (
        F.when(F.col(arr).isNull(), F.lit("malformed quoting"))
        .when(F.size(arr) != n, F.concat(F.lit(f"expected {n} fields, found "), F.size(arr).cast("string")))
        .otherwise(F.col(f"_r_{prefix}"))
    )
    if when is not None:
        first = F.when(when, first)
    return typed.select("*", first.alias(reason)).drop(arr, f"_r_{prefix}")


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse one entity's data lines; adds the typed columns and ``reject_reason``.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Rows whose ``reject_reason`` is
    null load; the rest are the quarantined lines.
    """
    mine = lines.where(is_file_of(lines.file_name, entity))
    mine = mine.where(is_data_line(entity, F.col("line_no"), F.col("line"))).select("file_name", "line_no", "line")
    parsed = _add_entity(mine, entity, reason="reject_reason")
    return parsed.select("file_name", "line_no", "line", *entity.columns, "reject_reason")


def load_entity(lines: DataFrame, entity: Entity) -> DataFrame:
    """Typed raw rows of one entity's chunks; lines that fail to load are skipped."""
    parsed = parse_lines(lines, entity)
    return rows_where(parsed, F.col("reject_reason").isNull(), entity.columns)


def _flag_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``is_data`` and the failure ``reason`` of data lines (null when they load).

    One scan of the lines: the entity comes from the file name and picks the rules.
    """
    ent = entity_of(F.col("file_name"))
    data = ent.isNotNull() & F.when(ent == "endorsements", ~F.col("line").isin("[", "]")).otherwise(
        F.col("line_no") != 1
    )
    staged = lines.select("file_name", "line_no", "line", ent.alias("_e"), data.alias("is_data"))
    reason = None
    for e in ENTITIES:
        cond = F.col("is_data") & (F.col("_e") == e.name)
        staged = _add_entity(staged, e, prefix=f"{e.name}_", reason=f"_reason_{e.name}", when=cond)
        r = F.col(f"_reason_{e.name}")
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    return staged.select("file_name", "line_no", "line", "is_data", reason.alias("reason"))


def rejects(lines: DataFrame) -> DataFrame:
    """Every data line the load skips, with the first failure found."""
    flagged = _flag_lines(lines)
    return rows_where(flagged, F.col("is_data") & F.col("reason").isNotNull(), ["file_name", "line_no", "line", "reason"])


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Per chunk: data lines, loaded rows and rejected lines, from one scan and one aggregate."""
    flagged = _flag_lines(lines)
    counted = flagged.groupBy("file_name").agg(
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("is_data") & F.col("reason").isNull(), 1)).alias("loaded_rows"),
    )
    return counted.select(
        "file_name",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("loaded_rows").cast("bigint").alias("loaded_rows"),
        (F.col("data_lines") - F.col("loaded_rows")).cast("bigint").alias("rejected_lines"),
    )
