"""Strict parsing, validation and schema inference for comma-separated lines.

Fields are unquoted and are not trimmed. Spark's CSV reader is too permissive for these files: it
drops empty lines, accepts "1e3" or " 7" as numbers and does not report which field is invalid.
Input DataFrames have the columns `file_name`, `line_no` and `line`; line 1 is the file's header.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starmill.functions.keys import quoted
from starmill.operators.joins import broadcast_if_small
from starmill.session import materialize


@dataclass(frozen=True)
class FieldType:
    """The regex a non-empty field must match, and the Spark type it is cast to."""

    kind: str
    data_type: str
    pattern: str

    def fits(self, text: Column) -> Column:
        return text.rlike(rf"\A(?:{self.pattern})\z")


def integer(digits: int) -> FieldType:
    """Return a field type matching an optional minus sign and up to `digits` ASCII digits."""
    return FieldType(
        "integer", "int" if digits <= 9 else "bigint", f"-?[0-9]{{1,{digits}}}"
    )


def decimal(digits: int, scale: int) -> FieldType:
    """Return a field type like `integer` that also allows up to `scale` decimal places."""
    pattern = rf"-?[0-9]{{1,{digits}}}(?:\.[0-9]{{1,{scale}}})?"
    return FieldType("decimal", f"decimal({digits + scale},{scale})", pattern)


# Patterns for month-day pairs valid in any year, and for leap years, which also allow 29 February.
_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"

TEXT = FieldType("string", "string", "[^,]*+")
DATE = FieldType(
    "date", "date", f"(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29"
)

# Candidate types for inference, strictest first. Decimals stay strings until precision is known.
INFERRED_TYPES = (
    integer(18),
    FieldType("decimal", "string", r"-?[0-9]{1,18}(?:\.[0-9]+)?"),
    DATE,
)
MAX_DIGITS = 38

# Maps column names to field types, in file order.
Layout = Mapping[str, FieldType]


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split `line` into `_fields`. `explode` avoids re-splitting in each pushed-down predicate."""
    return lines_df.selectExpr("*", "explode(array(split(line, ','))) AS _fields")


def is_valid(layout: Layout) -> Column:
    """Check `line` against the layout with a single regex, which is cheaper than splitting it."""
    patterns = (
        f.pattern if f == TEXT else f"(?:{f.pattern})?+" for f in layout.values()
    )
    return col("line").rlike(rf"\A{','.join(patterns)}\z")


def parse_valid_lines(
    lines_df: DataFrame, layout: Layout, *extra_cols: str
) -> DataFrame:
    """Parse valid data lines into the layout's columns plus `extra_cols`. Empty fields are null."""
    field_exprs = [
        f"try_cast(nullif(get(_fields, {index}), '') AS {field.data_type}) AS {quoted(name)}"
        for index, (name, field) in enumerate(layout.items())
    ]
    valid_df = lines_df.where("line_no <> 1").where(is_valid(layout))
    return _with_fields(valid_df).selectExpr(*field_exprs, *extra_cols)


def find_rejected_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid data lines, each with its rejection `reason` and first `bad_field`."""
    field_errors = [
        when(~field.fits(expr(f"nullif(get(_fields, {index}), '')")), index + 1)
        for index, field in enumerate(layout.values())
        if field != TEXT
    ]
    error_index = coalesce(when(size("_fields") != len(layout), 0), *field_errors)
    reasons = ", ".join(
        ["'field_count'", *(f"'bad_{field.kind}'" for field in layout.values())]
    )
    invalid_df = _with_fields(lines_df.where("line_no <> 1").where(~is_valid(layout)))
    return invalid_df.withColumn("_flaw", error_index).selectExpr(
        "file_name",
        "line_no",
        "line",
        "size(_fields) AS field_count",
        f"get(array({reasons}), _flaw) AS reason",
        "nullif(_flaw, 0) AS bad_field",
    )


def infer_types(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Infer the strictest type matching all non-empty values, per file group and column.

    Column names come from the header of the group's first file; lines with a different field count
    are ignored. Values are aggregated by field count before joining to the header, keeping the join
    small. `digits` and `places` are the maximum digit counts before and after the decimal point.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        return _with_fields(df).selectExpr(
            group_col, "size(_fields) AS width", "posexplode(_fields) AS (index, text)"
        )

    first_header = min_by("line", "file_name").alias("line")
    headers_df = explode_fields(
        lines_df.where("line_no = 1").groupBy(group_col).agg(first_header)
    )
    kind = coalesce(*(when(t.fits(col("text")), t.kind) for t in INFERRED_TYPES))
    stats_df = (
        explode_fields(lines_df.where("line_no <> 1"))
        .withColumn("kind", kind)
        .groupBy(group_col, "width", "index")
        .agg(
            expr("count_if(text <> '') AS filled"),
            expr("count_if(text = '') AS empty"),
            expr("max(length(ltrim('-', split_part(text, '.', 1)))) AS digits"),
            expr("max(length(split_part(text, '.', 2))) AS places"),
            *(
                expr(f"count_if(kind = '{t.kind}') AS {t.kind}s")
                for t in INFERRED_TYPES
            ),
        )
    )
    return headers_df.join(stats_df, [group_col, "width", "index"], "left").selectExpr(
        group_col,
        "index + 1 AS position",
        "text AS column_name",
        """CASE nullif(filled, 0) WHEN integers THEN 'integer'
                WHEN integers + decimals THEN 'decimal' WHEN dates THEN 'date'
                ELSE 'string' END AS inferred_type""",
        "coalesce(filled, 0) AS value_count",
        "coalesce(empty, 0) AS empty_count",
        "digits",
        "places",
    )


def infer_layout(lines_df: DataFrame, *reserved: str) -> Layout:
    """Infer a lossless layout for files without a declared one. Empty if there is no header.

    Decimals are sized to fit all values, falling back to string beyond the maximum precision.
    Blank, `reserved` or duplicate names (case-insensitive) are suffixed with the column position.
    """
    types_by_kind = {field.kind: field for field in (*INFERRED_TYPES, TEXT)}
    layout: dict[str, FieldType] = {}
    for column in sorted(
        infer_types(lines_df.withColumn("_all", lit(0)), "_all").collect()
    ):
        name = column.column_name
        used_names = {other.lower() for other in ("", *reserved, *layout)}
        while name.lower() in used_names:
            name += f"_{column.position}"
        layout[name] = types_by_kind[column.inferred_type]
        if (
            column.inferred_type == "decimal"
            and column.digits + column.places <= MAX_DIGITS
        ):
            layout[name] = decimal(column.digits, column.places)
    return layout


def align_by_header(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reorder fields to match the first file's header, returning the aligned and rejected lines.

    Lines are rejected if their file's header is missing or has different column names. They use
    the `find_rejected_lines` schema, with reason 'bad_header'. Duplicate column names are matched
    in order of appearance.
    """

    def sort_fields_by_name(header: Column) -> Column:
        fields = transform(split(header, ","), lambda name, index: struct(name, index))
        return sort_array(fields).cast("array<struct<name:string, at:int>>")

    headers_df = materialize(
        lines_df.where("line_no = 1").selectExpr("file_name", "line AS header")
    )
    first_header = lit(headers_df.agg(min_by("header", "file_name")).first()[0]).cast(
        "string"
    )
    actual = sort_fields_by_name(col("header"))
    expected = sort_fields_by_name(first_header)
    index_pairs = zip_with(
        expected["at"], actual["at"], lambda dst, src: array(dst, src)
    )
    order = transform(sort_array(index_pairs), lambda pair: pair[1]).alias("_order")
    mapping_df = (
        headers_df.where(actual["name"] == expected["name"])
        .select("file_name", order)
        .distinct()
    )

    df = _with_fields(
        lines_df.join(broadcast_if_small(mapping_df), "file_name", "left")
    )
    reorder_expr = "concat_ws(',', transform(_order, at -> _fields[at]))"
    line_expr = f"IF(size(_fields) = size(_order), {reorder_expr}, line) AS line"
    error_exprs = (
        "size(_fields) AS field_count",
        "'bad_header' AS reason",
        "int(NULL) AS bad_field",
    )
    return (
        df.where("_order IS NOT NULL").selectExpr("file_name", "line_no", line_expr),
        df.where("_order IS NULL AND line_no <> 1").selectExpr(
            *lines_df.columns, *error_exprs
        ),
    )
