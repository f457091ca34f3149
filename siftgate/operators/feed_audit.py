"""Audits of the raw order files delivered by producers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.casts import lenient_cast
from siftgate.functions.sql import (
    floor_div,
    is_in,
    literal,
    aliased,
    explode_structs,
    struct_of,
)
from siftgate.operators.gate import apply_quality_gate
from siftgate.operators.joins import salted_join
from siftgate.operators.json_lines import (
    IS_BLANK_LINE,
    count_shapes,
    count_field_shapes,
    json_kind_expr,
)
from siftgate.operators.ordering import add_running_total
from siftgate.operators.rules import IS_PASSED
from siftgate.schemas import MALFORMED_LINE, ORDER_COLUMNS, ORDER_FIELDS
from siftgate.sources.scratch import materialize


def audit_files(archive: DataFrame, lines_per_bucket: int = 100_000) -> DataFrame:
    """Count each archived file's record, malformed and blank lines; `copy_of` names the earlier file it duplicates."""
    line_counts = (
        count_shapes(
            archive.select("*", *aliased(is_blank=IS_BLANK_LINE)),
            "file_name",
            "is_blank",
        )
        .groupBy("file_name")
        .agg(
            *aliased(
                record_lines="sum(if(fields IS NOT NULL, lines, 0))",
                malformed_lines="sum(if(fields IS NULL AND NOT is_blank, lines, 0))",
                blank_lines="sum(if(is_blank, lines, 0))",
            )
        )
    )
    return (
        find_duplicate_files(archive, lines_per_bucket)
        .join(line_counts, "file_name")
        .selectExpr("* EXCEPT (copy_of)", "copy_of")
    )


def find_duplicate_files(
    archive: DataFrame, lines_per_bucket: int = 100_000
) -> DataFrame:
    """Return each archived file with its landing time and, for duplicates, the earliest identical file as `copy_of`."""
    fingerprints = _fingerprints(archive, lines_per_bucket)
    originals = fingerprints.groupBy("fingerprint").agg(
        *aliased(
            original="min(struct(landed_at, file_name)).file_name", _key_rows="count(*)"
        )
    )
    return salted_join(
        fingerprints, originals.filter("_key_rows > 1"), ["fingerprint"]
    ).selectExpr("file_name", "landed_at", "nullif(original, file_name) AS copy_of")


def verify_duplicate_files(
    archive: DataFrame, lines_per_bucket: int = 100_000
) -> DataFrame:
    """Return the (`file_name`, `copy_of`) duplicate pairs that are confirmed by a line-by-line comparison."""
    duplicates = materialize(
        find_duplicate_files(archive, lines_per_bucket)
        .filter("copy_of IS NOT NULL")
        .drop("landed_at")
    )
    candidates = duplicates.union(duplicates.selectExpr("copy_of", "NULL").distinct())
    lines = materialize(
        _with_line_positions(
            salted_join(archive, candidates, ["file_name"], "inner"), lines_per_bucket
        )
    )
    originals = lines.filter("copy_of IS NULL").selectExpr(
        "file_name AS copy_of",
        "position",
        "line_text AS original_text",
        "n_lines AS original_lines",
    )
    return (
        salted_join(
            lines.filter("copy_of IS NOT NULL"), originals, ["copy_of", "position"]
        )
        .groupBy("file_name", "copy_of")
        .agg(
            *aliased(
                is_equal="every(line_text <=> original_text AND n_lines <=> original_lines)"
            )
        )
        .filter("is_equal")
        .drop("is_equal")
    )


def build_field_history(archive: DataFrame) -> DataFrame:
    """Return every observed field and JSON type with its line and file counts and its first and last landing times."""
    return (
        count_field_shapes(archive, "file_name", "landed_at")
        .groupBy("field_name", *aliased(json_kind=json_kind_expr("shape")))
        .agg(
            *aliased(
                line_count="sum(lines)",
                file_count="count(DISTINCT file_name)",
                first_landed_at="min(landed_at)",
                last_landed_at="max(landed_at)",
                declared=is_in("field_name", ORDER_COLUMNS),
            )
        )
    )


def audit_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count the values that were missing, failed to cast or cast successfully, per file and non-string column.

    `lost_but_approved` counts the cast failures that a default value masked from the quality gate, such as a
    discount of `10%` that became 0.
    """
    audit_cols = ["_source_file", f"{MALFORMED_LINE} IS NULL AS well_formed"]
    count_structs = []
    for field in ORDER_FIELDS:
        if field.silver_type == "string":
            continue
        is_present = f"sent_{field.name}"
        cast_is_null = f"{field.name} IS NULL"
        audit_cols.append(f"{field.name} IS NOT NULL AS {is_present}")
        if field.default is not None:
            cast_is_null = f"unreadable_{field.name}"
            cast_without_default = lenient_cast(
                field.name, bronze.schema[field.name].dataType, field.silver_type
            )
            audit_cols.append(f"{cast_without_default} IS NULL AS {cast_is_null}")
        count_structs.append(
            struct_of(
                column_name=literal(field.name),
                missing_rows=f"count_if(NOT {is_present})",
                lost_rows=f"count_if({is_present} AND {cast_is_null})",
                typed_rows=f"count_if({is_present} AND NOT {cast_is_null})",
                lost_but_approved=f"count_if({is_present} AND {cast_is_null} AND {IS_PASSED})",
            )
        )
    return (
        apply_quality_gate(bronze, keep=audit_cols)
        .filter("well_formed")
        .groupBy("_source_file")
        .agg(explode_structs(count_structs))
    )


def _fingerprints(archive: DataFrame, lines_per_bucket: int) -> DataFrame:
    """Compute a SHA-256 `fingerprint` of each file's ordered lines without collecting a whole file in one task.

    Line digests are hashed in order within blocks of consecutive positions, then the block digests are hashed in
    order. Files with different lines therefore share a fingerprint only on a SHA-256 collision.
    """

    def ordered_hash_expr(order_col: str) -> str:
        return f"sha2(array_join(sort_array(collect_list(struct({order_col}, digest))).digest, ''), 256)"

    digests = archive.selectExpr(
        "file_name", "bigint(line_no)", "landed_at", "sha2(line_text, 256) AS digest"
    )
    return materialize(
        _with_line_positions(digests, lines_per_bucket)
        .groupBy("file_name", *aliased(block=floor_div("position", lines_per_bucket)))
        .agg(*aliased(landed_at="min(landed_at)", digest=ordered_hash_expr("position")))
        .groupBy("file_name")
        .agg(
            *aliased(landed_at="min(landed_at)", fingerprint=ordered_hash_expr("block"))
        )
    )


def _with_line_positions(lines: DataFrame, lines_per_bucket: int) -> DataFrame:
    """Add each line's consecutive `position` and its file's `n_lines`, since `line_no` may have gaps."""
    numbered_lines = add_running_total(
        lines, "1", ["file_name"], "line_no", floor_div("line_no", lines_per_bucket)
    )
    return numbered_lines.withColumnsRenamed(
        {"running_total": "position", "group_total": "n_lines"}
    )
