"""Parse raw text lines into typed attempts, and serialize attempts back to text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cursorsift.functions import records as text
from cursorsift.functions.attempts import IS_LABELED, PATH
from cursorsift.operators.columns import derive, summarize
from cursorsift.schema import TRAINING_SET

_IN_TRAINING_SET = f"dataset = '{TRAINING_SET}'"

# Typed columns decoded from a valid `line`, excluding the id.
DECODED_FIELDS = (
    f"{text.decode_points(text.POINTS_FIELD)} AS points",
    f"{text.decode_target(text.TARGET_FIELD, 'x')} AS target_x",
    f"{text.decode_target(text.TARGET_FIELD, 'y')} AS target_y",
    f"try_cast({text.LABEL_FIELD} AS int) AS label",
)


def validate_records(
    lines: DataFrame, labeled: bool | None = None, keep_blank: bool = False
) -> DataFrame:
    """Drop blank lines, strip the trailing CR and add ``error``: the first format error, or null.

    ``labeled`` sets whether lines must end in a label. By default only training lines must, which
    requires a ``dataset`` column. ``keep_blank`` retains blank lines as nulls with no error.
    """
    needs_label = _IN_TRAINING_SET if labeled is None else str(labeled)
    error = text.first_format_error(needs_label)
    if keep_blank:
        line = expr(f"if({text.IS_BLANK}, NULL, {text.STRIP_TRAILING_CR})")
        return derive(
            lines.withColumn("line", line), error=f"if(line IS NULL, NULL, {error})"
        )
    non_blank = lines.where(f"NOT {text.IS_BLANK}").withColumn(
        "line", expr(text.STRIP_TRAILING_CR)
    )
    return derive(non_blank, error=error)


def validate_flagged_ids(lines: DataFrame) -> DataFrame:
    """Parse one id per line, stripping the trailing CR and setting ``traj_id`` or ``error``.

    Both are null for an empty line.
    """
    is_id = text.matches("line", text.ID_PATTERN)
    return derive(
        lines.selectExpr(f"{text.STRIP_TRAILING_CR} AS line"),
        traj_id=f"if({is_id}, try_cast(line AS bigint), NULL)",
        error=f"if({is_id} OR line = '', NULL, 'bad_id')",
    )


def valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with their numeric ``traj_id``."""
    return derive(
        validated.where("error IS NULL").drop("error"), traj_id=text.RECORD_ID
    )


def invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their ``error``."""
    return validated.where("error IS NOT NULL")


def fail_on_invalid(validated: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the job that reads them at the first invalid line."""
    raise_expr = "raise_error('faulty record (' || error || '): ' || left(line, 80))"
    return validated.where(
        f"CASE WHEN error IS NULL THEN true ELSE boolean({raise_expr}) END"
    )


def decode_records(validated: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Decode each valid line into an attempt; the label is null if the record format has none."""
    return valid_lines(validated).selectExpr(*keep_cols, "traj_id", *DECODED_FIELDS)


def _maybe_repartition(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def latest_records(
    validated: DataFrame, per_delivery: bool = False, tasks: int | None = None
) -> DataFrame:
    """Deduplicate valid lines by dataset and id, keeping the highest delivery, then greatest line.

    With ``per_delivery``, deduplicate within each delivery. Partial aggregation shuffles one row
    per key per task. Only retained rows are decoded, spread over ``tasks`` partitions if given.
    """
    keys = ("dataset", "traj_id")
    lines = valid_lines(validated)
    if per_delivery:
        latest = summarize(lines, [*keys, "delivery"], line="max(line)")
    else:
        latest = summarize(lines, keys, won="max(struct(delivery, line))").select(
            *keys, "won.*"
        )
    return _maybe_repartition(latest, tasks, *keys).selectExpr(
        *keys, "delivery", *DECODED_FIELDS
    )


def latest_records_and_faults(
    validated: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return ``latest_records`` with a null ``fault``, plus one row per distinct invalid line.

    Invalid rows have no path, and their ``fault`` is (dataset, delivery, line, error, copies).
    """
    keyed = validated.selectExpr(
        "dataset",
        f"if(error IS NULL, {text.RECORD_ID}, NULL) AS traj_id",
        "if(error IS NULL, struct(delivery, line), NULL) AS valid",
        "if(error IS NULL, NULL, struct(dataset, delivery, line, error)) AS fault",
    )
    deduped = summarize(
        keyed, ["dataset", "traj_id", "fault"], won="max(valid)", copies="count(*)"
    )
    fault = deduped.fault.withField("copies", deduped.copies).alias("fault")
    latest = deduped.select("dataset", "traj_id", "won.*", fault)
    partitioned = _maybe_repartition(latest, tasks, "dataset", "traj_id", "fault")
    return partitioned.selectExpr(
        "dataset", "traj_id", "delivery", *DECODED_FIELDS, "fault"
    )


def parse_points(df: DataFrame, column: str) -> DataFrame:
    """Add ``points`` decoded from a column of ``x,y,t;`` lists; null where it is malformed."""
    is_valid = text.matches(column, text.POINTS_PATTERN)
    return derive(df, points=f"if({is_valid}, {text.decode_points(column)}, NULL)")


def parse_target(df: DataFrame, column: str) -> DataFrame:
    """Add ``target_x`` and ``target_y`` from a column of pairs; null where it is malformed."""
    is_valid = text.matches(column, text.TARGET_PATTERN)
    return derive(
        df,
        target_x=f"if({is_valid}, {text.decode_target(column, 'x')}, NULL)",
        target_y=f"if({is_valid}, {text.decode_target(column, 'y')}, NULL)",
    )


def encode_records(attempts: DataFrame) -> DataFrame:
    """Serialize each attempt to a text ``line``, or set ``reason`` if it cannot be serialized."""
    reason = f"""CASE
        WHEN size(path) = 0 THEN 'no_points'
        WHEN target_x IS NULL OR target_y IS NULL THEN 'no_target'
        WHEN {_IN_TRAINING_SET} AND ({IS_LABELED}) IS NOT TRUE THEN 'no_label'
    END"""
    target = (
        f"{text.format_decimal('target_x')} || ',' || {text.format_decimal('target_y')}"
    )
    label = f"if({_IN_TRAINING_SET}, string(label), NULL)"
    line = f"concat_ws(' ', string(traj_id), {text.encode_points('path')}, {target}, {label})"
    validated = derive(derive(attempts, path=PATH), reason=reason)
    return validated.selectExpr(
        "traj_id", "dataset", f"if(reason IS NULL, {line}, NULL) AS line", "reason"
    )
