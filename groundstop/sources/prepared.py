"""Reader for prepared archives: headerless CSV with columns in schema order, validated line by line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop import schemas
from groundstop.functions.text import split_csv_line
from groundstop.functions.times import event_time
from groundstop.operators.projection import with_computed_once
from groundstop.sources.lines import with_block_metadata, with_line_numbers
from groundstop.storage import literal_glob

# Accept scientific notation, which CSV writers use for very large and very small numbers.
_NUMBER_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


_PARSERS = {
    schemas.TIMESTAMP: (event_time, "bad_time"),
    schemas.DOUBLE: (_parse_finite_number, "bad_number"),
}


def parse_prepared(
    spark: SparkSession, path: str, schema: StructType, required: str
) -> DataFrame:
    """Parse every non-empty line at ``path`` into the format described in ``sources.records``.

    Empty fields become null. ``line_no`` is continuous across files, ordered by file name. ``reason`` is the first
    failed check: field_count, then missing_<required> if the ``required`` column is null, then bad_time or bad_number.
    """
    lines_df = with_line_numbers(
        with_block_metadata(spark.read.text(literal_glob(path))),
        "line_no",
        per_file=False,
    )
    split_df = with_computed_once(
        lines_df.where("value != ''"), fields=split_csv_line(F.col("value"))
    )
    raw_columns = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(schema.names)
    }
    reason = F.when(F.size("fields") != len(raw_columns), "field_count").when(
        F.isnull(required), f"missing_{required}"
    )
    typed_columns = dict(raw_columns)
    for field in schema:
        if field.dataType in _PARSERS:
            parse, error_code = _PARSERS[field.dataType]
            typed_columns[field.name] = parse(raw_columns[field.name])
            reason = reason.when(
                raw_columns[field.name].isNotNull() & F.isnull(field.name), error_code
            )
    parsed_df = with_computed_once(
        with_computed_once(split_df, **typed_columns), reason=reason
    )
    return parsed_df.selectExpr(
        "file_name",
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, value) AS line",
        *raw_columns,
    )
