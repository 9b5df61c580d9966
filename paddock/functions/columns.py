"""Column expressions shared by the loaders, the presentation jobs and the
reports. All are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text patterns the feeds use.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]{1,18}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
LAP_TIME_TEXT = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def decimal_text_to_double(text: Column) -> Column:
    """A decimal number written as text, else NULL (``\\N``, empty, words)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def whole_text_to_int(text: Column) -> Column:
    """A whole number written as text, else NULL; out of INT range gives NULL."""
    as_long = F.when(text.rlike(WHOLE_TEXT), text.cast("long"))
    return F.when(as_long.between(-2147483648, 2147483647), as_long.cast("int"))


def iso_date_text_to_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text as a DATE; any other form, or an impossible day, is NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def date_time_to_timestamp(date: Column, clock: Column) -> Column:
    """A calendar date at a ``HH:MM:SS`` clock time, taken as UTC.

    NULL when the clock text is ``\\N``, empty or malformed. The instant does
    not depend on the session time zone.
    """
    return F.when(
        clock.rlike(CLOCK_TEXT) & date.isNotNull(),
        F.make_timestamp(
            F.year(date), F.month(date), F.dayofmonth(date),
            F.substring(clock, 1, 2).cast("int"),
            F.substring(clock, 4, 2).cast("int"),
            F.substring(clock, 7, 2).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )


def lap_time_text_to_ms(text: Column) -> Column:
    """``M:SS.mmm`` lap or session time in milliseconds; other text is NULL."""
    minutes = F.regexp_extract(text, LAP_TIME_TEXT, 1)
    seconds = F.regexp_extract(text, LAP_TIME_TEXT, 2)
    millis = F.regexp_extract(text, LAP_TIME_TEXT, 3)
    return F.when(
        text.rlike(LAP_TIME_TEXT),
        minutes.cast("decimal(38,0)") * 60000 + seconds.cast("long") * 1000 + millis.cast("long"),
    ).cast("long")


def concat_strings(*parts: Column) -> Column:
    """Concatenation that is NULL when any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*parts)


def position_score(position: Column) -> Column:
    """Places 1 to 10 scored 10 down to 1, comparable across points eras."""
    return (F.lit(11) - position).cast("int")


def lineage_columns(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Tag every row with the source label and the delivery it came in."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date)})


def ingestion_stamp(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add the load time: one value for the whole query."""
    return df.withColumn("ingestion_date", at if at is not None else F.current_timestamp())


def partition_column_last(df: DataFrame, partition_column: str) -> DataFrame:
    """Move the partition column last, as a positional insert expects."""
    others = [c for c in df.columns if c != partition_column]
    return df.select(*others, partition_column)
