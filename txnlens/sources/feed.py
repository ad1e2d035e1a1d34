"""Partner CSV drops held as lines: per-file header normalisation, typed parsing, quarantine.

Every file's first line is its header; fields are matched by normalised name, not by
position, because partners order and spell columns differently.  Everything is plain
DataFrame work on the JVM: lines are dealt by file once (a file holds a few thousand), and
windows over the file give each line its header and the line before it.

A line gets the first applicable reason of: header_collision (its file's header has two
names that normalise alike), field_count, bad_amount, repeat.  Lines without a reason are
loaded; blank lines are skipped and never reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.calendar import parse_event_time
from txnlens.functions.text import normalize_name_col

# Target columns of a parsed feed record and their types.
FEED_COLUMNS = [
    ("transaction_id", "string"),
    ("timestamp", "timestamp_ntz"),
    ("transaction_type", "string"),
    ("merchant_category", "string"),
    ("amount_inr", "bigint"),
    ("transaction_status", "string"),
    ("sender_age_group", "string"),
    ("receiver_age_group", "string"),
    ("sender_state", "string"),
    ("sender_bank", "string"),
    ("receiver_bank", "string"),
    ("device_type", "string"),
    ("network_type", "string"),
    ("fraud_flag", "int"),
    ("hour_of_day", "int"),
    ("day_of_week", "string"),
    ("is_weekend", "int"),
]

#: Stands between fields while a line is taken apart; partner files are text without it.
_BETWEEN = "\u0001"
_AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"


def split_csv_line(line: Column) -> Column:
    """Raw fields of one CSV line (quotes still on); ``a,"1,200",`` gives ``[a, "1,200", ""]``.

    Every second piece between quote signs is quoted, so only commas in the others part fields.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_BETWEEN))).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), _BETWEEN)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes of a quoted field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its fields mapped by header name and its quarantine reason (null = good).

    Lines of a file without a header line are left out.
    """
    file = Window.partitionBy("source_file")
    before = file.orderBy("line_no").rangeBetween(-1, -1)
    header = F.min(F.when(F.col("line_no") == 1, F.col("line"))).over(file)
    data = (
        lines.select("source_file", "line_no", "line", header.alias("_header"), F.collect_set("line").over(before).alias("_before"))
        .where((F.col("line_no") > 1) & ~_is_blank(F.col("line")) & F.col("_header").isNotNull())
        .withColumn("_names", F.transform(split_csv_line(F.col("_header")), lambda f: normalize_name_col(unquote(f))))
        .withColumn("_fields", F.transform(split_csv_line(F.col("line")), unquote))
        .withColumn("_collision", F.size(F.array_distinct("_names")) < F.size("_names"))
    )
    well_formed = ~F.col("_collision") & (F.size("_fields") == F.size("_names"))
    with_record = data.withColumn("_rec", F.when(well_formed, F.map_from_arrays(F.col("_names"), F.col("_fields"))))

    def field(name: str) -> Column:
        value = F.col("_rec")[name]
        return F.when(value != "", value)

    amount_text = field("amount_inr")
    amount = F.replace(amount_text, F.lit(","), F.lit("")).try_cast("bigint")
    amount_null = amount_text.isNull() | (amount_text == "NaN")
    amount_ok = amount_null | (amount_text.rlike(_AMOUNT) & amount.isNotNull())
    reason = (
        F.when(F.col("_collision"), F.lit("header_collision"))
        .when(F.size("_fields") != F.size("_names"), F.lit("field_count"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(F.array_contains("_before", F.col("line")), F.lit("repeat"))
    )
    typed = []
    for name, kind in FEED_COLUMNS:
        if name == "timestamp":
            typed.append(parse_event_time(field(name)).alias(name))
        elif name == "amount_inr":
            typed.append(F.when(~amount_null, amount).alias(name))
        elif kind == "int":
            typed.append(field(name).try_cast("int").alias(name))
        else:
            typed.append(field(name).alias(name))
    return with_record.select("source_file", "line_no", "line", reason.alias("reason"), *typed)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Typed records of every good line."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", *[name for name, _ in FEED_COLUMNS])
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every non-blank data line that is not loaded, with its reason and raw text."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")
