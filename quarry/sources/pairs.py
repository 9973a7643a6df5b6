"""Record-pair comparison blocks: CSV lines with a header per block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import DECIMAL_TEXT, SMALL_INT_TEXT, decimal_or_null, int32_or_null

ID_FIELDS = ["id_1", "id_2"]
NAME_FIELDS = ["cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2"]
FLAG_FIELDS = ["cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz"]
PAIR_FIELDS = ID_FIELDS + NAME_FIELDS + FLAG_FIELDS + ["is_match"]
NUMERIC_FIELDS = ID_FIELDS + NAME_FIELDS + FLAG_FIELDS
NULL_TOKEN = "?"
HEADER_MARKER = "id_1"


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER,
                      line_col: str = "line") -> DataFrame:
    """Drop every line containing ``marker`` (each block's header) and empty lines."""
    line = F.col(line_col)
    return lines.where(~line.contains(marker) & (line != ""))


def _fast_valid_pattern() -> str:
    """A whole data line that is certainly valid: every integer has at most nine
    significant digits, required fields are present, the flag is TRUE or FALSE."""
    opt = lambda p: rf"(?:\?|{p})"
    parts = []
    for name in PAIR_FIELDS:
        if name in ("id_1", "id_2"):
            parts.append(SMALL_INT_TEXT)
        elif name in FLAG_FIELDS:
            parts.append(opt(SMALL_INT_TEXT))
        elif name in NAME_FIELDS:
            parts.append(opt(DECIMAL_TEXT))
        else:
            parts.append(r"(?i:true|false)")
    return "^" + ",".join(parts) + r"\z"


FAST_VALID = _fast_valid_pattern()


def _field_codes(fields):
    """Worst problem over the fields of one line: 0 none, 1 a missing required
    value, 2 an unparsable field.

    One ``transform`` walks the split array, so the filter that Catalyst
    pushes below the projections still splits the line only once.
    """
    int_pos = [PAIR_FIELDS.index(n) for n in ID_FIELDS + FLAG_FIELDS]
    dec_pos = [PAIR_FIELDS.index(n) for n in NAME_FIELDS]
    required = [PAIR_FIELDS.index(n) for n in ("id_1", "id_2", "is_match")]

    def code(x, i):
        is_null = x == NULL_TOKEN
        bad_int = i.isin(int_pos) & int32_or_null(x).isNull()
        bad_dec = i.isin(dec_pos) & decimal_or_null(x).isNull()
        bad_flag = (i == PAIR_FIELDS.index("is_match")) & ~F.upper(x).isin("TRUE", "FALSE")
        return (F.when(is_null, F.when(i.isin(required), F.lit(1)).otherwise(F.lit(0)))
                .when(bad_int | bad_dec | bad_flag, F.lit(2)).otherwise(F.lit(0)))

    return F.array_max(F.transform(fields, code))


def parse_pair_lines(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse data lines into typed pair columns plus a ``reject_reason``.

    ``reject_reason`` is null for accepted lines.  Callers split the result
    with :func:`accepted_pairs` and :func:`rejected_pairs`; persist it first
    when both are needed.  The line is split once; typed columns come from
    that array in one projection, where Spark computes shared parts once.
    Almost every line is accepted by one anchored regex; only the others
    are checked field by field.
    """
    base = [F.col(k) for k in keep] + [F.col(line_col)]
    data = drop_header_lines(lines, line_col=line_col)
    split = data.select(*base, F.split(F.col(line_col), ",", -1).alias("_f"))
    fields = {n: F.get(F.col("_f"), i) for i, n in enumerate(PAIR_FIELDS)}
    typed = {}
    for name in ID_FIELDS + FLAG_FIELDS:
        typed[name] = int32_or_null(fields[name])
    for name in NAME_FIELDS:
        typed[name] = decimal_or_null(fields[name])
    match_text = F.upper(fields["is_match"])
    typed["is_match"] = (F.when(match_text == "TRUE", F.lit(True))
                         .when(match_text == "FALSE", F.lit(False)))
    codes = _field_codes(F.col("_f"))
    reason = (F.when(F.col(line_col).rlike(FAST_VALID), F.lit(None).cast("string"))
              .when(F.size("_f") != len(PAIR_FIELDS), F.lit("field_count"))
              .when(codes == 2, F.lit("unparsable_field"))
              .when(codes == 1, F.lit("missing_required")))
    return split.select(*base, *[typed[n].alias(n) for n in PAIR_FIELDS],
                        reason.alias("reject_reason"))


def accepted_pairs(parsed: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*keep, *PAIR_FIELDS)


def rejected_pairs(parsed: DataFrame, keep: tuple[str, ...] = ("line_no",),
                   line_col: str = "line") -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(*keep, line_col, F.col("reject_reason").alias("reason")))


def read_pair_blocks(pair_lines: DataFrame) -> DataFrame:
    """Typed pair table from ``(line_no, block, line)`` rows.

    Header lines and empty lines are dropped; '?' is null; lines with a wrong
    field count, an unparsable field or a missing id or match flag are left
    out (see :func:`rejected_pairs` for them).
    """
    return accepted_pairs(parse_pair_lines(pair_lines))


def read_pair_files(spark, path: str) -> DataFrame:
    """``file, position, line`` for every line of the text files in a folder and its subfolders.

    ``position`` orders the lines of one file.
    """
    return (spark.read.option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.struct(F.col("_metadata.file_block_start").alias("start"),
                             F.monotonically_increasing_id().alias("row")).alias("position"),
                    F.col("value").alias("line")))


def pair_file_headers(lines: DataFrame) -> DataFrame:
    """``file, names`` of each file with a header: its first line that contains ``id_1``."""
    first = lines.where(F.col("line").contains(HEADER_MARKER)).groupBy("file").agg(F.min_by("line", "position").alias("line"))
    return first.select("file", F.transform(F.split("line", ",", -1),
                                            lambda name: F.regexp_replace(name, '^"(.*)"$', "$1")).alias("names"))


def bind_pair_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``file, source_line, line``, where ``line`` has its fields in the declared order of the pair record.

    Files without a header have that order already.  A header that does not
    name each of the record's columns once is an error.  Lines with another
    number of fields than the record stay as they are, for the parser to reject.
    """
    declared = F.array(*[F.lit(n) for n in PAIR_FIELDS])
    wrong = headers.where(F.array_sort("names") != F.array_sort(declared)).first()
    if wrong:
        raise ValueError(f"header of {wrong.file} does not name the columns {PAIR_FIELDS}: {wrong.names}")
    moved = headers.where(F.col("names") != declared)
    fields = F.split("line", ",", -1)
    bound = F.array_join(F.array(*[F.get(fields, F.array_position("names", n) - 1) for n in PAIR_FIELDS]), ",")
    return lines.join(moved, "file", "left").select(
        "file", F.col("line").alias("source_line"),
        F.when(F.col("names").isNotNull() & (F.size(fields) == len(PAIR_FIELDS)), bound)
        .otherwise(F.col("line")).alias("line"))


def read_csv_header(spark, path: str, null_value: str = NULL_TOKEN, schema=None) -> DataFrame:
    """CSV files with a header line, a null token and inferred or given types."""
    reader = spark.read.option("header", True).option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_positional(spark, path: str, names: list[str], schema=None) -> DataFrame:
    """Headerless CSV whose columns are named by position."""
    if schema is not None:
        return spark.read.schema(schema).csv(path)
    return spark.read.option("inferSchema", True).csv(path).toDF(*names)
