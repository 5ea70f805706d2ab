"""CSV readers that resolve columns by name, regardless of each file's column order, line endings or size.

Files are always read in parallel as input splits. Their encoding must be ASCII-compatible for commas, quotes
and line endings, as UTF-8 and ISO-8859-1 are.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    get,
    instr,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from riskframe.errors import LoadError
from riskframe.functions.values import nan_to_null
from riskframe.operators.relational import union_by_name
from riskframe.sources.paths import literal_path
from riskframe.sources.scratch import materialize

MESSAGE_ENCODING = "ISO-8859-1"
MESSAGE_COLUMNS = ("v1", "v2")
MISSING_NUMBER = "NaN"

# A field is quoted only if it starts with a quote, and a doubled quote inside it is an escaped quote. The
# quantifiers are possessive, so a field of any length is matched without backtracking.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_BYTE_ORDER_MARK = "\ufeff"
_SPLIT_KEYS = ["file_id", "split"]


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    encoding: str = "UTF-8",
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Read ``columns`` as strings from CSV files with headers. Empty fields and ``na_values`` become null.

    A first pass finds each file's header and detects multiline fields. Files without them are grouped by header
    and read with Spark's CSV reader; the rest use :func:`read_records`. A missing column, or a record with the
    wrong number of fields, raises an error.
    """
    single_line_groups, multi_line_files = _group_files_by_header(
        spark, path, columns[0], encoding
    )
    dfs = [
        _read_single_line_csv(spark, files, columns, encoding)
        for files in single_line_groups
    ]
    if multi_line_files:
        error_message = concat(
            lit("a record of the wrong length in "), "file_id", lit(": "), "raw_line"
        )
        records = read_records(spark, multi_line_files, columns, encoding)
        dfs.append(
            records.filter(assert_true("well_formed", error_message).isNull()).select(
                *columns
            )
        )
    if not any(df.columns for df in dfs):
        raise LoadError(f"{path} lacks the columns {', '.join(columns)}")
    values = [
        when(~col(name).isin("", *na_values), col(name)).alias(name) for name in columns
    ]
    return union_by_name(df for df in dfs if df.columns).select(*values)


def cast_field(field: StructField) -> Column:
    """Cast the field's string column to its declared type. NaN and unparseable values become null."""
    text = col(field.name)
    if isinstance(field.dataType, IntegralType):
        # Tools that store nullable integers as floats write 1990 as "1990.0".
        return regexp_replace(text, r"\.0*\z", "").try_cast(field.dataType)
    value = text.try_cast(field.dataType)
    return (
        nan_to_null(value).cast(field.dataType)
        if isinstance(field.dataType, FractionalType)
        else value
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files with :func:`read_csv_text` and cast to ``schema``. Unparseable values fail the job."""

    def cast_or_raise(field: StructField) -> Column:
        text = col(field.name)
        if isinstance(field.dataType, StringType):
            return text
        cast_error = raise_error(
            concat(lit(f"unreadable {field.name} in {path}: "), text)
        )
        return coalesce(
            cast_field(field), when(~text.ilike(MISSING_NUMBER), cast_error)
        ).alias(field.name)

    return read_csv_text(spark, path, schema.fieldNames(), **options).select(
        *map(cast_or_raise, schema)
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], encoding: str
) -> DataFrame:
    """Read CSV files of any size into the :func:`parse_records_by_header` format. ``file_id`` is the file's URI.

    Spark cannot split a file with multiline fields, because a task would not know whether its first line starts
    inside quotes. This function reads the files as lines, resolves the quote state of each split, and reassembles
    the lines into records. Raises ``LoadError`` if a header is missing any of ``columns``.
    """
    lines = materialize(
        _number_records(materialize(_read_lines(spark, paths, encoding)))
    )
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))["line"]
    grouped_fragments = lines.filter(~col("whole")).groupBy("file_id", "record_no")
    reassembled = grouped_fragments.agg(array_join(sorted_lines, "\n").alias("line"))
    records = union_by_name(
        [lines.filter("whole").select(*reassembled.columns), reassembled]
    )
    records = records.select(
        "file_id", "record_no", regexp_replace("line", r"\r\z", "").alias("raw_line")
    )

    headers = records.filter(col("record_no") == 0).withColumn(
        "header", _fields(col("raw_line"))
    )
    layouts = materialize(headers.select("file_id", *_header_layout(columns)))
    if invalid_layout := layouts.filter(array_contains("places", -1)).first():
        missing_columns = [
            name
            for name, index in zip(columns, invalid_layout.places, strict=True)
            if index < 0
        ]
        raise LoadError(
            f"{invalid_layout.file_id} lacks the columns {', '.join(missing_columns)}"
        )
    return _extract_columns(
        records.filter(col("record_no") > 0).join(layouts, "file_id"), columns
    )


def parse_labelled_records(
    files: DataFrame, encoding: str = MESSAGE_ENCODING
) -> DataFrame:
    """Decode message files and parse the label (``v1``) and text (``v2``) with :func:`parse_records_by_header`."""
    decoded = files.withColumn("content", decode("content", encoding))
    return parse_records_by_header(decoded, MESSAGE_COLUMNS, multi_line=True)


def parse_records_by_header(
    files: DataFrame, columns: Sequence[str], multi_line: bool
) -> DataFrame:
    """Parse each ``(file_id, content)`` into one row per record, resolving columns from that file's header.

    Spark's CSV reader applies the first file's header and line ending to every file, so records are
    parsed with column expressions instead. Values are strings, or null when empty or missing.
    ``record_no`` is the 1-based position in the file, ``raw_line`` is the original text, and ``well_formed``
    indicates whether the record has the same number of fields as the header.
    """
    content = col("content").cast("string")
    content = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    records = (
        regexp_extract_all(content, lit(_RECORD))
        if multi_line
        else split(content, r"\r?\n")
    )
    return _extract_columns(
        files.select("file_id", array_remove(records, "").alias("records"))
        .withColumn("header", _fields(get("records", 0)))
        .select("file_id", "records", *_header_layout(columns))
        .select(
            "*",
            posexplode(F.slice("records", 2, size("records"))).alias(
                "record_no", "raw_line"
            ),
        )
        .withColumn("record_no", col("record_no").cast("long") + 1),
        columns,
    )


def _read_lines(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    """Read each ``line`` (line feed stripped) with its file URI, ``split`` offset and an increasing ``position``."""
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        (
            col("value")
            if encoding == "UTF-8"
            else decode(col("value").cast("binary"), encoding)
        ).alias("line"),
    )


def _group_files_by_header(
    spark: SparkSession, path: str, column: str, encoding: str
) -> tuple[list[list[str]], list[str]]:
    """Return files with single-line records grouped by header, and all other files. Collects one row per file."""
    lines = _read_lines(spark, [path], encoding)
    line = col("line")
    # Spark's CSV reader would also treat a mid-line carriage return as a record delimiter.
    has_line_break = _ends_in_quotes(line) | (
        line.contains("\r") & (instr(line, "\r") < length(line))
    )
    is_header_candidate = (col("split") == 0) & line.contains(column)
    header = min_by(line, when(is_header_candidate, col("position")))
    summaries = (
        lines.filter(has_line_break | is_header_candidate)
        .groupBy("file_id")
        .agg(struct(header, F.max(has_line_break)))
    )
    summary_by_file = {
        literal_path(file): summary for file, summary in summaries.collect()
    }

    files_by_header = defaultdict(list)
    multi_line_files = []
    for file in sorted(map(literal_path, lines.inputFiles())):
        header_line, is_multi_line = summary_by_file.get(file, (None, False))
        (multi_line_files if is_multi_line else files_by_header[header_line]).append(
            file
        )
    return list(files_by_header.values()), multi_line_files


def _read_single_line_csv(
    spark: SparkSession, files: list[str], columns: Sequence[str], encoding: str
) -> DataFrame:
    """Read ``columns`` from files that share a header. Empty files produce a DataFrame with no columns."""
    raw_df = spark.read.csv(
        files,
        encoding=encoding,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    if raw_df.columns and (
        missing_columns := [name for name in columns if name not in raw_df.columns]
    ):
        raise LoadError(f"{files[0]} lacks the columns {', '.join(missing_columns)}")
    return raw_df.select(*columns) if raw_df.columns else raw_df


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def _number_records(lines: DataFrame) -> DataFrame:
    """Assign each line its ``record_no`` (0 for the header) and flag single-line records as ``whole``."""
    # Prepend an opening quote to parse the line as if it started inside a quoted field.
    line = col("line")
    end_states = {
        "if_outside": _ends_in_quotes(line),
        "if_inside": _ends_in_quotes(concat(lit('"'), line)),
    }
    lines = _with_quote_state(lines.withColumns(end_states), _SPLIT_KEYS, "position")
    is_blank = line.isin("", "\r")

    def get_end_state(start_state_column: str) -> Column:
        return when(col(start_state_column), col("if_inside")).otherwise(
            col("if_outside")
        )

    # Like a line, a split is one state transition, so the same scan over a file's few splits gives their start states.
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *[
            max_by(get_end_state(f"starts_{case}"), "position").alias(case)
            for case in ("if_outside", "if_inside")
        ],
        *[
            count_if(~col(f"starts_{case}") & ~is_blank).alias(f"n_{case}")
            for case in ("if_outside", "if_inside")
        ],
    )
    n_records = when(col("starts_if_outside"), col("n_if_inside")).otherwise(
        col("n_if_outside")
    )
    record_offset = (
        F.sum(n_records).over(Window.partitionBy("file_id").orderBy("split"))
        - n_records
    )
    splits = _with_quote_state(splits, ["file_id"], "split").select(
        *_SPLIT_KEYS,
        col("starts_if_outside").alias("split_inside"),
        record_offset.alias("earlier_records"),
    )

    starts_in_quotes = when(col("split_inside"), col("starts_if_inside")).otherwise(
        col("starts_if_outside")
    )
    record_no_in_split = count_if(~col("inside")).over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    )
    record_lines = (
        lines.join(splits, _SPLIT_KEYS)
        .withColumn("inside", starts_in_quotes)
        .filter(col("inside") | ~is_blank)
    )
    return record_lines.select(
        *_SPLIT_KEYS,
        "position",
        "line",
        (col("earlier_records") + record_no_in_split - 1).alias("record_no"),
        (~col("inside") & ~col("if_outside")).alias("whole"),
    )


def _with_quote_state(
    transitions: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Flag whether each row starts inside quotes, for both possible initial states of its window partition.

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes, given its start state. Each row
    sets, toggles or preserves the state, so the current state is the last value set XOR the parity of later toggles.
    """
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_parity = (
        count_if(col("if_outside") & ~col("if_inside")).over(preceding_window) % 2 == 1
    )
    base_state = when(
        col("if_outside") == col("if_inside"), col("if_outside") != col("_flipped")
    )
    transitions = transitions.withColumn("_flipped", toggle_parity).withColumn(
        "_set", last(base_state, ignorenulls=True).over(preceding_window)
    )
    initial_states = {"starts_if_outside": False, "starts_if_inside": True}
    start_states = {
        name: coalesce("_set", lit(state)) != col("_flipped")
        for name, state in initial_states.items()
    }
    return transitions.withColumns(start_states)


def _header_layout(columns: Sequence[str]) -> list[Column]:
    """Return expressions for each column's index in ``header`` (-1 if missing) and the header's field count."""
    indices = array(
        *[array_position("header", name).cast("int") - 1 for name in columns]
    )
    return [indices.alias("places"), size("header").alias("width")]


def _extract_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = [
        nullif(get("fields", col("places")[i]), lit("")).alias(name)
        for i, name in enumerate(columns)
    ]
    well_formed = (size("fields") == col("width")).alias("well_formed")
    parsed = records.withColumn("fields", _fields(col("raw_line")))
    return parsed.select("file_id", "record_no", "raw_line", well_formed, *values)


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",", -1)
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
