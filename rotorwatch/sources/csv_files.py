"""JVM-side reader for CSV files of any size, with headers, in the dialect of :mod:`rotorwatch.sources.csv_text`.

Spark's built-in reader supports either input splits or multiline fields, and reads the rest of a file as one field
after an unclosed quote. This reader splits files at line boundaries and tracks quote state only on lines that contain
a quote. A split may start inside or outside a quoted field, so it is parsed speculatively for both states, and the
actual state is then resolved from per-split summaries (Ge et al., "Speculative Distributed CSV Data Parsing for Big
Data Analytics", SIGMOD 2019).

Headers and multiline records are *extracted* and reassembled separately. Every other line is parsed in place as one
record. Those lines are never materialized, and are not shuffled as long as the IDs (``serial``) of the extracted lines
can be broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rotorwatch.operators.ordered import SortedRanges
from rotorwatch.operators.skew import fits_broadcast, skew_aware_join
from rotorwatch.sources import filesystem
from rotorwatch.sources.csv_text import (
    count_fields,
    parse_fields,
    has_unclosed_quote,
    with_column_computed_once,
)
from rotorwatch.workspace import (
    materialize_small,
    materialize,
    materialize_with_aggregates,
    pin_partitions,
)

_SPLIT_KEYS = ["file", "start"]
_QUOTE_STATES = ("outside", "inside")
# monotonically_increasing_id() uses this many low bits for the row number, and the bits above for the partition ID.
_PARTITION_ID_SHIFT = 33
_NON_BLANK_PATTERN = r"\S"


class CsvFiles:
    """The files at ``paths``. Raises ``ValueError``, naming the file, if a quote never closes."""

    def __init__(self, spark: SparkSession, *paths: str):
        scan = spark.read.text(
            list(map(filesystem.literal_path, paths)), lineSep="\n"
        ).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line"),
        )
        self._lines = pin_partitions(scan)
        self._marks, has_open_quotes = materialize_with_aggregates(
            _marks(self._lines), F.bool_or("outside")
        )
        extracted_ids = _find_header_lines(self._marks)
        if has_open_quotes:
            extracted_ids = extracted_ids.drop("record_no", "unclosed").join(
                _find_multiline_records(self._marks), "serial", "full"
            )
        extracted_ids, malformed_file = materialize_with_aggregates(
            extracted_ids, F.min("unclosed")
        )
        if malformed_file:
            raise ValueError(f"A quote never closes in {malformed_file}.")
        record_lines = F.sort_array(
            F.collect_list(F.struct("start", "serial", "line"))
        ).alias("pieces")
        lines_by_record = _join_on_serial(
            self._lines, extracted_ids, extracted_ids, "inner"
        ).groupBy("file", "record_no")
        self._apart = materialize(
            lines_by_record.agg(
                record_lines, (F.count("is_header") > 0).alias("is_header")
            )
        )
        self._serials_apart = extracted_ids

    def shapes(self) -> DataFrame:
        """Return ``file, header, records, widest`` per non-blank file; ``widest`` is the maximum fields per record."""
        file_stats = (
            self._tallies()
            .groupBy("file")
            .agg(
                F.max("header").alias("header"),
                F.sum("records").alias("records"),
                F.max(F.when(F.col("records") > 0, F.col("width"))).alias("widest"),
            )
        )
        return file_stats.filter("header IS NOT NULL").withColumn(
            "header", parse_fields("header")
        )

    def header(self) -> list[str]:
        """Return the common header. Raises ``ValueError`` with the file name on a header mismatch or extra fields."""
        too_wide_file = F.when(F.col("widest") > F.size("header"), F.col("file"))
        distinct_headers = (
            self.shapes()
            .groupBy("header")
            .agg(F.min("file").alias("file"), F.min(too_wide_file).alias("too_wide"))
        )
        first, *others = distinct_headers.orderBy("file").take(2) or [None]
        if others:
            raise ValueError(
                f"In {others[0].file} the header does not conform to that of {first.file}."
            )
        if first and first.too_wide:
            raise ValueError(
                f"A record in {first.too_wide} has more fields than the header."
            )
        return first.header if first else []

    def cells(self, unless: str | None = None) -> DataFrame:
        """Return each record's ``cells``, unordered, excluding records whose text matches the regex ``unless``."""
        records = self._completed(self._records())
        return _with_parsed_cells(
            records.filter(~F.col("line").rlike(unless)) if unless else records
        ).select("cells")

    def numbered_cells(self) -> DataFrame:
        """Return each record's ``cells`` and its zero-based ``position`` across all files, taken in path order."""
        records = self._records()
        num_partitions = max(self._lines.rdd.getNumPartitions(), 1)
        partition_id = F.shiftright("serial", _PARTITION_ID_SHIFT)
        if not fits_broadcast(self._serials_apart):
            records = records.repartitionById(
                num_partitions, partition_id.cast("int")
            ).sortWithinPartitions("serial")
        splits = (
            self._tallies()
            .groupBy(*_SPLIT_KEYS)
            .agg(F.expr("sum(records) AS records"), F.expr("min(serial) serial"))
        )
        running_count = F.sum("records").over(
            Window.partitionBy(partition_id).orderBy("serial")
        )
        ranges = SortedRanges(
            splits.withColumn(
                "count", F.shiftleft(partition_id, _PARTITION_ID_SHIFT) + running_count
            ),
            [],
            _SPLIT_KEYS,
        )
        offsets = ranges.with_columns(through=ranges.running_sum("records"))
        offsets = materialize_small(
            offsets.selectExpr(*_SPLIT_KEYS, "through - count AS offset"),
            num_partitions,
        )
        with_offsets = skew_aware_join(
            records.withColumn("count", F.monotonically_increasing_id()),
            offsets,
            _SPLIT_KEYS,
            "inner",
        )
        return _with_parsed_cells(self._completed(with_offsets)).selectExpr(
            "count + offset AS position", "cells"
        )

    def _records(self) -> DataFrame:
        """Return each record's text as ``line`` on the row of its first line, or null if the text is joined later."""
        extracted_lines = self._apart.select(
            "*", F.posexplode("pieces.serial").alias("piece_no", "serial")
        )
        text = F.lit(None) if self._texts_come_separately() else _concat_record_lines()
        reassembled_text = (
            F.when((F.col("piece_no") == 0) & ~F.col("is_header"), text)
            .otherwise("")
            .alias("joined")
        )
        lines = _join_on_serial(
            self._lines,
            extracted_lines.select("serial", "piece_no", reassembled_text),
            self._serials_apart,
            "left",
        )
        records = lines.withColumn(
            "line", F.expr("if(piece_no IS NULL, line, joined)")
        ).drop("piece_no", "joined")
        return records.filter(
            F.coalesce(F.col("line").rlike(_NON_BLANK_PATTERN), F.lit(True))
        )

    def _texts_come_separately(self) -> bool:
        """Return whether the extracted records' line IDs fit in a broadcast but their text does not."""
        return fits_broadcast(self._serials_apart) and not fits_broadcast(self._apart)

    def _completed(self, records: DataFrame) -> DataFrame:
        """Join in the record text that was too large to broadcast. Only records with missing text are shuffled."""
        if not self._texts_come_separately():
            return records
        record_texts = self._apart.select(
            F.col("pieces")[0].serial.alias("serial"),
            _concat_record_lines().alias("line"),
        )
        multiline_records = (
            records.filter("line IS NULL")
            .drop("line")
            .join(record_texts.hint("merge"), "serial")
        )
        return records.filter("line IS NOT NULL").unionByName(multiline_records)

    def _tallies(self) -> DataFrame:
        """Count ``records`` per split and ``width`` as non-blank lines - extracted lines + reassembled records."""
        first_line = F.col("pieces")[0]
        reassembled_counts = self._apart.select(
            "file",
            first_line.start.alias("start"),
            count_fields(_concat_record_lines()).alias("width"),
            (~F.col("is_header")).cast("long").alias("records"),
            F.when(
                F.col("is_header"), _strip_trailing_cr(_concat_record_lines())
            ).alias("header"),
        )
        extracted_lines = self._apart.select("file", F.inline("pieces")).filter(
            F.col("line").rlike(_NON_BLANK_PATTERN)
        )
        decrements = extracted_lines.select(
            *_SPLIT_KEYS,
            count_fields("line").alias("width"),
            F.lit(-1).alias("records"),
        )
        line_counts = self._marks.select(
            *_SPLIT_KEYS, "width", "serial", F.col("filled").alias("records")
        )
        count_deltas = line_counts.unionByName(
            decrements, allowMissingColumns=True
        ).unionByName(reassembled_counts, allowMissingColumns=True)
        aggregates = (
            F.sum("records").alias("records"),
            F.min("serial").alias("serial"),
            F.max("header").alias("header"),
        )
        return count_deltas.groupBy(*_SPLIT_KEYS, "width").agg(*aggregates)


def _concat_record_lines() -> Column:
    return F.array_join("pieces.line", "\n")


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_parsed_cells(records: DataFrame) -> DataFrame:
    return with_column_computed_once(
        records.withColumn("line", _strip_trailing_cr(F.col("line"))),
        "cells",
        parse_fields("line"),
    )


def _join_on_serial(
    lines: DataFrame, lookup: DataFrame, size_reference: DataFrame, how: str
) -> DataFrame:
    """Join ``lookup`` on ``serial``, broadcasting it if the measured size of ``size_reference`` allows.

    ``lookup`` must be no larger than ``size_reference``. The join key is unique, so there is no skew.
    """
    return lines.join(
        lookup.hint("broadcast" if fits_broadcast(size_reference) else "merge"),
        "serial",
        how,
    )


def _marks(lines: DataFrame) -> DataFrame:
    """Summarize lines: one row per line that contains a quote, and one per split and ``width`` for the rest.

    ``outside`` and ``inside`` indicate whether the line ends inside a quoted field, given that initial quote state.
    """
    line = F.col("line")
    has_quote = line.contains('"')
    non_blank_id = F.when(line.rlike(_NON_BLANK_PATTERN), F.col("serial"))
    line_groups = lines.withColumn("if_filled", non_blank_id).groupBy(
        *_SPLIT_KEYS,
        F.when(has_quote, F.col("serial")).alias("quoted"),
        count_fields(line).alias("width"),
        has_unclosed_quote(line).alias("outside"),
        (~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line))).alias("inside"),
    )
    return line_groups.agg(
        F.min("serial").alias("serial"),
        F.max("serial").alias("last"),
        F.min("if_filled").alias("first_filled"),
        F.count("if_filled").alias("filled"),
    ).drop("quoted")


def _find_header_lines(line_summaries: DataFrame) -> DataFrame:
    first_lines = (
        line_summaries.filter("filled > 0")
        .groupBy("file")
        .agg(F.min(F.struct("start", "first_filled")).alias("first"))
    )
    return first_lines.selectExpr(
        "first.first_filled AS serial",
        "true AS is_header",
        "0L AS record_no",
        "string(NULL) AS unclosed",
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``outside`` and ``inside`` with the cumulative quote state after all transitions up to each row.

    A transition either resets the state to a constant, preserves it, or toggles it.
    """
    with_flip_counts = transitions.withColumn(
        "flips", F.count_if(F.expr("outside AND NOT inside")).over(window)
    )
    last_reset = F.last(
        F.expr("if(outside = inside, int(outside) + flips, NULL)"), True
    ).over(window)
    end_state_exprs = {
        name: f"(flips + coalesce(certain, {initial_state})) % 2 = 1"
        for initial_state, name in enumerate(_QUOTE_STATES)
    }
    return with_flip_counts.withColumn("certain", last_reset).withColumns(
        {name: F.expr(sql) for name, sql in end_state_exprs.items()}
    )


def _find_multiline_records(line_summaries: DataFrame) -> DataFrame:
    """Return ``serial, record_no, unclosed`` for each line of a multiline record.

    ``unclosed`` is the file path if the file has an unclosed quote, and null otherwise.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS)
    file_window = Window.partitionBy("file")
    ordered_split_window = split_window.orderBy("serial")
    ordered_file_window = file_window.orderBy("start")

    def starts_multiline_record(initial_state: str) -> Column:
        return F.col(initial_state) & ~F.lag(
            initial_state, default=initial_state == "inside"
        ).over(ordered_split_window)

    line_states = _accumulate_quote_states(
        line_summaries, ordered_split_window
    ).withColumns(
        {f"opens_{name}": starts_multiline_record(name) for name in _QUOTE_STATES}
    )
    split_summaries = line_states.groupBy(*_SPLIT_KEYS).agg(
        *(F.max_by(name, "serial").alias(name) for name in _QUOTE_STATES),
        *(F.count_if(name).alias(name) for name in ("opens_outside", "opens_inside")),
    )
    record_starts = F.expr("if(starts_inside, opens_inside, opens_outside)")
    resolved_splits = _accumulate_quote_states(
        split_summaries, ordered_file_window
    ).withColumn(
        "starts_inside", F.lag("outside", default=False).over(ordered_file_window)
    )
    splits = resolved_splits.select(
        *_SPLIT_KEYS,
        "starts_inside",
        (F.sum(record_starts).over(ordered_file_window) - record_starts).alias(
            "earlier"
        ),
        F.when(F.max_by("outside", "start").over(file_window), F.col("file")).alias(
            "unclosed"
        ),
    )
    resolved_lines = line_states.join(splits.hint("merge"), _SPLIT_KEYS).withColumn(
        "open", F.expr("if(starts_inside, inside, outside)")
    )
    spans = resolved_lines.select(
        "serial",
        "open",
        "unclosed",
        F.coalesce(F.lag("open").over(ordered_split_window), "starts_inside").alias(
            "continues"
        ),
        (F.col("earlier") + F.count_if(record_starts).over(ordered_split_window)).alias(
            "record_no"
        ),
        F.coalesce(
            F.lead("serial").over(ordered_split_window) - 1,
            F.max("last").over(split_window),
        ).alias("before_next"),
    )
    line_ids_expr = "explode(sequence(serial, if(open AND unclosed IS NULL, before_next, serial))) AS serial"
    return spans.filter("open OR continues").selectExpr(
        line_ids_expr, "record_no", "unclosed"
    )
