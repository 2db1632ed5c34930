"""Audit raw input for errors that positional parsing or cleaning would mask."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.numbers import is_integer_text, try_int
from matchmart.functions.text import strip_byte_order_mark, without_carriage_return
from matchmart.league import COMPETITION, scored_results
from matchmart.sources.layouts import KINDS, LAYOUTS
from matchmart.tables import DROP, FIXTURE, PLAYER_NUMERIC_COLUMNS

_FILE_KEY = (*DROP, "file_kind")
_FEED_KEY = (*COMPETITION, "file_kind")


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its blank, malformed and duplicate lines."""
    kind, text = F.col("file_kind"), F.col("text")
    expected_header = F.coalesce(
        *(F.when(kind == layout.kind, layout.header) for layout in LAYOUTS)
    )
    commas = F.coalesce(
        *(F.when(kind == layout.kind, len(layout.fields) - 1) for layout in LAYOUTS)
    )
    line_counts = (
        lines.filter(kind.isin(KINDS))
        .groupBy(*_FILE_KEY, without_carriage_return(F.col("line_text")).alias("text"))
        .agg(
            F.expr("any(line_no = 1) AS is_header"),
            F.expr("count_if(line_no > 1) AS copies"),
        )
    )
    is_malformed = (
        F.expr("octet_length(text) - octet_length(replace(text, ','))") != commas
    )
    is_valid_header = F.col("is_header") & (
        strip_byte_order_mark(text) == expected_header
    )
    return line_counts.groupBy(*_FILE_KEY).agg(
        F.bool_or(is_valid_header).alias("header_ok"),
        F.expr("sum(copies) AS data_lines"),
        F.expr("sum(IF(text = '', copies, 0)) AS blank_lines"),
        F.sum(F.when(is_malformed, F.col("copies")).otherwise(0)).alias("wrong_width"),
        F.expr("sum(greatest(copies - 1, 0)) AS repeated_lines"),
    )


def diff_consecutive_drops(lines: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed data lines of each file that has a previous drop.

    Only the unchanged count requires comparing text. The other two are derived from line counts.
    """
    text = F.when(F.col("line_no") > 1, without_carriage_return(F.col("line_text")))
    counts = (
        lines.withColumn("text", text)
        .groupBy(*_FILE_KEY, "text")
        .agg(F.count("text").alias("n"))
    )
    line_window = Window.partitionBy(*_FEED_KEY, "text").orderBy("drop_date")
    line_overlaps = counts.withColumns(
        {
            "last_seen": F.lag("drop_date").over(line_window),
            "common": F.least("n", F.lag("n", default=0).over(line_window)),
        }
    )
    # If a file shares any line with the previous drop, its maximum last_seen is that drop's date.
    file_stats = (
        line_overlaps.groupBy(*_FILE_KEY, "last_seen")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(common) AS common"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("sum(n) AS size"),
            F.expr("max(struct(last_seen, common)) AS closest"),
        )
    )
    feed_window = Window.partitionBy(*_FEED_KEY).orderBy("drop_date")
    return (
        file_stats.withColumns(
            {
                "previous_date": F.lag("drop_date").over(feed_window),
                "previous_size": F.lag("size").over(feed_window),
            }
        )
        .filter("previous_date IS NOT NULL")
        .withColumn(
            "kept", F.expr("IF(closest.last_seen = previous_date, closest.common, 0)")
        )
        .selectExpr(
            *_FILE_KEY,
            "previous_date",
            "kept",
            "size - kept AS added",
            "previous_size - kept AS removed",
        )
    )


def find_conflicting_scores(match_results: DataFrame) -> DataFrame:
    """Return fixtures with conflicting scores, with the first and last score and days between them.

    The fact table includes every report, so each of these fixtures adds a superseded result to it.
    """
    results = scored_results(match_results.dropna(subset=FIXTURE))
    report_struct = (
        "struct(received_at, match_id, home_goals || ':' || away_goals AS score)"
    )
    fixtures = results.groupBy(*FIXTURE).agg(
        F.expr("count(*) AS reports"),
        F.expr(f"min({report_struct}) AS first"),
        F.expr(f"max({report_struct}) AS last"),
        F.expr(
            "min(home_goals) < max(home_goals) OR min(away_goals) < max(away_goals) AS differ"
        ),
    )
    return fixtures.filter("differ").selectExpr(
        *FIXTURE,
        "reports",
        "first.score AS first_score",
        "last.score AS last_score",
        "datediff(date(last.received_at), date(first.received_at)) AS days_apart",
    )


def profile_numeric_coercion(player_stats: DataFrame) -> DataFrame:
    """Count valid values and values coerced to 0, by reason, per competition and numeric column.

    Values are aggregated first so that each distinct string is classified only once.
    """
    values = player_stats.unpivot(
        list(COMPETITION), list(PLAYER_NUMERIC_COLUMNS), "column_name", "value"
    )
    value = F.col("value")
    categories = {
        "number": try_int(value).isNotNull(),
        "null": value.isNull(),
        "blank": F.trim(value) == "",
        "overflow": is_integer_text(value),
        "junk": F.lit(True),
    }
    category = F.coalesce(
        *(F.when(condition, name) for name, condition in categories.items())
    )
    value_counts = (
        values.groupBy(*values.columns).count().withColumn("reading", category)
    )
    return value_counts.groupBy(*COMPETITION, "column_name").agg(
        *(
            F.expr(f"sum(IF(reading = '{name}', count, 0)) AS {name}_count")
            for name in categories
        )
    )
