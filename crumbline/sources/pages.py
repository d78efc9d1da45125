"""Stop-event report pages: HTML tables of stop rows, one page per vehicle and day.

A page has an ``<h1>`` ending in its date and, per trip, an ``<h2>`` heading
``Stop events for PDX_TRIP <trip id>`` followed by a ``<table>``. The i-th table
belongs to the i-th heading. A table's first row names the columns; each later row is
one stop event. The pages are machine-generated flat tables, so tags are located with
regular expressions inside Spark expressions, without a per-row HTML library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIP_HEADING_PREFIX = "Stop events for PDX_TRIP "


def _element_pattern(tag: str) -> str:
    """Pattern capturing the inner HTML of each ``<tag ...>...</tag>`` element."""
    return rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"


def _opening_tag(tag: str) -> str:
    return rf"(?i)<{tag}\b"


def element_texts(html: Column, tag: str) -> Column:
    """Inner HTML of every ``tag`` element, in document order."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(tag)), 1)


def visible_text(fragment: Column) -> Column:
    """Text of an HTML fragment: tags removed, common entities decoded, trimmed."""
    text = F.regexp_replace(fragment, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"),
                         ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    # Most cells are a plain number or word, which needs none of this.
    return F.when(fragment.rlike(r"^[A-Za-z0-9.:-]*\z"), fragment).otherwise(
        F.regexp_replace(text, r"^[\s\u00a0]+|[\s\u00a0]+$", ""))


def trip_heading(text: Column) -> Column:
    """Trip id text of a heading: the heading minus the standard prefix, if present."""
    return F.regexp_replace(text, "^" + TRIP_HEADING_PREFIX, "")


def trip_headings(pages: DataFrame) -> DataFrame:
    """``(page_id, heading_no, trip_id)`` for every ``<h2>`` of every page, from 1."""
    headings = F.transform(element_texts(F.col("html"), "h2"),
                           lambda h: trip_heading(visible_text(h)))
    return pages.select("page_id", F.posexplode(headings).alias("pos", "trip_id")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("heading_no"), "trip_id")


def page_counts(pages: DataFrame) -> DataFrame:
    """Pages with their numbers of ``<table>`` and ``<h2>`` elements."""
    return pages.withColumns(
        {
            "n_tables": F.regexp_count(F.col("html"), F.lit(_opening_tag("table"))),
            "n_headings": F.regexp_count(F.col("html"), F.lit(_opening_tag("h2"))),
        }
    )


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that cannot be read as headed tables, with the reason.

    ``no_table``: the page has no ``<table>``; ``unheaded_table``: it has more tables
    than ``<h2>`` headings. Tags match regardless of case and attributes.
    """
    counted = page_counts(pages)
    reason = (
        F.when(F.col("n_tables") == 0, F.lit("no_table"))
        .when(F.col("n_tables") > F.col("n_headings"), F.lit("unheaded_table"))
    )
    return (
        counted.select("page_id", "day_dir", "file_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Pages with at least one table and no more tables than headings."""
    counted = page_counts(pages)
    return counted.where(
        (F.col("n_tables") > 0) & (F.col("n_tables") <= F.col("n_headings"))
    ).drop("n_tables", "n_headings")


def page_date(html: Column) -> Column:
    """The ``yyyy-mm-dd`` date ending the first ``<h1>`` text, or null."""
    h1 = visible_text(F.regexp_extract(html, _element_pattern("h1"), 1))
    return F.try_to_date(F.regexp_extract(h1, r"([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1),
                         "yyyy-MM-dd")


def _cells(row_html: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(row_html, F.lit(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"), 1),
        visible_text,
    )


def _columns(header: Column) -> tuple[Column, Column]:
    """Names of a table's columns and their positions. When a name repeats, its last column wins."""
    backwards = F.reverse(header)
    names = F.reverse(F.array_distinct(backwards))
    return names, F.transform(names, lambda name: (F.size(header) - F.array_position(backwards, name)).cast("int"))


def _row_map(names: Column, at: Column, cells: Column) -> Column:
    """Map each column name to the cell at its position; empty cells become null.

    Extra cells are ignored and missing ones are null.
    """
    return F.map_from_arrays(names, F.transform(at, lambda i: F.nullif(F.get(cells, i), F.lit(""))))


def stop_event_rows(pages: DataFrame) -> DataFrame:
    """Every stop row of every table on every accepted page.

    Columns: ``page_id, day_dir, page_date, table_no, row_no, trip_id, cells`` where
    ``table_no`` and ``row_no`` count from 1, ``trip_id`` is the heading text of the
    table and ``cells`` maps column names to trimmed cell text (null when empty).
    """
    html = F.col("html")
    headings = F.transform(element_texts(html, "h2"),
                           lambda h: trip_heading(visible_text(h)))
    names, at = _columns(F.get(F.col("rows"), 0))
    tables = (
        accepted_pages(pages)
        .select(
            "page_id",
            "day_dir",
            page_date(html).alias("page_date"),
            headings.alias("headings"),
            F.posexplode(element_texts(html, "table")).alias("table_pos", "table_html"),
        )
        .select(
            "page_id",
            "day_dir",
            "page_date",
            (F.col("table_pos") + 1).cast("int").alias("table_no"),
            F.get(F.col("headings"), F.col("table_pos")).alias("trip_id"),
            # Cells are split out per row here, before the rows are exploded, so the
            # per-row map below reads ready arrays instead of re-parsing the row.
            F.transform(
                F.regexp_extract_all(F.col("table_html"), F.lit(_element_pattern("tr")), 1),
                _cells,
            ).alias("rows"),
        )
    )
    return (
        tables.select(
            "page_id", "day_dir", "page_date", "table_no", "trip_id",
            names.alias("names"), at.alias("at"),
            F.posexplode(F.col("rows")).alias("row_pos", "row_cells"),
        )
        .where(F.col("row_pos") >= 1)
        .select(
            "page_id",
            "day_dir",
            "page_date",
            "table_no",
            F.col("row_pos").cast("int").alias("row_no"),
            "trip_id",
            _row_map(F.col("names"), F.col("at"), F.col("row_cells")).alias("cells"),
        )
    )


# Pages without tables or with more tables than headings, as SQL over ``stop_pages``
# (DuckDB dialect).
PAGE_REJECTS_SQL = r"""
SELECT page_id, day_dir, file_name,
       CASE WHEN n_tables = 0 THEN 'no_table' ELSE 'unheaded_table' END AS reason
FROM (
  SELECT page_id, day_dir, file_name,
         len(regexp_extract_all(html, '(?i)<table\b')) AS n_tables,
         len(regexp_extract_all(html, '(?i)<h2\b')) AS n_headings
  FROM stop_pages
)
WHERE n_tables = 0 OR n_tables > n_headings
"""
