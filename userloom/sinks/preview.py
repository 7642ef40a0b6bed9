"""Dry-run previews: rows rendered as labelled JSON text, nothing written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Branch labels printed before each previewed user.
RELATIONAL_LABEL = "Lendo (Postgresql): "
DOCUMENT_LABEL = "Lendo (MongoDb): "


def json_line(columns: list[str], label: str | Column) -> Column:
    """``label`` followed by one JSON object of ``columns`` in their order,
    with nulls written as JSON null rather than left out."""
    label_col = F.lit(label) if isinstance(label, str) else label
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.concat(label_col, body)


def preview_lines(df: DataFrame, label: str = "preview: ",
                  columns: list[str] | None = None) -> DataFrame:
    """One text line per row: the label and the row as JSON, keys in the
    table's column order. Writes nothing."""
    wanted = set(columns or ("name", "email", "age"))
    missing = wanted - set(df.columns)
    if missing:
        raise ValueError(f"no such columns: {sorted(missing)}")
    shown = [c for c in df.columns if c in wanted]
    return df.select(json_line(shown, label).alias("line"))


def show_preview(lines: DataFrame, n: int = 20) -> list[str]:
    """Bring at most ``n`` preview lines to the driver and print them."""
    shown = [row["line"] for row in lines.limit(n).collect()]
    for line in shown:
        print(line)
    return shown
