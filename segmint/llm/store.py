"""Intermediate results kept in the shared folder of the session, and rows kept apart from columns added to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from segmint.sources.store import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    before the table, and a task that runs twice sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all but the ``needed`` columns renamed, so that nothing added meets a column of theirs."""
    return docs.toDF(*_names(docs, needed))


def restored(result: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``docs`` alone, under their own names, from what became of ``set_apart``."""
    return result.select(*_names(docs, needed)).toDF(*docs.columns)


def _names(docs: DataFrame, needed: tuple[str, ...]) -> list[str]:
    return [c if c in needed else f"own {i}" for i, c in enumerate(docs.columns)]
