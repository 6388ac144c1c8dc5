"""Latest-delivery ("current") rows of a panel whose lines are restated by later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import col
from ledgerlake.operators.dedupe import line_hashes


def current_rows(df: DataFrame, listings: DataFrame, grain: list[str] | tuple[str, ...], columns: list[str] | None = None,
                 copies: bool = False) -> DataFrame:
    """Rows of the latest delivery per grain, exact copies once.

    Rows with a null grain part are dropped. For each grain value the delivery is the file with the latest
    ``modified_at`` among files holding it (ties: larger ``file_id``); every distinct row of that file for
    that grain is kept, so applying this twice changes nothing. With ``copies``, exact copies are kept as well.

    With ``columns``, only the grain, those columns and ``file_id`` are returned. Copies are still judged on whole rows, for
    which hashes stand, so that wide rows are neither joined nor compared.

    Plan: the latest file per grain comes first, from the grain and ``file_id`` alone; a left-semi join on
    (grain, file_id) then drops superseded rows, and only current rows are compared for exact copies. The
    listing side is one row per delivered file and the latest-file side one row per grain, so Spark broadcasts either one only when its measured size is under the broadcast threshold and
    otherwise shuffles both; adaptive execution splits a grain holding a large share of the rows.
    """
    grain = list(grain)
    keyed = df.where(F.lit(True) if not grain else
                     F.expr(" AND ".join(f"`{g}` IS NOT NULL" for g in grain)))
    delivered = listings.select("file_id", F.col("modified_at").alias("_modified_at"))
    tagged = keyed.select(*[col(g) for g in grain], "file_id").distinct().join(delivered, "file_id", "left")
    latest = tagged.groupBy(*[col(g) for g in grain]).agg(
        F.max(F.struct("_modified_at", "file_id")).getField("file_id").alias("file_id"))
    wanted = df.columns if columns is None else list(dict.fromkeys([*grain, *columns, "file_id"]))
    hashes = [] if columns is None or copies else line_hashes(df)
    kept = keyed.select(*map(col, wanted), *hashes).join(latest, [*grain, "file_id"], "left_semi")
    return (kept if copies else kept.distinct()).select(*map(col, wanted))
