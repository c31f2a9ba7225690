"""Remove lines that many sites share.

A HyperLogLog sketch for each line hash estimates on how many sites the line
stands. Where the estimate is near the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import keep


def remove_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source", *,
                        least_sites: int = 10, sketch_bits: int = 10, margin: float = 0.25) -> DataFrame:
    """Drop every line that stands on ``least_sites`` distinct sites or more, wherever it stands.

    Lines are compared without the white space around them; blank lines stay. Rows
    without a site don't count towards a line's spread, but lose shared lines too.
    Estimates within ``margin`` of the threshold are replaced by exact counts; the
    sketch has ``2**sketch_bits`` registers. Null texts stay null.

    Returns id, text, n_lines and removed_lines, one row for each row.
    """
    line = lambda text: F.trim(F.regexp_replace(text, r"^[\x09-\x0D]+|[\x09-\x0D]+$", ""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(site_column).cast("string").alias("site"))
    row = F.xxhash64("id", "text", "site").alias("row")  # repeated rows lose the same lines
    hashes = F.transform(F.split("text", "\n"), lambda x: F.when(line(x) != "", F.xxhash64(line(x))))
    lines = keep(rows.select(row, "site", F.posexplode(hashes).alias("place", "line")).where("line IS NOT NULL"), "line-hashes")

    # One row for each line and site, however often a line stands there. Only lines with as many rows as sites are wanted need a sketch.
    sites = keep(lines.where("site IS NOT NULL").groupBy("line", "site").agg(F.count("*").alias("n")), "line-sites")
    frequent = sites.groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= least_sites).select("line")
    spread = keep(sites.join(frequent, "line", "left_semi")
                  .groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites")), "line-spread")
    near = spread.where(F.abs(F.col("sites") - least_sites) <= margin * least_sites).select("line")
    exact = sites.join(near, "line", "left_semi") \
        .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= least_sites)
    shared = spread.where(F.col("sites") > (1 + margin) * least_sites).select("line").union(exact.select("line"))

    removed = lines.join(shared, "line", "left_semi").groupBy("row").agg(F.collect_set("place").alias("places"))
    kept = F.filter(F.split("text", "\n"), lambda _, n: ~F.array_contains("places", n))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return rows.withColumn("row", row).join(removed, "row", "left").select(
        F.col("id").alias(id_column), F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_column),
        count.cast("long").alias("n_lines"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("removed_lines"))
