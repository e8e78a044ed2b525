"""Secret scans that look at every distinct content once per version of the rules.

All versions of all files go by the hash of their content.  A ledger keeps,
per content and rule version, what was found; a scan reads only contents the
ledger lacks and joins the findings back to every path that holds them.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pattern, group that is measured, and least length of a finding, by kind.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
LEDGER = "blob string, spans array<struct<start:long,kind_no:int,kind:string,end:long>>, rule_version string"
MASK = "[SECRET]"


def content_hash(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Findings known for a rule version; none if the ledger does not exist yet."""
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], LEDGER)
    return ledger.where(F.col("rule_version") == rule_version)


def find_secrets(texts: DataFrame) -> DataFrame:
    """Findings of texts with distinct ``blob``: one row each with its ``spans`` in order.

    A span has start and end (code points, end exclusive) and its kind.
    Matches of a kind are leftmost and don't overlap; those that are too short
    are dropped afterwards.  Their places follow from the lengths of the
    matches and of the text between them.
    """
    kinds = []
    for number, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
        pieces = F.zip_with(F.split("text", pattern, -1), F.arrays_zip(matches.alias("all"), values.alias("value")),
                            lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["all"]).alias("size"),
                                                    (F.length(m["value"]) >= least).alias("long")))
        kinds.append(F.struct(F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"),
                              F.when(F.col("text").rlike(pattern), pieces).alias("pieces")))
    pieces = (texts.select("blob", F.inline(F.array(*kinds)))
              .select("blob", "kind_no", "kind", F.posexplode_outer("pieces").alias("n", "piece")))
    so_far = Window.partitionBy("blob", "kind_no").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.size", F.lit(0))).over(so_far)
    span = F.struct((F.col("end") - F.col("piece.size")).alias("start"), "kind_no", "kind", "end")
    return (pieces.withColumn("end", end).groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.when(F.col("piece.long"), span))).alias("spans")))


def update_ledger(docs: DataFrame, path: str) -> None:
    """Scan the contents that the ledger at ``path`` lacks and add them to it."""
    seen = read_ledger(docs.sparkSession, path).select("blob")
    new = (docs.select(content_hash().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
           .join(seen, "blob", "left_anti").groupBy("blob").agg(F.any_value("text").alias("text")))
    (find_secrets(new).withColumn("rule_version", F.lit(RULE_VERSION))
     .write.mode("append").parquet(path))


def scan_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Add ``secrets``, the spans found (null if none), to every row of ``docs``.

    Brings the ledger up to date first.  A null text counts as empty; repeated
    rows and rows without a doc_id all get their findings; other columns stay
    as they are, an older column ``secrets`` is replaced.
    """
    update_ledger(docs, ledger)
    known = (read_ledger(docs.sparkSession, ledger).where(F.size("spans") > 0)
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("secrets")).dropDuplicates(["_blob"]))
    return docs.drop("secrets").join(known, content_hash() == F.col("_blob"), "left").drop("_blob")


def mask_secrets(text: str = "text", spans: str = "secrets") -> Column:
    """The text with :data:`MASK` in place of every span."""
    part = lambda a, b: F.substring(text, a.cast("int") + 1, F.greatest(b - a, F.lit(0)).cast("int"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate(spans, start, lambda s, x: F.struct(
        F.concat(s["out"], part(s["at"], x["start"]), F.when(x["start"] >= s["at"], MASK).otherwise("")).alias("out"),
        F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["out"], part(s["at"], F.length(text).cast("long"))))
    return F.when(F.col(spans).isNull(), F.col(text)).otherwise(masked)
