"""Secret scanning with an incremental ledger of text blobs.

Every version of a document is addressed by the SHA-256 of its text. A ledger
table holds the findings per blob and rule version; a run scans only blobs that
the ledger does not have under the current rules, appends them, and joins the
findings back to every document that has the blob. The rule version is a digest
of the rules, so changed rules scan every blob once more.

The ledger lasts: unless the caller names a folder, all runs of a cluster share
the one under its shared work folder. Each run adds a sub-folder of its own, so
runs may overlap; at worst both scan a blob, with equal results.

A Bloom filter over all versions and the ledger separates new, unrepeated texts,
which are scanned where they are read, from texts that may repeat or be known:
for those, only digests are compared and one copy of each unseen blob moves.
Everything runs on built-in functions.

Defined results: a null text counts as empty and has no findings. Positions
count code points from 0, ends are exclusive. An empty table gives an empty
result; rows with null or repeated ids each get the findings of their own text.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatescope.llm import bloom
from rebatescope.sources.workspace import path_exists, shared_dir

#: Kind, pattern, the group whose length is tested, and its least length.
RULES = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Cheap test for a text that can have a finding of the kind.
HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": "AKIA[A-Z0-9]{16}",
         "hex": "[0-9a-f]{24}"}
#: Runs below the least length change no position, so this pattern finds the same spans as the rule's and far faster.
FAST = {"access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}

RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
MASK = "[secret]"


def _running(items: Column, field: str, combine) -> Column:
    """``items`` with ``field`` combined over all items up to each one.

    Every pass doubles the stretch that an item covers, so a text with very many findings takes n log n steps.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(items) + 1)).cast("int"))

    def widen(acc: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(acc, lambda x, i: x.withField(field, F.coalesce(combine(x[field], F.get(acc, i - back)[field]), x[field])))

    return F.aggregate(steps, items, widen)


def _spans(text: Column, kind: str, rank: int) -> Column:
    """Findings of one rule: lengths of matches and of the text between them give the positions."""
    _, pattern, group, least = RULES[rank]
    pattern = F.lit(FAST.get(kind, pattern))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("n"), tested.alias("m")), lambda x: F.struct(
        (x["gap"] + F.coalesce(x["n"], F.lit(0))).alias("end"), x["n"].alias("n"), x["m"].alias("m")))
    ends = F.filter(_running(steps, "end", lambda a, b: a + b), lambda x: x["m"] >= least)
    spans = F.transform(ends, lambda x: F.struct((x["end"] - x["n"]).alias("start"), F.lit(rank).alias("rank"),
                                                 F.lit(kind).alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(HINTS[kind]), spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def find_secrets(text: Column) -> Column:
    """All findings in a text, by start and then by rule order."""
    return F.array_sort(F.concat(*(_spans(text, rule[0], rank) for rank, rule in enumerate(RULES))))


def shared_ledger(spark: SparkSession) -> str:
    """The ledger folder that all runs share."""
    return f"{shared_dir(spark)}/secret_ledger"


def scan_versions(docs: DataFrame, ledger: str | None = None, text_col: str = "text", rule_version: str = RULE_VERSION) -> DataFrame:
    """Scans unseen blobs, appends them to the ledger folder and returns its rows for this rule version.

    Returns ``blob_id, spans`` with one row per blob that has findings.
    """
    spark = docs.sparkSession
    ledger = ledger or shared_ledger(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("row"), F.sha2(text, 256).alias("blob_id"))
    key = F.xxhash64("blob_id").alias("key")
    keys, known = rows.select(key), None
    if path_exists(spark, ledger):
        known = spark.read.parquet(ledger).where(F.col("rule_version") == rule_version).select("blob_id")
        keys = keys.unionAll(known.select(key))
    slots = bloom.slots_for(keys.count())
    flagged = bloom.probe(rows.select("*", key), bloom.build(keys, slots, times=2), slots)
    new, rest = flagged.where(~F.col("maybe")), flagged.where("maybe").drop("maybe")
    if known is not None:
        unseen = rest.select("blob_id", "key").distinct().join(known, "blob_id", "left_anti")
        rest = (bloom.probe(rest, bloom.build(unseen, slots), slots).where("maybe")
                     .join(unseen.select("blob_id"), "blob_id", "left_semi"))
    once = rest.select("blob_id", "row").distinct()
    (new.select("blob_id", "row").unionByName(once)
        .select("blob_id", F.lit(rule_version).alias("rule_version"), find_secrets(F.col("row")).alias("spans"))
        .write.parquet(f"{ledger}/run={uuid.uuid4().hex}"))
    found = spark.read.parquet(ledger).where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
    return found.select("blob_id", "spans").dropDuplicates(["blob_id"])


def document_findings(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the array ``spans`` of its findings (empty if none)."""
    found = scan_versions(docs, ledger, text_col)
    blob = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob_id")
    return (docs.select(id_col, blob).join(found, "blob_id", "left")
                .select(id_col, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with every stretch covered by spans replaced by the mask.

    The text is cut in UTF-32, where every position is found at once, and joined a single time.
    """
    ends = _running(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))), "end", F.greatest)

    def cut(wide: Column, begin: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, 4 * begin + 1, 4 * (end - begin)), "UTF-32")

    def join(x: Column) -> Column:
        before = F.transform(x["ends"], lambda e, i: F.struct(
            F.coalesce(F.get(x["ends"], i - 1)["end"], F.lit(0)).alias("at"), e["start"].alias("start")))
        parts = F.transform(F.filter(before, lambda b: b["start"] >= b["at"]), lambda b: cut(x["wide"], b["at"], b["start"]))
        rest = cut(x["wide"], F.element_at(x["ends"], -1)["end"], F.length(text))
        return F.array_join(F.concat(parts, F.array(rest)), MASK)

    both = F.array(F.struct(F.encode(text, "UTF-32").alias("wide"), ends.alias("ends")))
    return F.transform(both, join)[0]


def mask_secrets(docs: DataFrame, ledger: str | None = None, text_col: str = "text") -> DataFrame:
    """The documents with every secret masked; texts without findings stay as they are, nulls included.

    Only texts that may have findings are shuffled to meet them.
    """
    found = scan_versions(docs, ledger, text_col)
    key = F.xxhash64("blob_id").alias("key")
    slots = bloom.slots_for(found.count())
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob_id"))
    rows = bloom.probe(rows.select("*", key), bloom.build(found.select(key), slots), slots)
    text = F.col("row")[text_col]
    hit = rows.where("maybe").join(found, "blob_id", "left").select(
        F.when(F.col("spans").isNotNull(), F.col("row").withField(f"`{text_col}`", _masked(text, F.col("spans"))))
         .otherwise(F.col("row")).alias("row"))
    return rows.where(~F.col("maybe")).select("row").unionByName(hit).select("row.*")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as ``kind:start:end`` with their digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = document_findings(docs)
    spans = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [_count(kind).cast("bigint").alias(f"n_{kind}") for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
